"""Physical plans of the main jobs: no Python in the hot path, no cartesian products,
filters pushed into the scans, and a ledger plan whose size does not depend on the range.

The feeds are the smallest test-data tables.
"""

from __future__ import annotations

import re

import pytest

from ledgerflow.plans import jobs
from ledgerflow.plans import ledger as lg
from ledgerflow.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _operators(plan: str) -> list[str]:
    return re.findall(r"^[\s:+\-*()0-9]*([A-Z][A-Za-z]+)", plan, re.M)


@pytest.mark.parametrize("job", ["daily_ledger", "pnl_reconciliation", "balance_reconciliation", "aggregate_fills",
                                 "transfers_year_to_date", "restricted_balances", "position_feed_duplicates"])
def test_no_python_or_cartesian_products(spark, data_root, job):
    plan = _plan(getattr(jobs, job)(spark, f"{data_root}/sf0.001"))
    assert not [f for f in FORBIDDEN if f in plan], job


def test_trade_log_range_filter_reaches_the_scan(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    plan = _plan(lg.ledger_event_feed(t, "2024-03-01", "2024-03-31"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "trade_log" in line]
    assert scans and all("GreaterThanOrEqual(occur_time" in line for line in scans)
    # Column pruning: the row id, first in the feed's schema, is never read.
    assert all("ReadSchema: struct<occur_time" in line for line in scans)


def test_ledger_plan_size_does_not_grow_with_the_range(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    month = _operators(_plan(lg.daily_ledger(t, "2024-03-01", "2024-03-31")))
    year = _operators(_plan(lg.daily_ledger(t, "2024-01-01", "2024-12-31")))
    assert len(month) == len(year)
