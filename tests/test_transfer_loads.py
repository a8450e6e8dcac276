"""The audited transfer load and the year-end of its totals, on hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import Log
from ledgerflow.operators import transfers as tr
from ledgerflow.sources.tables import TARGET_SCHEMAS, Tables

DEPOSIT, WITHDRAWAL = "002_001_001", "002_002_001"
DEC30, DEC31, JAN1, JAN2 = dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 2)


@pytest.fixture
def trades(spark, feeds):
    log = (
        Log().add(DEC30, DEPOSIT, 0, 0, 100, account="a").add(DEC31, WITHDRAWAL, 0, 0, -30, account="a")
        .add(JAN2, DEPOSIT, 0, 0, 5, account="a").add(JAN2, DEPOSIT, 0, 0, 1, account="a")
        .add(JAN2, DEPOSIT, 0, 0, 9, account="not in the table")
    )
    return Tables(spark, feeds(trade_log=log.rows)).trade_log


def _target(spark):
    old = Decimal("1.00")
    return spark.createDataFrame(
        [(d, a, old, old, old) for d in (DEC31, JAN1, JAN2) for a in ("a", "b")], TARGET_SCHEMAS["cash_balances"])


def test_audit_loads_the_table_and_counts_what_was_written(spark, trades, tmp_path):
    path, log = str(tmp_path / "balances"), str(tmp_path / "log")
    audit = tr.cash_transfer_run_audit(_target(spark), trades, "2024-12-31", "2025-01-02", path, log)
    assert sorted((r.biz_date, r.ok, r.row_count) for r in audit.collect()) == [
        (DEC31, True, 1), (JAN1, True, 0), (JAN2, True, 1)]
    rows = {(r.biz_date, r.account): (r.transfer, r.transfer_ytd, r.transfer_total)
            for r in spark.read.schema(TARGET_SCHEMAS["cash_balances"]).parquet(path).collect()}
    # The year's total starts again on 1 January, the whole total goes on.
    assert rows[DEC31, "a"] == (-30, 70, 70)
    assert rows[JAN2, "a"] == (6, 6, 76)
    assert rows[JAN1, "a"] == rows[JAN2, "b"] == (1, 1, 1)
    assert len(rows) == 6


def test_failed_load_is_logged_and_raised(spark, trades, tmp_path):
    log = str(tmp_path / "log")
    with pytest.raises(Exception):
        tr.cash_transfer_run_audit(_target(spark).drop("transfer"), trades, "2024-12-31", "2025-01-02",
                                   str(tmp_path / "balances"), log)
    assert [(r.ok, r.row_count) for r in spark.read.schema(TARGET_SCHEMAS["run_log"]).parquet(log).collect()] == [(False, None)]
