"""Loads onto stored tables: together or not at all, each batch once, changed days only.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import EVENT_TYPES, SECURITY_TYPES, Log, calendar, t, week
from ledgerflow.operators import balances, dated_codes, movements
from ledgerflow.operators import events as ev
from ledgerflow.plans import jobs
from ledgerflow.sinks.changed_days import load_changed_days, read_days
from ledgerflow.sinks.versions import TableSet
from ledgerflow.sources.tables import Tables

DAYS = week()
# Jobs that read back what they wrote.
JOBS = [
    "ledger_by_year", "ledger_positions_report", "ledger_rerun_days", "ledger_restart_from_snapshot", "ledger_run_audit",
    "streamed_daily_transfers", "streamed_fill_aggregates", "sync_positions", "trade_log_scan",
]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_end_normally_without_rows(spark, feeds, name):
    days = week("2024-05-01", 170)
    base = feeds(trading_calendar=calendar(days), event_types=EVENT_TYPES, security_types=SECURITY_TYPES)
    found = getattr(jobs, name)(spark, base).collect()
    assert not found or name == "ledger_run_audit" and {r.row_count for r in found} == {0}


def stored_balances(spark, path):
    stored = TableSet(spark, f"{path}/balances", balances.BALANCE_SCHEMAS)
    keys = {"cash": [(DAYS[0], "A"), (DAYS[1], "A"), (DAYS[1], "B")], "security": [(DAYS[0], "H", "S1", "XSHG")]}
    stored.publish({
        name: spark.createDataFrame([(*k, *[None] * (len(schema) - len(k))) for k in keys[name]], schema)
        for name, schema in balances.BALANCE_SCHEMAS.items()})
    return stored


def contents(stored):
    return {name: Counter(map(tuple, stored.read(name).collect())) for name in stored.schemas}


def test_both_balance_tables_change_or_neither(spark, feeds, tmp_path):
    log = Log().add(DAYS[1], "002_001_001", None, 50, 50, None, None, None, account="A")
    holding = (t(DAYS[0]), "H", "S1", "n", "0", "A0", 9, 9, 1, 2, 3, 4)
    tables = Tables(spark, feeds(trade_log=log.rows, holdings=[holding]))
    stored, span = stored_balances(spark, tmp_path), (DAYS[0].isoformat(), DAYS[-1].isoformat())
    empty, log_path = contents(stored), f"{tmp_path}/log"

    broken = tables.holdings.withColumn("pledged", F.raise_error(F.lit("no such day")).cast("bigint"))
    with pytest.raises(Exception, match="no such day"):
        balances.load_balances(stored, tables.trade_log, broken, *span, log_path)
    assert contents(stored) == empty
    assert [(r.ok, "no such day" in r.message) for r in spark.read.parquet(log_path).collect()] == [(False, True)] * 2

    for _ in range(2):
        status = balances.load_balances(stored, tables.trade_log, tables.holdings, *span, log_path)
        assert sorted(map(tuple, status.collect())) == [("cash", True, 3, 1), ("security", True, 1, 1)]
        now = contents(stored)
        assert now["security"] == {(DAYS[0], "H", "S1", "XSHG", 2, 3, None, 4): 1}
        assert now["cash"][DAYS[1], "A", *[Decimal(50)] * 3] == 1 and sum(now["cash"].values()) == 3


def test_a_batch_counts_once(spark, feeds, tmp_path):
    log = Log()
    for i in range(12):
        log.add(DAYS[i % 3], "005_003_002" if i % 2 else "005_001_002", i, i, i, exchange=None if i % 4 == 1 else "0")
    tables = Tables(spark, feeds(trade_log=log.rows, trading_calendar=calendar(DAYS)))
    aliases = ev.alias_map(tables.etf_baskets)
    stored = TableSet(spark, f"{tmp_path}/moves", movements.MOVEMENT_SCHEMAS)

    def add(batch, rows=tables.trade_log):
        return movements.add_batch(stored, str(batch), rows.where(F.col("log_id") % 3 == batch), tables.trading_calendar, aliases)

    broken = tables.trade_log.withColumn("qty", F.raise_error(F.lit("cut off")).cast("bigint"))
    with pytest.raises(Exception, match="cut off"):
        add(1, broken)
    assert [add(b) for b in (1, 0, 1, 2, 0)] == [True, True, False, True, False]
    whole = movements.movements(tables.trade_log, tables.trading_calendar, aliases)
    totals = stored.read("totals")
    assert Counter(map(tuple, totals.drop("n_batches").collect())) == Counter(map(tuple, whole.collect()))
    assert totals.count() > 3 and stored.read("batches").count() == 3


def test_codes_change_at_the_cutover(spark, feeds):
    def basket(code, listed, day):
        return code, listed, day.isoformat(), 100, None

    # The second trading day after Tuesday is Thursday.  T2 stands for two codes, so neither pair counts.
    base = feeds(trading_calendar=calendar(DAYS), etf_baskets=[
        basket("T1", "L1", DAYS[0]), basket("T1", "L1", DAYS[1]), basket("L1", None, DAYS[3]), basket("T2", "L2", DAYS[0]),
        basket("T2", "L3", DAYS[0]), basket("T4", "L4", dt.date(2030, 1, 1))])
    tables = Tables(spark, base)
    pairs = dated_codes.dated_pairs(tables.etf_baskets, tables.trading_calendar)
    assert sorted(map(tuple, pairs.collect())) == [("T1", "L1", DAYS[3]), ("T4", "L4", None)]
    assert [tuple(r) for r in dated_codes.repeated_codes(tables.etf_baskets).collect()] == [("T2", 2)]
    rows = [(DAYS[2], "T1", "L1"), (DAYS[3], "T1", "T1"), (None, "T1", "T1"), (DAYS[4], "T4", "L4"), (DAYS[0], "T2", "T2"), (DAYS[0], None, None)]
    quotes = spark.createDataFrame(rows, "biz_date date, delivered_code string, expected string")
    assert all(r.security == r.expected for r in dated_codes.with_dated_security(quotes, pairs).collect())


def test_only_changed_days_are_replaced(spark, tmp_path):
    schema = "biz_date date, a string, b string, n int"
    first = [(DAYS[0], "x", None, 1), (DAYS[0], "x", None, 1), (DAYS[1], "y", "z", 2), (DAYS[2], "q", None, 3), (None, "u", "v", 4)]
    # One repeat less, the same day in another order, a value in the other column, an emptied day, a new one.
    second = [(DAYS[0], "x", None, 1), (DAYS[1], "y", "z", 2), (DAYS[2], None, "q", 3), (DAYS[4], "n", None, 5)]
    path = f"{tmp_path}/log"

    def load(rows):
        table = spark.createDataFrame(rows, schema)
        changed = sorted(map(tuple, load_changed_days(table, path).collect()), key=str)
        assert Counter(map(tuple, read_days(spark, path, table.schema).collect())) == Counter(rows)
        return changed

    assert load([]) == []
    assert len(load(first)) == 4
    kept = {p: p.stat().st_mtime_ns for p in tmp_path.glob(f"log/rows/_day={DAYS[1]}/*.parquet")}
    assert load(second) == [(None, 1, 0), (DAYS[0], 2, 1), (DAYS[2], 1, 1), (DAYS[4], 0, 1)]
    assert load(second[::-1]) == []
    assert kept and kept == {p: p.stat().st_mtime_ns for p in tmp_path.glob(f"log/rows/_day={DAYS[1]}/*.parquet")}
