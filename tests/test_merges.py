"""Merge forms over immutable tables, the generic reconciliation and the quote quarantine, on small rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from builders import EVENT_TYPES, SECURITY_TYPES, Log, calendar, quotes, week
from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.operators import positions as pos
from ledgerflow.operators.reconcile import position_reconciliation, reconcile
from ledgerflow.plans import jobs
from ledgerflow.plans import ledger as lg
from ledgerflow.sources.tables import Tables

KEYS = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                     T.StructField("w", T.StringType())])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reconcile_finds_planted_differences_and_is_zero_on_itself(spark):
    schema = T.StructType([T.StructField("biz_date", T.DateType()), T.StructField("x", T.DecimalType(18, 2)),
                           T.StructField("y", T.DecimalType(18, 2))])
    d1, d2, d3 = dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    left = spark.createDataFrame([(d1, Decimal("10.00"), Decimal("1.00")), (d2, None, Decimal("2.00"))], schema)
    right = spark.createDataFrame([(d1, Decimal("7.50"), Decimal("1.00")), (d3, Decimal("4.00"), None)], schema)
    out = {r.biz_date: r for r in reconcile(left, right, ["biz_date"], ["x", "y"], "ours", "theirs").collect()}
    assert out[d1].diff_x == Decimal("2.5") and out[d1].diff_y == 0
    assert out[d2].ours_x == 0 and out[d2].diff_y == Decimal("2")
    assert out[d3].theirs_x == Decimal("4") and out[d3].diff_x == Decimal("-4")
    same = reconcile(left, left, ["biz_date"], ["x", "y"]).collect()
    assert all(r.diff_x == 0 and r.diff_y == 0 for r in same)


def test_daily_quotes_quarantines_conflicting_keys(spark, feeds, tmp_path):
    day = dt.date(2024, 3, 4)
    rows = quotes({day: 2.0}, "600001") + quotes({day: 2.0}, "600001") + quotes({day: 3.0}, "600002") + \
        quotes({day: 3.1}, "600002") + quotes({day: None}, "600003")
    base = feeds(quotes=rows)
    q = tmp_path / "quarantine"
    out = jobs.daily_quotes(spark, base, str(q))
    assert {(r.security, r.close_price) for r in out.collect()} == {("600001", Decimal("2")), ("600003", None)}
    assert [r.security for r in spark.read.parquet(str(q)).collect()] == ["600002"]


def test_position_reconciliation_is_zero_against_a_matching_statement(spark, feeds):
    days = week("2024-03-04", 2)
    log = Log().add(days[0], "005_001_001", 100, 200, -200).add(days[1], "005_002_001", 40, 100, 100)
    base = feeds(trade_log=log.rows, quotes=quotes({days[0]: 2, days[1]: 2.5}, "510001"),
                 trading_calendar=calendar(days), event_types=EVENT_TYPES, security_types=SECURITY_TYPES)
    t = Tables(spark, base)
    ledger = lg.daily_ledger(t, days[0].isoformat(), days[1].isoformat())
    acct = DEFAULT_CONFIG.statement_account
    stmt_schema = t.stmt_positions.schema
    statement = spark.createDataFrame([
        (days[0], acct, "510001", "ETF", 100, Decimal("200.00"), Decimal("200.00"), None),
        (days[1], acct, "510001", "ETF", 60, Decimal("120.00"), Decimal("150.00"), None),
        (days[1], acct, "510001", "Bond repurchase", 999, Decimal("1.00"), Decimal("1.00"), None),
    ], stmt_schema)
    out = position_reconciliation(ledger, statement, days[0].isoformat(), days[1].isoformat()).collect()
    assert len(out) == 2
    assert all(r.diff_qty == 0 and r.diff_cost == 0 and r.diff_market_value == 0 for r in out)
    assert {r.security for r in out} == {"510001"}


def test_statement_pnl_corrected_fills_gaps_and_reads_the_day_before(spark):
    from ledgerflow.operators.statement import STATEMENT_DAILY_COLUMNS, statement_pnl

    money2 = T.DecimalType(28, 2)
    schema = T.StructType([T.StructField("biz_date", T.DateType()), T.StructField("qty", T.LongType())]
                          + [T.StructField(c, money2) for c in STATEMENT_DAILY_COLUMNS[2:]])
    d = [dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 6)]

    def row(day, mv, cash):
        z = Decimal("0.00")
        pos = (1, z, mv, Decimal("1.00")) if mv is not None else (None, None, None, None)
        buckets = (z, z, z, z, Decimal("2.00"), z) if cash else (None,) * 6
        return (day, *pos, *buckets)

    daily = spark.createDataFrame([row(d[0], Decimal("100.00"), True), row(d[1], Decimal("110.00"), True),
                                   row(d[2], None, True), row(d[3], Decimal("130.00"), False)], schema)
    classic = {r.biz_date: r for r in statement_pnl(daily.filter(daily.biz_date >= d[1])).collect()}
    assert classic[d[1]].unrealized_change == Decimal("110") and classic[d[3]].pnl is None
    fixed = {r.biz_date: r for r in statement_pnl(daily, corrected=True, start=d[1].isoformat()).collect()}
    assert set(fixed) == set(d[1:])
    assert fixed[d[1]].unrealized_change == Decimal("10")
    assert fixed[d[2]].unrealized_change == 0 and fixed[d[2]].pnl == Decimal("-2")
    assert fixed[d[3]].unrealized_change == Decimal("20") and fixed[d[3]].pnl == Decimal("21")


def test_spot_merge_matches_six_keys_only_when_corrected(spark):
    from ledgerflow.operators.positions import NORMAL_COLUMNS, empty_positions, upsert_spot_positions

    day = dt.date(2024, 3, 4)
    target = empty_positions(spark).unionByName(spark.createDataFrame(
        [(day, "H1", "S1", "XSHG", "OPT_F", "S", "GW", 5, 5, 0, "option", "GW", dt.datetime(2024, 3, 4, 18))],
        empty_positions(spark).schema))
    normal_schema = T.StructType([f for f in target.schema.fields if f.name in NORMAL_COLUMNS])
    spot = spark.createDataFrame([(day, "H1", "S1", "XSHG", "SPT_S", "L", 100, 100, 0, "stock")], normal_schema)
    classic = upsert_spot_positions(target, spot, "2025-03-01 18:00:00").collect()
    assert [(r.asset_class, r.side, r.qty) for r in classic] == [("OPT_F", "L", 100)]
    fixed = upsert_spot_positions(target, spot, "2025-03-01 18:00:00", DEFAULT_CONFIG.with_(semantics="corrected"))
    assert sorted((r.asset_class, r.side, r.qty) for r in fixed.collect()) == [("OPT_F", "S", 5), ("SPT_S", "L", 100)]


def test_resync_replaces_delivered_days_once(spark, data_root):
    base = f"{data_root}/sf0.001"
    tables = Tables(spark, base)
    stored = jobs.sync_positions(spark, base).cache()
    again = pos.resync_positions(stored, tables.derivative_positions, tables.holdings, jobs.LOADED_AT)
    keys = ["biz_date", "holder", "security", "market", "asset_class", "side"]
    assert again.count() == stored.count()
    assert again.select(*keys).exceptAll(stored.select(*keys)).count() == 0
    one_day = tables.holdings.filter("occur_time like '20250106%'")
    part = pos.resync_positions(stored, tables.derivative_positions.limit(0), one_day, jobs.LOADED_AT)
    other_days = "biz_date is null or biz_date <> date'2025-01-06'"
    assert part.filter(other_days).exceptAll(stored.filter(other_days)).count() == 0


def test_positions_report_reads_one_written_day(spark, data_root):
    base = f"{data_root}/sf0.001"
    report = jobs.ledger_positions_report(spark, base, "2024-12-31").collect()
    assert report and {r.biz_date for r in report} == {dt.date(2024, 12, 31)}
    assert all(r.qty and (r.unrealized is None or r.unrealized == r.market_value - r.cost) for r in report)
