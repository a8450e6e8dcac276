"""Hand-worked ledger cases: one fund position over five trading days, and small cases.

All rows are invented for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.plans import ledger as lg
from ledgerflow.sources.tables import Tables

from builders import EVENT_TYPES, MAIN, SECURITY_TYPES, VALUATION, Log, calendar, price, quotes, t, week

D = week("2024-03-04", 5)
SEC = "510001"


def _ledger(spark, base, cfg=DEFAULT_CONFIG, start=None, end=None):
    tables = Tables(spark, base)
    rows = lg.daily_ledger(tables, start or D[0].isoformat(), end or D[-1].isoformat(), cfg).collect()
    return sorted(rows, key=lambda r: (r.account, r.security, r.biz_date))


def _row_key(r):
    return (r.biz_date, r.account, r.security)


def _dec(x):
    return None if x is None else Decimal(str(x))


def golden_feeds(feeds):
    log = Log()
    log.add(D[0], "005_001_001", 600, 1200, -1200.60)
    log.add(D[0], "005_001_001", 400, 800, -800.40)
    log.add(D[1], "005_002_001", 500, 1150, 1149, hhmmss="093000")
    log.add(D[1], "005_001_001", 1000, 2200, -2201, hhmmss="140000")
    log.add(D[2], "005_001_003", 1000, 0, 0)
    log.add(D[2], "005_001_002", 0, 2380, -2383)
    log.add(D[2], "005_001_011", 0, 12, -12)
    log.add(D[3], "005_003_003", 500, 0, 0)
    log.add(D[3], "005_005_001", 0, 30, 30)
    log.add(D[4], "005_004_054", 1000, 0, 0)
    closes = dict(zip(D, [2.10, 2.30, 2.40, 2.00, 2.10]))
    return feeds(
        trade_log=log.rows,
        quotes=quotes(closes, SEC),
        trading_calendar=calendar(D),
        event_types=EVENT_TYPES,
        security_types=SECURITY_TYPES,
        etf_baskets=[(SEC, None, D[2].isoformat(), 500, Decimal("5.00"))],
        fair_prices=[(D[3].strftime("%Y%m%d"), "XSHG", SEC, price(2.00456), "2", VALUATION, "01")],
    )


EXPECTED = {
    # column: values for days 1..5 (None is NULL)
    "qty": [1000, 1500, 2500, 3000, 2000],
    "cost": [2000, 3150, 5550, 5550, 3700],
    "fair_price": [None, None, None, 2.005, None],
    "market_value": [2100, 3450, 6000, 6013.80, 4200],
    "realized": [None, 100, None, None, None],
    "fee": [1, 2, 3, 0, None],
    "in_kind": [0, 0, 2400, None, None],
    "cash_subst": [None, None, -2380, 0, None],
    "cash_refund": [None, None, 0, 0, None],
    "cash_diff_settled": [None, None, 0, -12, None],
    "cash_diff_basket": [None, None, None, -10, None],
    "dividend": [None, None, None, 30, None],
    "unrealized_change": [100, 200, 150, 13.80, 36.20],
    "pnl": [99, 298, 167, 33.80, 36.20],
}


def test_golden_ledger(spark, feeds):
    rows = _ledger(spark, golden_feeds(feeds))
    assert [r.biz_date for r in rows] == D
    assert {(r.account, r.exchange, r.security, r.sec_type) for r in rows} == {(MAIN, "0", SEC, "A8")}
    for col, want in EXPECTED.items():
        got = [getattr(r, col) for r in rows]
        assert got == [_dec(w) for w in want], col


def test_golden_ledger_corrected_day5(spark, feeds):
    rows = _ledger(spark, golden_feeds(feeds), DEFAULT_CONFIG.with_(semantics="corrected"))
    day5 = rows[-1]
    assert day5.realized == Decimal("-1850")
    assert day5.pnl == Decimal("-1813.80")
    assert sum(r.pnl for r in rows) == Decimal("-1216")


def _one_security(feeds, log, closes, days=None):
    days = days or D
    return feeds(
        trade_log=log.rows, quotes=quotes(closes, SEC), trading_calendar=calendar(days),
        event_types=EVENT_TYPES, security_types=SECURITY_TYPES,
    )


def test_sell_at_average_cost_goes_short(spark, feeds):
    log = Log().add(D[0], "005_001_001", 100, 200, -200).add(D[1], "005_002_001", 150, 450, 450)
    rows = _ledger(spark, _one_security(feeds, log, {D[0]: 2, D[1]: 3}), end=D[1].isoformat())
    last = rows[-1]
    assert (last.qty, last.cost, last.realized) == (-50, Decimal("-100"), Decimal("150"))


def test_sell_without_row_is_dropped(spark, feeds):
    log = Log().add(D[0], "005_002_001", 100, 250, 250)
    assert _ledger(spark, _one_security(feeds, log, {D[0]: 2}), end=D[0].isoformat()) == []


def test_sell_after_cash_event_realizes_everything(spark, feeds):
    log = Log().add(D[0], "005_002_001", 100, 250, 250).add(D[0], "005_001_002", 0, 0, 0)
    rows = _ledger(spark, _one_security(feeds, log, {D[0]: 2}), end=D[0].isoformat())
    assert [(r.qty, r.cost, r.realized) for r in rows] == [(-100, Decimal("0"), Decimal("250"))]


def test_missing_quote_drops_position(spark, feeds):
    log = Log().add(D[0], "005_001_001", 100, 200, -200)
    rows = _ledger(spark, _one_security(feeds, log, {D[0]: 2, D[2]: 2}), end=D[2].isoformat())
    assert [r.biz_date for r in rows] == [D[0]]


def test_share_movement_does_not_remark(spark, feeds):
    log = Log().add(D[0], "005_001_001", 100, 200, -200).add(D[0], "005_003_003", 100, 0, 0)
    rows = _ledger(spark, _one_security(feeds, log, {D[0]: 2}), end=D[0].isoformat())
    assert [(r.qty, r.market_value) for r in rows] == [(200, Decimal("200"))]


def test_delivery_without_row_opens_positive(spark, feeds):
    log = Log().add(D[0], "005_004_054", 100, 0, 0)
    rows = _ledger(spark, _one_security(feeds, log, {D[0]: 2}), end=D[0].isoformat())
    assert [(r.qty, r.cost) for r in rows] == [(100, Decimal("0"))]


def test_delivery_against_zero_sets_anomaly(spark, feeds):
    log = (Log().add(D[0], "005_001_001", 100, 200, -200).add(D[0], "005_004_002", 100, 0, 0)
           .add(D[0], "005_004_054", 50, 0, 0))
    rows = _ledger(spark, _one_security(feeds, log, {D[0]: 2}), end=D[0].isoformat())
    assert rows[0].anomaly is True
    assert rows[0].qty == -50


def test_unrealized_change_after_a_gap(spark, feeds):
    # U = 40 on day 1; no row on day 2 (no quote); U = 10 on day 3 after a new buy.
    log = Log().add(D[0], "005_001_001", 100, 160, -160).add(D[2], "005_001_001", 10, 10, -10)
    rows = _ledger(spark, _one_security(feeds, log, {D[0]: 2, D[2]: 2}), end=D[2].isoformat())
    assert [r.biz_date for r in rows] == [D[0], D[2]]
    assert rows[-1].unrealized_change == Decimal("10")


@pytest.mark.parametrize("code,qty,want", [
    ("005_002_003", 200, Decimal("5")),
    ("005_002_003", 750, Decimal("7.5")),
    ("005_001_003", 200, Decimal("-2")),
])
def test_basket_cash(spark, feeds, code, qty, want):
    log = Log().add(D[0], code, qty, 0, 0)
    base = feeds(
        trade_log=log.rows, quotes=quotes({d: 2 for d in D}, SEC), trading_calendar=calendar(D),
        event_types=EVENT_TYPES, security_types=SECURITY_TYPES,
        etf_baskets=[(SEC, None, D[0].isoformat(), 500, Decimal("5.00"))],
    )
    rows = [r for r in _ledger(spark, base, end=D[2].isoformat()) if r.cash_diff_basket is not None]
    assert [(r.biz_date, r.cash_diff_basket) for r in rows] == [(D[1], want)]


def test_restart_from_snapshot_equals_one_run(spark, feeds):
    base = golden_feeds(feeds)
    tables = Tables(spark, base)
    whole = lg.daily_ledger(tables, D[0].isoformat(), D[-1].isoformat()).collect()
    first = lg.daily_ledger(tables, D[0].isoformat(), D[1].isoformat())
    opening = first.filter(first.biz_date == D[1])
    second = lg.daily_ledger(tables, D[2].isoformat(), D[-1].isoformat(), opening=opening).collect()
    chained = first.collect() + second
    assert sorted(chained, key=_row_key) == sorted(whole, key=_row_key)


def test_shuffled_input_changes_nothing(spark, feeds):
    base = golden_feeds(feeds)
    tables = Tables(spark, base)
    a = lg.daily_ledger(tables, D[0].isoformat(), D[-1].isoformat()).collect()
    shuffled = Tables(spark, base)
    shuffled._cache["trade_log"] = tables.trade_log.repartition(7).orderBy("net")
    b = lg.daily_ledger(shuffled, D[0].isoformat(), D[-1].isoformat()).collect()
    assert sorted(a, key=_row_key) == sorted(b, key=_row_key)


def test_time_strings(spark, feeds):
    assert t(D[0]) == "20240304100000"


def test_ranges_chained_through_the_written_table_equal_one_run(spark, feeds, tmp_path):
    base = golden_feeds(feeds)
    tables = Tables(spark, base)
    whole = lg.daily_ledger(tables, D[0].isoformat(), D[-1].isoformat()).collect()
    ranges = [(D[0].isoformat(), D[1].isoformat()), (D[2].isoformat(), D[2].isoformat()),
              (D[3].isoformat(), D[-1].isoformat())]
    chained = lg.daily_ledger_in_ranges(tables, ranges, str(tmp_path / "ledger")).collect()
    assert sorted(chained, key=_row_key) == sorted(whole, key=_row_key)


def test_year_ranges():
    assert lg.year_ranges("2023-11-01", "2025-02-28") == [
        ("2023-11-01", "2023-12-31"), ("2024-01-01", "2024-12-31"), ("2025-01-01", "2025-02-28")]
    with pytest.raises(ValueError):
        lg.year_ranges("2024-02-01", "2024-01-01")
    assert lg.period_ranges("2024-02-15", "2024-11-03", 3) == [
        ("2024-02-15", "2024-03-31"), ("2024-04-01", "2024-06-30"), ("2024-07-01", "2024-09-30"),
        ("2024-10-01", "2024-11-03")]
    with pytest.raises(ValueError):
        lg.period_ranges("2024-01-01", "2024-12-31", 5)
