"""The opt-in corrected booking rules, one small hand-worked case each.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import EVENT_TYPES, SECURITY_TYPES, Log, calendar, quotes, week
from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.plans import ledger as lg
from ledgerflow.sources.tables import Tables

D = week("2024-03-04", 5)
SEC = "510001"
CORRECTED = DEFAULT_CONFIG.with_(semantics="corrected")


def _run(spark, feeds, log, closes, end=None, cfg=CORRECTED, days=None, closed=()):
    base = feeds(trade_log=log.rows, quotes=quotes(closes, SEC), trading_calendar=calendar(days or D, closed),
                 event_types=EVENT_TYPES, security_types=SECURITY_TYPES)
    rows = lg.daily_ledger(Tables(spark, base), D[0].isoformat(), (end or D[-1]).isoformat(), cfg).collect()
    return sorted(rows, key=lambda r: r.biz_date)


def test_sell_without_row_is_applied(spark, feeds):
    rows = _run(spark, feeds, Log().add(D[0], "005_002_001", 100, 250, 250), {D[0]: 2}, end=D[0])
    assert [(r.qty, r.cost, r.realized) for r in rows] == [(-100, Decimal("0"), Decimal("250"))]


def test_missing_quote_carries_at_last_close(spark, feeds):
    rows = _run(spark, feeds, Log().add(D[0], "005_001_001", 100, 200, -200), {D[0]: 2, D[2]: 3}, end=D[2])
    assert [(r.biz_date, r.qty, r.close_price, r.market_value) for r in rows] == [
        (D[0], 100, Decimal("2"), Decimal("200")), (D[1], 100, Decimal("2"), Decimal("200")),
        (D[2], 100, Decimal("3"), Decimal("300")),
    ]


def test_share_movement_re_marks(spark, feeds):
    log = Log().add(D[0], "005_001_001", 100, 200, -200).add(D[0], "005_003_003", 100, 0, 0)
    rows = _run(spark, feeds, log, {D[0]: 2}, end=D[0])
    assert [(r.qty, r.market_value) for r in rows] == [(200, Decimal("400"))]


def test_exercise_delivery_realizes_without_earlier_sell(spark, feeds):
    log = Log().add(D[0], "005_001_001", 100, 200, -200).add(D[0], "005_004_054", 40, 0, 0)
    rows = _run(spark, feeds, log, {D[0]: 2}, end=D[0])
    assert [(r.qty, r.cost, r.realized) for r in rows] == [(60, Decimal("120"), Decimal("-80"))]


def test_delivery_without_row_opens_short(spark, feeds):
    rows = _run(spark, feeds, Log().add(D[0], "005_004_054", 100, 0, 0), {D[0]: 2}, end=D[0])
    assert [(r.qty, r.cost) for r in rows] == [(-100, Decimal("0"))]


def test_in_kind_receipt_without_quote_uses_last_close(spark, feeds):
    log = Log().add(D[0], "005_001_001", 100, 200, -200).add(D[1], "005_001_003", 100, 0, 0)
    rows = _run(spark, feeds, log, {D[0]: 2}, end=D[1])
    day2 = rows[-1]
    assert (day2.qty, day2.cost, day2.in_kind, day2.market_value) == (
        200, Decimal("400"), Decimal("200"), Decimal("400"))


def test_event_on_closed_day_books_next_trading_day(spark, feeds):
    saturday = D[4] + dt.timedelta(days=1)
    log = Log().add(saturday, "005_001_001", 100, 200, -200)
    monday = D[4] + dt.timedelta(days=3)
    days = D + [monday]
    base = feeds(trade_log=log.rows, quotes=quotes({monday: 2}, SEC), trading_calendar=calendar(days),
                 event_types=EVENT_TYPES, security_types=SECURITY_TYPES)
    classic = lg.daily_ledger(Tables(spark, base), D[0].isoformat(), monday.isoformat()).collect()
    corrected = lg.daily_ledger(Tables(spark, base), D[0].isoformat(), monday.isoformat(), CORRECTED).collect()
    assert classic == []
    assert [(r.biz_date, r.qty) for r in corrected] == [(monday, 100)]


def test_basket_cash_follows_an_event_moved_from_a_closed_day(spark, feeds):
    saturday, monday, tuesday = (D[4] + dt.timedelta(days=n) for n in (1, 3, 4))
    log = Log().add(saturday, "005_002_003", 100, 0, 0).add(D[0], "005_001_001", 500, 1000, -1000)
    base = feeds(trade_log=log.rows, quotes=quotes({d: 2 for d in [*D, monday, tuesday]}, SEC),
                 trading_calendar=calendar([*D, monday, tuesday]), event_types=EVENT_TYPES, security_types=SECURITY_TYPES,
                 etf_baskets=[(SEC, SEC, monday.isoformat(), 100, Decimal("7.50"))])
    t = Tables(spark, base)
    rows = {cfg.semantics: {r.biz_date: r.cash_diff_basket for r in lg.daily_ledger(
        t, D[0].isoformat(), tuesday.isoformat(), cfg).collect()} for cfg in (DEFAULT_CONFIG, CORRECTED)}
    assert abs(rows["corrected"][tuesday]) == Decimal("7.5")
    assert not any(rows[DEFAULT_CONFIG.semantics].values())
