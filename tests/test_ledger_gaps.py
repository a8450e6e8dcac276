"""Positions and events that must survive closures, conflicting quotes and shared listed codes.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import EVENT_TYPES, SECURITY_TYPES, Log, calendar, quotes, week
from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.plans import jobs
from ledgerflow.plans import ledger as lg
from ledgerflow.sources.tables import Tables

D = week("2024-03-04", 3)


def _rows(spark, base, start, end):
    rows = lg.daily_ledger(Tables(spark, base), start.isoformat(), end.isoformat()).collect()
    return {(r.biz_date, r.security): r for r in rows}


def test_cash_difference_books_after_a_long_closure(spark, feeds):
    last, first = dt.date(2024, 3, 1), dt.date(2024, 4, 15)
    closed = tuple(last + dt.timedelta(days=i) for i in range(1, (first - last).days))
    base = feeds(
        trade_log=Log().add(last, "005_002_011", 0, 12, 12).rows, quotes=quotes({last: 2, first: 2}),
        trading_calendar=calendar([last, first], closed), event_types=EVENT_TYPES, security_types=SECURITY_TYPES)
    assert _rows(spark, base, first, first)[first, "510001"].cash_diff_settled == 12


def test_refund_settled_on_a_closed_day_books_in_a_range_that_starts_after_it(spark, feeds):
    event, sunday, monday = dt.date(2024, 2, 1), dt.date(2024, 3, 3), dt.date(2024, 3, 4)
    base = feeds(
        trade_log=Log().add(event, "005_002_012", 0, 12, 12, exchange="1", settle=sunday).rows,
        trading_calendar=calendar([event, monday]), event_types=EVENT_TYPES, security_types=SECURITY_TYPES)
    corrected = DEFAULT_CONFIG.with_(semantics="corrected")
    for start in (event, monday):
        fills = lg.booked_fills(Tables(spark, base), start.isoformat(), monday.isoformat(), corrected)
        assert [r.booking_date for r in fills.collect()] == [monday]


def test_position_outlives_a_day_with_two_prices(spark, feeds):
    base = feeds(
        trade_log=Log().add(D[0], "005_001_001", 100, 200, -200).rows,
        quotes=quotes(dict(zip(D, [2, 2, 3], strict=True))) + quotes({D[1]: 5}),
        trading_calendar=calendar(D), event_types=EVENT_TYPES, security_types=SECURITY_TYPES)
    rows = _rows(spark, base, D[0], D[2])
    assert [rows[d, "510001"].qty for d in D] == [100] * 3
    assert [rows[d, "510001"].close_price for d in D] == [2, None, 3]
    assert rows[D[2], "510001"].market_value == 300


def test_two_temporary_codes_share_a_listed_code(spark, feeds):
    base = feeds(
        trade_log=Log().add(D[0], "005_001_001", 100, 200, -200, security="910001").rows,
        quotes=quotes(dict.fromkeys(D, 2), "910001") + quotes(dict.fromkeys(D, 4), "910009"),
        trading_calendar=calendar(D), event_types=EVENT_TYPES, security_types=SECURITY_TYPES,
        etf_baskets=[(code, "510001", D[0].isoformat(), 500, Decimal(5)) for code in ("910001", "910009")])
    rows = _rows(spark, base, D[0], D[2])
    assert [rows[d, "510001"].market_value for d in D] == [200] * 3


def test_booking_jobs_mark_at_the_close(spark, data_root):
    for job in (jobs.book_acquisitions, jobs.book_disposals, jobs.book_exercises):
        off = job(spark, f"{data_root}/sf0.001").where("abs(market_value - close_price * qty) > 0.01")
        assert off.count() == 0
