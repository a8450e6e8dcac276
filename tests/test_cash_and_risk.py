"""Paired statement lines, unsettled cash and value at risk against plain versions; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from builders import money, price, t
from ledgerflow.operators import matching
from ledgerflow.plans import jobs
from ledgerflow.sql import REFERENCE_SQL
from reference_rows import compare

MONDAY = dt.date(2024, 4, 1)
EXCHANGES = {"0": "XSHG", "2": "XSHG", "1": "XSHE"}


def plain_pairs(lines, events):
    """Every line looks through all free events."""
    free = sorted((e for e in events if None not in e), key=lambda e: (e[1], e[0]))
    rows = []
    for day, amount in sorted(line for line in lines if None not in line):
        fits = [e for e in free if e[2] == amount and 0 <= (day - e[1]).days <= 3]
        if fits:
            free.remove(fits[0])
            rows.append((fits[0][0], fits[0][1], day, amount))
        else:
            rows.append((None, None, day, amount))
    return Counter(rows + [(e[0], e[1], None, e[2]) for e in free])


def test_lines_pair_as_if_each_looked_through_all_events(spark):
    rng = random.Random(5)
    day = lambda: rng.choice([None] + [MONDAY + dt.timedelta(days=i) for i in range(25)])
    amount = lambda: rng.choice([None, money(-100), money(100), money(100), money(200), money(700)])
    lines = [(day(), amount()) for _ in range(400)]
    events = [(i, day(), amount()) for i in range(400)]
    found = matching.match_lines(
        spark.createDataFrame(lines, "line_date date, amount decimal(18,2)"),
        spark.createDataFrame(events, "log_id bigint, booking_date date, amount decimal(18,2)"))
    assert Counter(map(tuple, found.collect())) == plain_pairs(lines, events)


def test_nothing_to_pair(spark):
    lines = spark.createDataFrame([], "line_date date, amount decimal(18,2)")
    events = spark.createDataFrame([(1, MONDAY, money(5))], "log_id bigint, booking_date date, amount decimal(18,2)")
    assert [tuple(r) for r in matching.match_lines(lines, events).collect()] == [(1, MONDAY, None, money(5))]
    assert matching.match_lines(lines, events.limit(0)).collect() == []


def trade(i, occur, settle, net, account="A"):
    return (i, occur, settle, account, "005_001_001", "0", "510001", "A8", 1, money(net), money(net))


def test_unsettled_cash_with_odd_dates(spark, feeds, tmp_path):
    friday, tuesday = dt.date(2024, 4, 5), dt.date(2024, 4, 9)
    calendar = [("CHINA_EX", MONDAY + dt.timedelta(days=i), (MONDAY + dt.timedelta(days=i)).weekday() < 5) for i in range(12)]
    log = [
        trade(1, t(friday), t(tuesday), 10), trade(2, t(friday), t(tuesday), -4), trade(3, t(friday), t(friday), 99),
        trade(4, "20240330100000", "99990101000000", None, "B"),  # open before and after the calendar
        trade(5, t(friday), None, 7), trade(6, "2024-04-05 10:00:00", t(tuesday), 7), trade(7, t(tuesday), t(friday), 7),
        trade(8, "20240406100000", "20240407100000", 3, "C"),  # only open on a weekend
    ]
    base = feeds(trade_log=log, trading_calendar=calendar + calendar[:3])
    found = jobs.unsettled_cash(spark, base, quarantine=str(tmp_path / "undated"))
    assert compare(found, base, REFERENCE_SQL["unsettled_cash"]) is None
    assert {tuple(r) for r in found.where("account = 'A'").collect()} == {
        (friday, "A", money(10), money(4), 2), (dt.date(2024, 4, 8), "A", money(10), money(4), 2)}
    assert found.where("account = 'B'").count() == 10
    assert {r.log_id for r in spark.read.parquet(str(tmp_path / "undated")).collect()} == {5, 6}
    assert jobs.unsettled_cash(spark, feeds()).collect() == []


def plain_risk(holdings, quotes, days, start):
    closes = defaultdict(set)
    for time, exchange, security, sec_type, close in quotes:
        closes[time[:8], exchange, security, sec_type].add(close)
    prices = defaultdict(set)
    for (day, exchange, security, _), found in closes.items():
        found = found - {None}
        if len(found) == 1 and exchange in EXCHANGES:
            prices[day, EXCHANGES[exchange], security] |= found
    price_of = {k: min(v) for k, v in prices.items() if len(v) == 1}
    names = [d.strftime("%Y%m%d") for d in days]
    rows = {}
    held = {(h[0][:8], h[1], EXCHANGES.get(h[4]), h[2], h[6]) for h in holdings}
    for day, holder in {(h[0], h[1]) for h in held if h[0] in names and h[0] >= start}:
        at, total, unpriced, gains = names.index(day), Decimal(0), 0, [0.0] * 100
        for _, _, market, security, qty in (h for h in held if h[:2] == (day, holder)):
            now = price_of.get((day, market, security))
            if now is None:
                unpriced += 1
                continue
            total += qty * now
            for k in range(100):
                if at - k >= 1:
                    new, old = (price_of.get((names[i], market, security)) for i in (at - k, at - k - 1))
                    if new and old and new > 0 and old > 0:
                        gains[k] += float(qty * now) * (float(new) / float(old) - 1)
        rows[day, holder] = (total, -sorted(gains)[4], unpriced)
    return rows


def test_value_at_risk_equals_replaying_each_day(spark, feeds):
    rng = random.Random(8)
    days = [d for i in range(190) if (d := dt.date(2023, 10, 9) + dt.timedelta(days=i)).weekday() < 5]
    calendar = [("CHINA_EX", d, True) for d in days]
    quotes = [(t(d), e, s, "A0", price(rng.choice([None, 0, *[rng.uniform(5, 9) for _ in range(30)]])))
              for d in days for e, s in (("0", "600001"), ("1", "000001"), ("4", "00700")) if rng.random() > 0.03]
    quotes += rng.sample(quotes, 20)
    quotes += [(q[0], q[1], q[2], rng.choice(["A0", "A8"]), price(6)) for q in rng.sample(quotes, 10)]
    holdings = [(t(d), h, s, "name", e, "A0", rng.randint(-5, 900), 0, 0, 0, 0, 0)
                for d in [*days[-15:], days[-1] + dt.timedelta(days=9)] for h in ("H1", "H2")
                for e, s in (("0", "600001"), ("2", "600001"), ("1", "000001"), (None, "600001"), ("1", "999999")) if rng.random() > 0.2]
    holdings += holdings[:9]
    base = feeds(trading_calendar=calendar, quotes=quotes, holdings=holdings)
    found = {(r.biz_date.strftime("%Y%m%d"), r.holder): (r.market_value, r.value_at_risk, r.unpriced)
             for r in jobs.holdings_value_at_risk(spark, base).collect()}
    want = plain_risk(holdings, quotes, days, "20240401")
    assert found.keys() == want.keys() and len(want) > 10
    for key, (value, loss, unpriced) in want.items():
        assert found[key] == (value, pytest.approx(loss, abs=1e-6), unpriced)
