"""The Spark ledger agrees with a plain day-by-day model on random small feeds.

The feeds are generated here and are made up for the test.  They include odd
rows on purpose: NULL quantities and amounts, unreadable times, events on
closed days, unknown event codes and security types, missing and NULL
quotes, exact repeated quotes, temporary fund codes, pooled-account rows with
and without a route, and valuation prices that are NULL or come from another
view.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

import ledger_model
from builders import EVENT_TYPES, MAIN, POOL, VALUATION, calendar, money, price, week
from ledgerflow.config import DEFAULT_CONFIG
from ledgerflow.plans import ledger as lg
from ledgerflow.sources.tables import Tables

DAYS = week("2024-03-04", 12)
HOLIDAY = DAYS[5]
OPEN_DAYS = [d for d in DAYS if d != HOLIDAY]

# (exchange, security, type): a fund with a temporary code, two more funds,
# two stocks and a security whose type is missing from the dictionary.
INSTRUMENTS = [
    ("0", "510999", "A8"), ("0", "910999", "A8"), ("1", "159999", "A8"), ("0", "511999", "A3"),
    ("0", "600001", "A0"), ("1", "000002", "A0"), ("0", "700001", "Z9"),
]
SECURITY_TYPES = [("A8", "fund"), ("A3", "fund"), ("A0", "stock")]
CODES = [c for c, _ in EVENT_TYPES if c.startswith("005")] + ["009_999_999"]
WEIGHTED = CODES + ["005_001_001"] * 12 + ["005_002_001"] * 8 + ["005_001_003", "005_002_003"] * 3


def _maybe(rng, value, p):
    return None if rng.random() < p else value


def make_feeds(seed: int):
    rng = random.Random(seed)
    all_days = [DAYS[0] + dt.timedelta(days=i) for i in range((DAYS[-1] - DAYS[0]).days + 1)]
    trades = []
    for i in range(260):
        exch, sec, stype = rng.choice(INSTRUMENTS)
        day = rng.choice(OPEN_DAYS) if rng.random() < 0.85 else rng.choice(all_days)
        settle = day + dt.timedelta(days=rng.randint(0, 4))
        code = rng.choice(WEIGHTED)
        account = rng.choice([MAIN] * 6 + [POOL] * 3 + ["123456789012"])
        if account == POOL:
            sec = rng.choice(["510999", "159999", "511999", "600001"])
        qty = _maybe(rng, rng.randrange(0, 3000, 100), 0.05)
        gross = _maybe(rng, money(rng.uniform(0, 8000)), 0.04)
        fee = money(rng.uniform(0, 5))
        net = None if gross is None else (-(gross + fee) if code[4:7] == "001" else gross - fee)
        net = _maybe(rng, net, 0.02)
        occur = day.strftime("%Y%m%d") + "103000"
        if rng.random() < 0.02:
            occur = day.isoformat() + " 10:30:00"
        settle_s = _maybe(rng, settle.strftime("%Y%m%d") + "150000", 0.05)
        if rng.random() < 0.02:
            exch, stype = None, None
        trades.append((i + 1, occur, settle_s, account, code, exch, sec, stype, qty, gross, net))

    quotes = []
    for d in OPEN_DAYS:
        for exch, sec, stype in INSTRUMENTS:
            if sec == "910999" or rng.random() < 0.1:
                continue
            p = _maybe(rng, price(round(rng.uniform(0.8, 4.0), 3)), 0.03)
            row = (d.strftime("%Y%m%d") + "150000", exch, sec, stype, p)
            quotes.append(row)
            if rng.random() < 0.05:
                quotes.append(row)

    baskets = []
    for d in OPEN_DAYS:
        for sec, listed in [("910999", "510999"), ("159999", None), ("511999", None), ("510999", None)]:
            unit = rng.choice([500, 1000])
            cash = _maybe(rng, money(rng.uniform(-50, 50)), 0.05)
            baskets.append((sec, listed, d.isoformat(), unit, cash))

    fair = []
    for d in OPEN_DAYS:
        for market, sec in [("XSHG", "510999"), ("XSHE", "159999"), ("XSHG", "600001")]:
            if rng.random() < 0.5:
                continue
            p = _maybe(rng, price(round(rng.uniform(0.8, 4.0), 5)), 0.1)
            hold = d.strftime("%Y%m%d")
            fair.append((hold, market, sec, p, "2", VALUATION, "01"))
            fair.append((hold, market, sec, p, "2", VALUATION, "01"))
            fair.append((hold, market, sec, price(9.9), "1", VALUATION, "01"))

    cal = calendar(DAYS, closed=(HOLIDAY,))
    return dict(trade_log=trades, quotes=quotes, trading_calendar=cal, event_types=EVENT_TYPES,
                security_types=SECURITY_TYPES, etf_baskets=baskets, fair_prices=fair)


FIELDS = {
    "sec_type_name": "name", "close_price": "close", "fair_price": "fair", "qty": "qty", "cost": "cost",
    "market_value": "mv", "realized": "realized", "fee": "fee", "in_kind": "in_kind", "cash_subst": "cash_subst",
    "cash_refund": "cash_refund", "cash_diff_settled": "cash_diff_settled", "cash_diff_basket": "cash_diff_basket",
    "dividend": "dividend", "unrealized_change": "unrealized_change", "pnl": "pnl",
}


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return abs(Decimal(a) - Decimal(b)) <= Decimal("0.0001")
    return a == b


@pytest.mark.parametrize("seed,chained", [(1, False), (2, False), (3, False), (4, False), (5, True), (6, True)])
def test_ledger_matches_day_by_day_model(spark, feeds, tmp_path, seed, chained):
    tables_rows = make_feeds(seed)
    base = feeds(**tables_rows)
    start, end = OPEN_DAYS[0], OPEN_DAYS[-1]
    if chained:
        # Three ranges chained through the written table, cut mid-week and at the holiday.
        cuts = [(OPEN_DAYS[0], OPEN_DAYS[3]), (OPEN_DAYS[4], OPEN_DAYS[6]), (OPEN_DAYS[7], OPEN_DAYS[-1])]
        ranges = [(a.isoformat(), b.isoformat()) for a, b in cuts]
        got = lg.daily_ledger_in_ranges(Tables(spark, base), ranges, str(tmp_path / "ledger")).collect()
    else:
        got = lg.daily_ledger(Tables(spark, base), start.isoformat(), end.isoformat()).collect()
    want = ledger_model.run(
        tables_rows["trade_log"], tables_rows["quotes"], tables_rows["trading_calendar"], EVENT_TYPES,
        SECURITY_TYPES, tables_rows["etf_baskets"], tables_rows["fair_prices"], start, end, DEFAULT_CONFIG,
    )
    got_by_key = {(r.biz_date, r.account, r.exchange, r.security, r.sec_type): r for r in got}
    assert len(got_by_key) == len(got)
    assert set(got_by_key) == set(want)
    mismatches = []
    for key, r in got_by_key.items():
        m = want[key]
        for col, field in FIELDS.items():
            if not _close(getattr(r, col), m.get(field)):
                mismatches.append((key, col, getattr(r, col), m.get(field)))
    assert not mismatches, mismatches[:10]
    assert len(got) > 20
