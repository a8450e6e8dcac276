"""Accounting identity of the ledger on random buys and covered sells.

With only buys and sells that never exceed the position, a quote every day
and no valuation prices, the P&L summed over all rows equals the net cash of
the fills plus the market value held at the end.  Average-cost rounding must
neither create nor lose money, so the identity holds to the cent.  The fills
are made up for the test.
"""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from builders import EVENT_TYPES, SECURITY_TYPES, Log, calendar, money, quotes, week
from ledgerflow.plans import ledger as lg
from ledgerflow.sources.tables import Tables

DAYS = week("2024-03-04", 6)


@pytest.mark.parametrize("seed", [11, 12])
def test_total_pnl_equals_net_cash_plus_final_market_value(spark, feeds, seed):
    rng = random.Random(seed)
    log, quote_rows, net_cash = Log(), [], Decimal(0)
    for sec in ["510001", "510002", "600003"]:
        held = 0
        closes = {d: round(rng.uniform(1.0, 5.0), 3) for d in DAYS}
        quote_rows += quotes(closes, sec)
        for d in DAYS:
            for _ in range(rng.randint(0, 3)):
                fee = money(rng.uniform(0.1, 3))
                if held and rng.random() < 0.4:
                    q = rng.randint(1, held)
                    gross = money(q * closes[d] * rng.uniform(0.98, 1.02))
                    log.add(d, "005_002_001", q, gross, gross - fee, security=sec)
                    held -= q
                    net_cash += gross - fee
                else:
                    q = rng.randrange(100, 2000, 100)
                    gross = money(q * closes[d] * rng.uniform(0.98, 1.02))
                    log.add(d, "005_001_001", q, gross, -(gross + fee), security=sec)
                    held += q
                    net_cash -= gross + fee
    base = feeds(trade_log=log.rows, quotes=quote_rows, trading_calendar=calendar(DAYS),
                 event_types=EVENT_TYPES, security_types=SECURITY_TYPES)
    rows = lg.daily_ledger(Tables(spark, base), DAYS[0].isoformat(), DAYS[-1].isoformat()).collect()
    total_pnl = sum(r.pnl for r in rows)
    final_value = sum(r.market_value for r in rows if r.biz_date == DAYS[-1])
    assert total_pnl == net_cash + final_value
