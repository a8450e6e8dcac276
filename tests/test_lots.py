"""Results by lots and position checks against a plain queue of lots; all fills are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from ledgerflow.plans import jobs
from ledgerflow.sources.tables import SCHEMAS, read_table

FILLS = ["fill_id", "occur_time", "holder", "security", "buy_sell", "open_close", "qty", "price", "fee"]


def day_of(text):
    try:
        return dt.datetime.strptime(text[:8], "%Y%m%d").date() if text[:8].isdigit() else None
    except ValueError:
        return None


def by_day(fills, contracts):
    """(day, holder, security) -> state after its fills, from a queue of single lots."""
    state, days = {}, {}
    good = [f for f in fills if day_of(f["occur_time"]) and f["buy_sell"] in ("B", "S") and f["open_close"] in ("O", "C")
            and f["qty"] and f["qty"] > 0 and f["price"] is not None and f["security"] in contracts]
    for f in sorted(good, key=lambda f: (f["occur_time"], f["fill_id"])):
        key = f["holder"], f["security"]
        lots = state.setdefault(key, {"L": deque(), "S": deque()})
        day = days.setdefault((day_of(f["occur_time"]), *key), {"unmatched": 0, "realized": Decimal(0), "fee": Decimal(0)})
        day["fee"] += f["fee"] or 0
        opens = f["open_close"] == "O"
        side = "L" if (f["buy_sell"] == "B") == opens else "S"
        if opens:
            lots[side].append([f["qty"], f["price"]])
        left = 0 if opens else f["qty"]
        while left and lots[side]:
            lot = lots[side][0]
            n = min(left, lot[0])
            gain = (f["price"] - lot[1]) * n * contracts[f["security"]]
            day["realized"] += gain if side == "L" else -gain
            lot[0] -= n
            left -= n
            if not lot[0]:
                lots[side].popleft()
        day["unmatched"] += left
        day["open"] = {s: [tuple(lot) for lot in lots[s]] for s in "LS"}
    return days


def plain_pnl(fills, contracts, prices, trading_days):
    days = by_day(fills, contracts)
    last = max((p["biz_date"] for p in prices), default=None)
    known = defaultdict(dict)
    for p in prices:
        if p["settle_price"] is not None:
            known[p["security"]][p["biz_date"]] = p["settle_price"]
    out = []
    for key in {k[1:] for k in days}:
        own = {k[0]: v for k, v in days.items() if k[1:] == key}
        first, before, now = min(own), Decimal(0), None
        for day in sorted(set(own) | {d for d in trading_days if last and first < d <= last}):
            now = own.get(day) or now | {"unmatched": 0, "realized": Decimal(0), "fee": Decimal(0)}
            qty = {s: sum(n for n, _ in now["open"][s]) for s in "LS"}
            if day not in own and not qty["L"] + qty["S"]:
                continue
            seen = [d for d in known[key[1]] if d <= day]
            value = Decimal(0)
            if seen:
                price = known[key[1]][max(seen)]
                value = sum((price - p) * n * sign for s, sign in (("L", 1), ("S", -1)) for n, p in now["open"][s])
            value *= contracts[key[1]]
            out.append((day, *key, qty["L"], qty["S"], now["unmatched"], now["realized"], value, now["fee"],
                        now["realized"] - now["fee"] + value - before))
            before = value
    return sorted(out)


def plain_differences(fills, contracts, snapshots):
    days = by_day(fills, contracts)
    found = defaultdict(int)
    for row in {(day_of(s["occur_time"]), s["holder"], s["security"], {"B": "L", "S": "S"}.get(s["buy_sell"]), s["qty"])
                for s in snapshots}:
        if row[0]:
            found[row[:4]] += row[4]
    out = []
    dates = {k[0] for k in found}
    keys = {k[1:] for k in found} | {(*k[1:], s) for k in days for s in "LS"}
    history = defaultdict(list)
    for day, *key in days:
        history[tuple(key)].append(day)
    for holder, security, side in keys:
        own = history[holder, security]
        for date in dates:
            last = max((d for d in own if d <= date), default=None)
            qty = sum(n for n, _ in days[last, holder, security]["open"][side]) if last and side else 0
            delivered = found.get((date, holder, security, side), 0)
            if qty != delivered:
                out.append((date, holder, security, side, qty, delivered, qty - delivered))
    return sorted(out, key=str)


def made_up(rnd):
    start = dt.date(2024, 3, 1)
    fills = []
    for i in range(600):
        day = (start + dt.timedelta(rnd.randrange(25))).strftime("%Y%m%d") + rnd.choice(["090000", "100000", "100000"])
        fills.append((
            i, rnd.choice([day] * 30 + ["2024-03-05 10:00:00", "20241399"]), rnd.choice("AB"), rnd.choice(["F1", "F2", "O1", "zz"]),
            rnd.choice("BS"), rnd.choice("OOC"), rnd.choice([1, 2, 5, 9, 40, 0, -3]),
            rnd.choice([None] + [Decimal(rnd.randrange(1, 99_999)) / 1000] * 20), rnd.choice([None, Decimal("1.25")])))
    prices = [(start + dt.timedelta(d), s, rnd.choice([None, Decimal(rnd.randrange(9_000)) / 100]))
              for d in range(5, 20) for s in ("F1", "F2") if rnd.random() < 0.7]
    snapshots = [((start + dt.timedelta(rnd.randrange(0, 30, 3))).strftime("%Y%m%d"), rnd.choice("ABC"), rnd.choice(["F1", "F2"]), "n", "X",
                  "FU", rnd.choice(["B", "S", "T", None]), rnd.randrange(9), None, None, None) for _ in range(60)]
    calendar = [("CHINA_EX", start + dt.timedelta(d), (start + dt.timedelta(d)).weekday() < 5) for d in range(40)]
    return {"derivative_fills": fills, "derivative_contracts": [("F1", "X", "FU", 10), ("F2", "X", "FU", 300), ("O1", "X", "EO", 1)],
            "derivative_prices": prices, "derivative_positions": snapshots + snapshots[:9], "trading_calendar": calendar}


def check(spark, base):
    def rows(name):
        return [r.asDict() for r in read_table(spark, base, name).collect()]

    contracts = {r["security"]: r["multiplier"] for r in rows("derivative_contracts")}
    trading = {r["cal_date"] for r in rows("trading_calendar") if r["is_trading"] and r["cal_code"] == "CHINA_EX"}
    fills = rows("derivative_fills")
    got = sorted(tuple(r) for r in jobs.derivatives_pnl_fifo(spark, base).collect())
    assert got == plain_pnl(fills, contracts, rows("derivative_prices"), trading)
    differences = sorted((tuple(r) for r in jobs.derivative_position_check(spark, base).collect()), key=str)
    assert differences == plain_differences(fills, contracts, rows("derivative_positions"))
    return got, differences


@pytest.mark.parametrize("seed", [1, 2])
def test_random_fills_equal_a_queue_of_lots(spark, feeds, seed):
    got, differences = check(spark, feeds(**made_up(random.Random(seed))))
    assert got and differences


def test_example_fills_equal_a_queue_of_lots(spark, data_root):
    check(spark, os.path.join(data_root, "sf0.001"))


def test_no_rows(spark, feeds):
    base = feeds()
    assert jobs.derivatives_pnl_fifo(spark, base).count() == 0
    assert jobs.derivative_position_check(spark, base).count() == 0


def test_invalid_fills_are_kept_apart(spark, feeds, tmp_path):
    good = (1, "20240304100000", "A", "F1", "B", "O", 5, Decimal("2.5"), None)
    changes = {"occur_time": "2024-03-04 10:00", "buy_sell": "X", "open_close": "", "qty": 0, "price": None, "security": "F9"}
    bad = [tuple(v if c != name else other for c, v in zip(FILLS, good, strict=True)) for name, other in changes.items()]
    base = feeds(derivative_fills=[good, *bad], derivative_contracts=[("F1", "X", "FU", 10)])
    assert jobs.derivatives_pnl_fifo(spark, base, quarantine=f"{tmp_path}/bad").count() == 1
    problems = [r.problem for r in spark.read.parquet(f"{tmp_path}/bad").collect()]
    assert sorted(problems) == ["buy_sell", "contract", "date", "open_close", "price", "qty"]
    assert FILLS == SCHEMAS["derivative_fills"].fieldNames()
