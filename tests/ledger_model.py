"""A plain-Python, day-by-day model of the position ledger, for tests only.

It follows the booking rules the way an operator would run them by hand: for
each trading day, carry yesterday's non-zero rows at today's close, select and
aggregate the day's events, apply them one at a time in code order with
merge-or-insert semantics, write the basket cash, overlay valuation prices and
compute the day's P&L from the previous trading day's row.  It shares no code
with the Spark jobs, so agreement between the two is evidence for both.

Arithmetic uses Python decimals at 40 significant digits, without rounding
cost, so comparisons allow a few millionths of drift.
"""

from __future__ import annotations

import decimal
from collections import defaultdict
from decimal import Decimal

CTX = decimal.Context(prec=40, rounding=decimal.ROUND_HALF_UP)

ACQUIRE = {"005_001_001", "005_001_003", "005_001_006"}
DISPOSE = {"005_002_001", "005_002_003"}
EXERCISE = {"005_003_054", "005_004_054"}
CASH_OUT = {"005_001_011", "005_001_012", "005_001_002", "005_004_002", "005_004_003", "005_004_039"}
CASH_IN = {"005_002_025", "005_002_002", "005_002_011", "005_002_012", "005_005_001", "005_003_003",
           "005_003_002", "005_003_005", "005_003_004"}
FEE = "005_005_069"


def nz(x):
    return Decimal(0) if x is None else x


def add(a, b):
    return None if a is None or b is None else CTX.add(a, b)


def sub(a, b):
    return None if a is None or b is None else CTX.subtract(a, b)


def mul(a, b):
    return None if a is None or b is None else CTX.multiply(a, b)


def div(a, b):
    return None if a is None or b is None else CTX.divide(a, b)


def _date8(s):
    if s is None or len(s) < 8 or not s[:8].isdigit():
        return None
    import datetime as dt

    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))
    except ValueError:
        return None


class Row(dict):
    """A ledger row: a dict of column -> value, NULL as None."""


SUBSTITUTIONS = {"005_001_002", "005_002_002"}
DIFFERENCES = {"005_001_011", "005_002_011"}
REFUNDS = {"005_001_012", "005_002_012"}
# Trading days until a cash difference is booked, by exchange.
DIFFERENCE_LAG = {"0": 1, "1": 2}


def booking_day(code, exchange, sec_type, qty, traded, settled, trading_days):
    """The day a row is booked on, or None if it never is."""
    if code in DIFFERENCES:
        if traded not in trading_days or exchange not in DIFFERENCE_LAG:
            return None
        at = trading_days.index(traded) + DIFFERENCE_LAG[exchange]
        return trading_days[at] if at < len(trading_days) else None
    if code in REFUNDS and exchange != "0":
        return settled if exchange == "1" else traded if exchange else None
    if code in SUBSTITUTIONS:
        # Booked once it is known whether this is a Shenzhen fund with shares.
        shenzhen_fund = [(exchange, exchange == "1"), (sec_type, sec_type == "A8"), (qty, qty != 0)]
        ruled_out = any(value is not None and not holds for value, holds in shenzhen_fund)
        if not ruled_out and any(value is None for value, _ in shenzhen_fund):
            return None
    return traded


def basket_amounts(trades, baskets, trading_days, cfg, known_codes):
    """Booking day -> position without its day -> cash by the published basket.

    A fund order settles its cash as late as a cash difference of its exchange.
    """
    orders = defaultdict(list)
    for _, occurred, _, *order, qty, _, _ in trades:
        traded = _date8(occurred)
        booked_on = booking_day("005_001_011", order[2], None, None, traded, None, trading_days)
        if booked_on:
            orders[booked_on, traded, *order].append(qty)

    published = {(fund, day): (listed or fund, unit, cash) for fund, listed, day, unit, cash in baskets}
    direction = {code: sign for code, sign in (("005_001_003", -1), ("005_002_003", 1)) if code in known_codes}
    amounts = defaultdict(lambda: defaultdict(list))
    for (booked_on, traded, account, code, exchange, security, sec_type), shares in orders.items():
        basket = published.get((security, traded.isoformat()))
        if basket is None or code not in direction or account != cfg.main_account or sec_type not in cfg.fund_types:
            continue
        fund, unit, cash = basket
        given = [n for n in shares if n is not None]
        amount = None
        if given and cash is not None:
            # Redeeming less than a unit pays for a whole one.
            ordered = max(sum(given), unit) if direction[code] > 0 else -sum(given)
            amount = (ordered * cash / unit).quantize(Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
        amounts[booked_on][account, exchange, fund, sec_type].append(amount)
    return defaultdict(dict, {
        day: {key: sum(known) if (known := [x for x in terms if x is not None]) else None for key, terms in funds.items()}
        for day, funds in amounts.items()})


def run(trades, quotes, calendar, event_types, security_types, baskets, fair_prices, start, end, cfg):
    trading = sorted({d for code, d, t in calendar if code == cfg.calendar_code and t})
    pos = {d: i for i, d in enumerate(trading)}
    routes = dict(cfg.pool_routes)
    aliases = {}
    for sec, listed, _day, _unit, _cash in baskets:
        if listed is not None and listed != sec:
            aliases[sec] = min(listed, aliases.get(sec, listed))
    ev_codes = {c for c, _ in event_types}
    st_names = dict(security_types)

    def canon(s):
        return aliases.get(s, s)

    # Quotes per day: exact repeats collapse.
    qmap = {}
    for occur, exch, sec, stype, price in quotes:
        qmap[(_date8(occur), exch, sec, stype)] = price

    def prev(day, n):
        i = pos[day] - n
        return trading[i] if i >= 0 else None

    booked = defaultdict(list)
    for _, occurred, settles, acct, code, exch, sec, stype, qty, gross, net in trades:
        day = booking_day(code, exch, stype, qty, _date8(occurred), _date8(settles), trading)
        booked[day].append((acct, code, exch, sec, stype, qty, gross, net))

    funds_cash = basket_amounts(trades, baskets, trading, cfg, ev_codes)
    table = {}  # (day, acct, exch, sec, stype) -> Row
    days = [d for d in trading if start <= d <= end]
    for day in days:
        p1 = prev(day, 1)
        # Carry yesterday's non-zero rows at today's close.
        for (d, acct, exch, sec, stype), r in list(table.items()):
            if d != p1 or r.get("qty") is None or r.get("qty") == 0:
                continue
            key = (day, exch, sec, stype)
            if key not in qmap:
                continue
            price = qmap[key]
            table[(day, acct, exch, sec, stype)] = Row(
                qty=r["qty"], cost=r.get("cost"), name=r.get("name"), close=price, mv=mul(price, Decimal(r["qty"])),
            )

        # The day's events, aggregated on raw codes.
        groups = defaultdict(list)
        for acct, code, exch, sec, stype, qty, gross, net in booked.get(day, ()):
            routed = routes.get(sec) if acct == cfg.pooled_account else None
            if not (acct == cfg.main_account or (acct == cfg.pooled_account and routed in cfg.enabled_spot_accounts)):
                continue
            groups[(acct, code, exch, sec, stype)].append((qty, gross, net))

        events = []
        for (acct, code, exch, sec, stype), rows in groups.items():
            if code not in ev_codes or stype not in st_names:
                continue

            def ssum(vals):
                vals = [v for v in vals if v is not None]
                if not vals:
                    return None
                total = Decimal(0) if not isinstance(vals[0], int) else 0
                for v in vals:
                    total = total + v
                return total

            q = ssum([r[0] for r in rows])
            g = ssum([r[1] for r in rows])
            n = ssum([r[2] for r in rows])
            absn = ssum([abs(r[2]) if r[2] is not None else None for r in rows])
            fee = None if absn is None or g is None else abs(absn - g)
            price = qmap.get((day, exch, sec, stype)) if None not in (exch, sec, stype) else None
            if code in ("005_001_003", "005_002_003"):
                amount = None if price is None or q is None else mul(price, Decimal(q))
            else:
                amount = g
            lacct = cfg.main_account if acct == cfg.main_account else routes.get(sec)
            events.append(dict(acct=lacct, code=code, exch=exch, raw=sec, sec=canon(sec), stype=stype,
                               name=st_names[stype], q=q, a=amount, f=fee, n=n, p=price))
        events.sort(key=lambda e: (e["acct"], e["sec"], e["stype"], e["exch"] or "", e["code"], e["raw"]))

        for e in events:
            key = (day, e["acct"], e["exch"], e["sec"], e["stype"])
            r = table.get(key)
            code, q, a, f, p = e["code"], e["q"], e["a"], e["f"], e["p"]
            if code in ACQUIRE:
                if r is None:
                    r = table[key] = Row()
                newq = None if q is None else (r.get("qty") or 0) + q
                r.update(name=e["name"], qty=newq, cost=add(nz(r.get("cost")), a), fee=add(nz(r.get("fee")), f),
                         close=p, mv=mul(Decimal(newq) if newq is not None else None, p),
                         in_kind=add(nz(r.get("in_kind")), a if code == "005_001_003" else Decimal(0)))
            elif code in DISPOSE:
                if r is None:
                    continue
                vq, vc = r.get("qty") or 0, nz(r.get("cost"))
                unit = Decimal(0) if vq == 0 else div(vc, Decimal(vq))
                newq = vq - (q or 0)
                realized = add(nz(r.get("realized")), sub(nz(a), mul(unit, Decimal(q or 0))))
                in_kind = add(nz(r.get("in_kind")), (-a if a is not None else None) if code == "005_002_003"
                              else Decimal(0))
                r.update(name=e["name"], qty=newq, cost=mul(unit, Decimal(newq)), realized=realized,
                         fee=nz(r.get("fee")) + nz(f), in_kind=in_kind, close=p, mv=mul(Decimal(newq), p))
            elif code in EXERCISE:
                deliver = code == "005_004_054"
                if r is None:
                    table[key] = Row(name=e["name"], qty=q, cost=Decimal(0), close=p,
                                     mv=mul(Decimal(q) if q is not None else None, p))
                    continue
                oq, oc = r.get("qty"), r.get("cost")
                delta = None if q is None else (-q if deliver else q)
                newq = None if delta is None else (oq or 0) + delta
                if deliver:
                    if oq == 0:
                        r["anomaly"] = True
                        cost, realized = oc, r.get("realized")
                    elif oq is None or q is None:
                        cost = None
                        realized = None
                    else:
                        share = div(Decimal(q), Decimal(oq))
                        cost = mul(oc, sub(Decimal(1), share))
                        realized = sub(r.get("realized"), mul(mul(oc, Decimal(q)), div(Decimal(1), Decimal(oq))))
                    r.update(cost=cost, realized=realized)
                r.update(name=e["name"], qty=newq, close=p, mv=mul(Decimal(newq) if newq is not None else None, p))
            elif code in CASH_OUT or code in CASH_IN:
                qd = 0
                if code in ("005_004_002", "005_004_003", "005_004_039"):
                    qd = -(q or 0)
                if code in ("005_003_002", "005_003_005", "005_003_003", "005_003_004"):
                    qd = q or 0
                za = nz(a)
                difference = -za if code == "005_001_011" else za if code == "005_002_011" else Decimal(0)
                refunded = -za if code == "005_001_012" else za if code == "005_002_012" else Decimal(0)
                substituted = (-za if code == "005_001_002" else za if code in ("005_002_025", "005_002_002")
                        else Decimal(0))
                income = (a if code == "005_005_001" else Decimal(0)) if code in CASH_IN else None
                if r is None:
                    table[key] = Row(qty=qd, cash_diff_settled=difference, cash_refund=refunded, cash_subst=substituted, fee=f,
                                     dividend=income)
                    continue
                r.update(qty=(r.get("qty") or 0) + qd,
                         cash_diff_settled=nz(r.get("cash_diff_settled")) + difference,
                         cash_refund=nz(r.get("cash_refund")) + refunded, cash_subst=nz(r.get("cash_subst")) + substituted,
                         fee=add(nz(r.get("fee")), f))
                if code in CASH_IN:
                    r["dividend"] = nz(r.get("dividend")) + nz(income)
            elif code == FEE:
                fee = None if e["n"] is None else abs(e["n"])
                if r is None:
                    table[key] = Row(fee=fee)
                else:
                    r["fee"] = add(nz(r.get("fee")), fee)

        for (acct, exch, fund, stype), total in funds_cash[day].items():
            table.setdefault((day, acct, exch, fund, stype), Row())["cash_diff_basket"] = total

        # Valuation overlay.
        prices = defaultdict(set)
        for hold, market, sec, price, view, acct, status in fair_prices:
            if view == cfg.valuation_view and status == cfg.valuation_status and acct == cfg.valuation_account:
                exch = {"XSHG": "0", "XSHE": "1"}.get(market)
                if exch is not None and _date8(hold) == day:
                    prices[(exch, sec)].add(price)
        for (d, acct, exch, sec, stype), r in table.items():
            if d != day or r.get("qty") in (None, 0):
                continue
            ps = prices.get((exch, sec))
            if not ps:
                continue
            nonnull = {x for x in ps if x is not None}
            if len(nonnull) > 1:
                continue
            fp = next(iter(nonnull)) if nonnull else None
            if fp is None:
                r.update(mv=None, fair=None)
            else:
                p4 = fp.quantize(Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
                r.update(mv=(Decimal(r["qty"]) * p4).quantize(Decimal("0.01"), rounding=decimal.ROUND_HALF_UP),
                         fair=fp.quantize(Decimal("0.001"), rounding=decimal.ROUND_HALF_UP))

        # Daily P&L against the previous trading day's row of the key.
        for (d, acct, exch, sec, stype), r in table.items():
            if d != day:
                continue
            u = nz(r.get("mv")) - nz(r.get("cost"))
            before = table.get((p1, acct, exch, sec, stype)) if p1 is not None else None
            u0 = nz(before.get("mv")) - nz(before.get("cost")) if before is not None else Decimal(0)
            r["unrealized_change"] = u - u0
            r["pnl"] = (nz(r.get("realized")) + nz(r.get("cash_diff_basket")) + nz(r.get("cash_refund"))
                        - nz(r.get("fee")) + nz(r.get("cash_subst")) + nz(r.get("in_kind")) + nz(r.get("dividend"))
                        + r["unrealized_change"])
    return table
