"""Small hand-built feed rows for the ledger tests.

Every value here is invented for the tests; only the codes follow the
back-office code tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

MAIN = "300000000731"
POOL = "700000000042"
VALUATION = "910300000731"

EVENT_TYPES = [
    (code, f"event {code}") for code in [
        "002_001_001", "002_002_001", "005_001_001", "005_001_002", "005_001_003", "005_001_006", "005_001_011",
        "005_001_012", "005_002_001", "005_002_002", "005_002_003", "005_002_011", "005_002_012", "005_002_025",
        "005_003_002", "005_003_003", "005_003_004", "005_003_005", "005_003_054", "005_004_002", "005_004_003",
        "005_004_039", "005_004_054", "005_005_001", "005_005_069",
    ]
]
SECURITY_TYPES = [("A8", "fund"), ("A0", "stock"), ("A3", "fund"), ("C2", "fund")]


def week(start: str = "2024-03-04", n: int = 5) -> list[dt.date]:
    """``n`` consecutive weekdays from ``start``."""
    d = dt.date.fromisoformat(start)
    days = []
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def calendar(days: list[dt.date], closed: tuple[dt.date, ...] = ()) -> list[tuple]:
    first, last = min(days + list(closed)), max(days + list(closed))
    out = []
    d = first - dt.timedelta(days=3)
    while d <= last + dt.timedelta(days=7):
        trading = d.weekday() < 5 and d not in closed
        out.append(("CHINA_EX", d, trading))
        d += dt.timedelta(days=1)
    return out


def t(day: dt.date, hhmmss: str = "100000") -> str:
    return day.strftime("%Y%m%d") + hhmmss


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def price(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.000001"))


class Log:
    """Builds trade-log rows with increasing ids."""

    def __init__(self):
        self.rows = []

    def add(self, day, code, qty, gross, net, security="510001", exchange="0", sec_type="A8", account=MAIN,
            settle=None, hhmmss="100000"):
        self.rows.append((
            len(self.rows) + 1, t(day, hhmmss), t(settle or day, hhmmss), account, code, exchange, security,
            sec_type, qty, money(gross), money(net),
        ))
        return self


def quotes(prices: dict, security="510001", exchange="0", sec_type="A8") -> list[tuple]:
    return [(t(d, "150000"), exchange, security, sec_type, price(p)) for d, p in prices.items()]
