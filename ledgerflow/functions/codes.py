"""Code tables of the back office: markets, asset classes and ledger event rules.

These values must equal the back office's own codes for results to agree, so
they are written out plainly in natural order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw exchange code -> market code, per feed profile.
MARKET_PROFILES: dict[str, dict[str, str]] = {
    # Registry balances: Shanghai, Shenzhen, Hong Kong, each with two codes.
    "balances": {"0": "XSHG", "2": "XSHG", "1": "XSHE", "3": "XSHE", "4": "XHKG", "5": "XHKG"},
    # Spot position snapshot: Shanghai, Shenzhen, Shenzhen-Hong Kong Connect.
    "spot": {"0": "XSHG", "1": "XSHE", "4": "深港通"},
    # Derivative snapshot: exchange letters of the futures and options feed.
    "derivatives": {
        "X": "XSHG", "S": "XSHG", "Y": "XSHE", "F": "X_CNFFEX", "D": "XDCE", "Z": "XZCE", "N": "XINE",
    },
    # Valuation feed market code -> ledger exchange code.
    "valuation": {"XSHG": "0", "XSHE": "1"},
}

# Security type lists of the asset classes.
STOCK_TYPES = ("A0", "C8", "D4", "D5", "E1", "E2", "E3", "E4")
BOND_TYPES = (
    "A1", "A2", "A5", "B0", "B1", "B2", "B3", "B4", "B5", "B6", "B8", "B9",
    "BA", "BB", "BC", "BD", "BE", "BF", "C4", "C5", "C6", "C7",
)
FUND_TYPES = ("A3", "A8", "C2")
# The balances profile also counts D3 as a bond.
BALANCE_EXTRA_BOND_TYPES = ("D3",)


def map_market(col: Column | str, profile: str) -> Column:
    """Translate a raw exchange code; unknown codes and NULL give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = MARKET_PROFILES[profile]
    expr = None
    for code, market in mapping.items():
        expr = F.when(c == code, F.lit(market)) if expr is None else expr.when(c == code, F.lit(market))
    return expr


def spot_class(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isin(*STOCK_TYPES), "SPT_S")
        .when(c.isin(*BOND_TYPES), "SPT_BD")
        .when(c.isin(*FUND_TYPES), "SPT_F")
        .otherwise("ELSE")
    )


def balance_class(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isin(*STOCK_TYPES), "SPT_S")
        .when(c.isin(*BOND_TYPES, *BALANCE_EXTRA_BOND_TYPES), "SPT_BD")
        .when(c.isin(*FUND_TYPES), "SPT_F")
        .otherwise("OTHER")
    )


def derivative_class(product: Column | str) -> Column:
    c = F.col(product) if isinstance(product, str) else product
    return F.when(c == "EO", "OPT_F").otherwise("FUT")


def derivative_side(buy_sell: Column | str) -> Column:
    c = F.col(buy_sell) if isinstance(buy_sell, str) else buy_sell
    return F.when(c == "B", "L").when(c == "S", "S")


def sql_case(col: str, mapping: dict[str, str], default: str = "NULL") -> str:
    """DuckDB CASE of a code mapping."""
    arms = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {arms} ELSE {default} END"


def sql_in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


# Ledger event codes in the order the ledger applies them, with their action
# and sign.  Codes outside this table change nothing.
EVENT_RULES: tuple[tuple[str, str, int], ...] = (
    ("005_001_001", "acquire", 1),            # buy
    ("005_001_002", "cash_subst", -1),        # subscription cash substitution
    ("005_001_003", "acquire_in_kind", 1),    # shares received in kind
    ("005_001_006", "acquire", 1),            # offering allotment
    ("005_001_011", "cash_diff_settled", -1),  # cash difference paid
    ("005_001_012", "cash_refund", -1),       # substitution true-up paid
    ("005_002_001", "dispose", -1),           # sell
    ("005_002_002", "cash_subst", 1),         # redemption cash substitution
    ("005_002_003", "dispose_in_kind", -1),   # shares given in kind
    ("005_002_011", "cash_diff_settled", 1),  # cash difference received
    ("005_002_012", "cash_refund", 1),        # substitution true-up received
    ("005_002_025", "cash_subst", 1),         # redemption cash substitution
    ("005_003_002", "share_in", 1),           # transfer in
    ("005_003_003", "share_in", 1),           # bonus shares
    ("005_003_004", "share_in", 1),           # split or rights in
    ("005_003_005", "share_in", 1),           # non-tradable shares in
    ("005_003_054", "exercise_receive", 1),   # option exercise, receive
    ("005_004_002", "share_out", -1),         # transfer out
    ("005_004_003", "share_out", -1),         # non-tradable shares out
    ("005_004_039", "share_out", -1),         # share merge
    ("005_004_054", "exercise_deliver", -1),  # option exercise, deliver
    ("005_005_001", "dividend", 1),           # dividend or interest
    ("005_005_069", "custody_fee", 1),        # custody fee
)

DEPOSIT = "002_001_001"
WITHDRAWAL = "002_002_001"
TRANSFER_CODES = (DEPOSIT, WITHDRAWAL)

CASH_DIFF_CODES = ("005_001_011", "005_002_011")
REFUND_CODES = ("005_001_012", "005_002_012")
SUBST_BOOKING_CODES = ("005_001_002", "005_002_002")
IN_KIND_CODES = ("005_001_003", "005_002_003")
SUBSCRIBE_IN_KIND = "005_001_003"
REDEEM_IN_KIND = "005_002_003"
SHARE_IN_CODES = ("005_003_002", "005_003_003", "005_003_004", "005_003_005")
SHARE_OUT_CODES = ("005_004_002", "005_004_003", "005_004_039")
CASH_SUBST_IN = ("005_002_002", "005_002_025")
CASH_SUBST_OUT = ("005_001_002",)
CUSTODY_FEE = "005_005_069"
DIVIDEND = "005_005_001"
ACQUIRE_CODES = ("005_001_001", "005_001_003", "005_001_006")
DISPOSE_CODES = ("005_002_001", "005_002_003")
EXERCISE_RECEIVE = "005_003_054"
EXERCISE_DELIVER = "005_004_054"
# Codes whose merge also adds the fill fee and the three cash legs.
CASH_OUT_GROUP = ("005_001_011", "005_001_012", "005_001_002", "005_004_002", "005_004_003", "005_004_039")
CASH_IN_GROUP = (
    "005_002_025", "005_002_002", "005_002_011", "005_002_012", "005_005_001",
    "005_003_003", "005_003_002", "005_003_005", "005_003_004",
)


def event_action(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for ev, action, _ in EVENT_RULES:
        expr = F.when(c == ev, F.lit(action)) if expr is None else expr.when(c == ev, F.lit(action))
    return expr.otherwise(F.lit("none"))


def event_sign(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for ev, _, sign in EVENT_RULES:
        expr = F.when(c == ev, F.lit(sign)) if expr is None else expr.when(c == ev, F.lit(sign))
    return expr.otherwise(F.lit(0)).cast("int")


def sql_routes(security: str, cfg=None) -> str:
    """DuckDB CASE giving the sub-account route of a pooled-account security."""
    from ledgerflow.config import DEFAULT_CONFIG

    cfg = cfg or DEFAULT_CONFIG
    arms = " ".join(f"WHEN {security} = '{s}' THEN '{a}'" for s, a in cfg.pool_routes)
    return f"(CASE {arms} END)"


def sql_ledger_account(account: str, security: str, cfg=None) -> str:
    """DuckDB form of the ledger account of a trade-log row (NULL out of scope)."""
    from ledgerflow.config import DEFAULT_CONFIG

    cfg = cfg or DEFAULT_CONFIG
    routed = sql_routes(security, cfg)
    return (
        f"(CASE WHEN {account} = '{cfg.main_account}' THEN '{cfg.main_account}' "
        f"WHEN {account} = '{cfg.pooled_account}' AND {routed} IN ({sql_in(cfg.enabled_spot_accounts)}) "
        f"THEN {routed} END)"
    )
