"""Fund basket cash and valuation prices.

Basket cash is the cash difference implied by the published creation basket
for the main account's subscriptions and redemptions; it books with the same
settlement lag as the real cash difference.  Valuation prices come from one
account's view of the valuation feed and overlay the ledger's marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions import codes
from ledgerflow.functions.codes import sql_in
from ledgerflow.functions.dates import iso_date, prefix_date, sql_prefix_date
from ledgerflow.operators.events import KEYED_FILLS_CTE, with_canonical
from ledgerflow.sources.days import day_table, index_to_date
from ledgerflow.sources.small import broadcast_small

EXACT = "decimal(38,6)"


def basket_volumes(trades: DataFrame, calendar: DataFrame, event_types: DataFrame,
                   cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subscribed and redeemed fund shares of the main account per fund and trade day.

    Each row is assigned to the day its basket cash difference books: the
    exchange's settlement lag in trading days after the trade day.  Only
    event codes the event dictionary knows count, as in the ledger itself.
    """
    days = day_table(calendar, cfg.calendar_code).filter(F.col("is_trading"))
    idx = index_to_date(days)
    lag = None
    for ex, n in cfg.cash_diff_lag:
        lag = F.when(F.col("exchange") == ex, F.lit(n)) if lag is None else lag.when(F.col("exchange") == ex, F.lit(n))
    rows = (
        trades.filter(
            (F.col("account") == cfg.main_account)
            & F.col("event_code").isin(*codes.IN_KIND_CODES)
            & F.col("sec_type").isin(*cfg.fund_types)
        )
        .join(broadcast_small(event_types).select("event_code").dropDuplicates(["event_code"]), "event_code",
              "left_semi")
        .withColumn("trade_date", prefix_date("occur_time"))
        .join(days.select(F.col("cal_date").alias("trade_date"), F.col("day_index").alias("_t_idx")),
              "trade_date", "inner")
        .withColumn("_b_idx", (F.col("_t_idx") + lag).cast("bigint"))
        .join(idx.select(F.col("day_index").alias("_b_idx"), F.col("biz_date").alias("booking_date")),
              "_b_idx", "inner")
    )
    return rows.groupBy("booking_date", "trade_date", "account", "event_code", "exchange", "sec_type",
                        "security").agg(F.sum("qty").alias("qty"))


def basket_volumes_from_fills(fills: DataFrame, calendar: DataFrame, event_types: DataFrame,
                              cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`basket_volumes` taken from the ledger's aggregated fills instead of raw trade rows.

    An in-kind move books on its own trading day, and the fills are grouped by
    booking day, raw account, code, exchange, security and type, so each fill
    of the main account is exactly one volume group with its trade day as
    booking day.  Reusing them lets the ledger read and aggregate the trade log
    once for both its events and its basket cash.  Where the corrected rules
    move an event from a closed day to the next trading day, its basket cash
    follows: it is that of the fund's basket on the day moved to.
    """
    days = day_table(calendar, cfg.calendar_code).filter(F.col("is_trading"))
    idx = index_to_date(days)
    lag = None
    for ex, n in cfg.cash_diff_lag:
        lag = F.when(F.col("exchange") == ex, F.lit(n)) if lag is None else lag.when(F.col("exchange") == ex, F.lit(n))
    rows = (
        fills.filter(
            (F.col("account") == cfg.main_account)
            & F.col("event_code").isin(*codes.IN_KIND_CODES)
            & F.col("sec_type").isin(*cfg.fund_types)
        )
        .join(broadcast_small(event_types).select("event_code").dropDuplicates(["event_code"]), "event_code",
              "left_semi")
        .select(F.col("booking_date").alias("trade_date"), "account", "event_code", "exchange", "sec_type",
                "security", "qty")
        .join(days.select(F.col("cal_date").alias("trade_date"), F.col("day_index").alias("_t_idx")),
              "trade_date", "inner")
        .withColumn("_b_idx", (F.col("_t_idx") + lag).cast("bigint"))
        .join(idx.select(F.col("day_index").alias("_b_idx"), F.col("biz_date").alias("booking_date")),
              "_b_idx", "inner")
    )
    return rows.select("booking_date", "trade_date", "account", "event_code", "exchange", "sec_type", "security",
                       "qty")


def basket_cash(volumes: DataFrame, baskets: DataFrame) -> DataFrame:
    """Cash difference per booking day and listed fund implied by the basket.

    A redemption below one creation unit still gets one unit's cash.  The
    basket table has one row per fund and day and is joined by fund and trade day.
    """
    b = baskets.select(
        F.col("security").alias("_b_sec"),
        iso_date("prev_trading_date").alias("_b_day"),
        "listed_security", "unit_size", "cash_per_unit",
    ).dropDuplicates(["_b_sec", "_b_day"])
    j = volumes.join(b, (volumes["security"] == b["_b_sec"]) & (volumes["trade_date"] == b["_b_day"]), "inner")
    qty = F.col("qty").cast("decimal(20,0)")
    unit = F.col("unit_size").cast("decimal(20,0)")
    sign = F.when(F.col("event_code") == codes.REDEEM_IN_KIND, F.lit(1)).when(
        F.col("event_code") == codes.SUBSCRIBE_IN_KIND, F.lit(-1))
    term = (
        F.when((F.col("event_code") == codes.REDEEM_IN_KIND) & (F.col("qty") < F.col("unit_size")),
               F.col("cash_per_unit").cast(EXACT))
        .otherwise(F.round(F.try_divide(sign * qty * F.col("cash_per_unit"), unit), 6))
        .cast(EXACT)
    )
    return (
        j.withColumn("fund", F.coalesce(F.col("listed_security"), F.col("security")))
        .groupBy("booking_date", "account", "exchange", "sec_type", "fund")
        .agg(F.sum(term).cast(EXACT).alias("cash_diff_basket"))
    )


def cash_difference_check(expected: DataFrame, fills: DataFrame, aliases: DataFrame,
                          cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """The main account's cash difference by the basket against the amount settled, per fund and booking day.

    ``expected`` are rows of :func:`basket_cash`, ``fills`` aggregated fills.
    A day and fund found on either side gives a row; NULL key parts are equal.
    """
    keys = ["booking_date", "exchange", "sec_type", "fund"]
    paid, received = "005_001_011", "005_002_011"
    settled = with_canonical(
        fills.filter((F.col("account") == cfg.main_account) & F.col("event_code").isin(paid, received)), aliases, out="fund")
    gross = F.coalesce("gross", F.lit(0))
    both = expected.filter(F.col("account") == cfg.main_account).select(
        *keys, F.col("cash_diff_basket").alias("expected")
    ).unionByName(settled.select(
        *keys, F.when(F.col("event_code") == received, gross).otherwise(-gross).alias("settled")), allowMissingColumns=True)
    sums = both.groupBy(*keys).agg(
        F.sum("expected").cast(EXACT).alias("expected"), F.sum("settled").cast("decimal(28,2)").alias("settled"))
    none = F.lit(0)
    return sums.withColumn("difference", (F.coalesce("settled", none) - F.coalesce("expected", none)).cast(EXACT))


def distinct_fair_prices(prices: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = prices.filter(
        (F.col("view_type") == cfg.valuation_view)
        & (F.col("status") == cfg.valuation_status)
        & (F.col("account") == cfg.valuation_account)
    )
    return rows.select(
        prefix_date("hold_date").alias("biz_date"),
        codes.map_market(F.col("market"), "valuation").alias("exchange"),
        "security", "fair_price",
    ).distinct()


def fair_price_conflicts(distinct_prices: DataFrame) -> DataFrame:
    return (
        distinct_prices.filter(F.col("fair_price").isNotNull())
        .groupBy("biz_date", "exchange", "security")
        .agg(
            F.count(F.lit(1)).alias("n_prices"),
            F.min("fair_price").alias("min_price"),
            F.max("fair_price").alias("max_price"),
        )
        .filter(F.col("n_prices") >= 2)
    )


def overlay_prices(distinct_prices: DataFrame) -> DataFrame:
    """One valuation price per day, exchange and security.

    A key with a single non-NULL price uses it; a key with only NULL prices
    overlays NULL; a key with two different prices is left out (it is listed
    by :func:`fair_price_conflicts`) so it cannot multiply ledger rows.
    """
    return (
        distinct_prices.filter(F.col("exchange").isNotNull())
        .groupBy("biz_date", "exchange", "security")
        .agg(F.min("fair_price").alias("fair_price_raw"), F.max("fair_price").alias("_max"))
        .filter(F.col("fair_price_raw").isNull() | (F.col("fair_price_raw") == F.col("_max")))
        .drop("_max")
    )


# Reference SQL (DuckDB, feeds registered as views under their table names).

_C = DEFAULT_CONFIG

BASKET_VOLUMES_CTE = f"""
cal AS (
  SELECT cal_date, bool_or(is_trading) AS is_trading FROM trading_calendar
  WHERE cal_code = '{_C.calendar_code}' GROUP BY cal_date
), td AS (
  SELECT cal_date AS d, row_number() OVER (ORDER BY cal_date) AS idx FROM cal WHERE is_trading
), rows AS (
  SELECT t.*, {sql_prefix_date('t.occur_time')} AS trade_date FROM trade_log t
  WHERE t.account = '{_C.main_account}' AND t.event_code IN ({sql_in(codes.IN_KIND_CODES)})
    AND t.event_code IN (SELECT event_code FROM event_types)
    AND t.sec_type IN ({sql_in(_C.fund_types)})
), vols AS (
  SELECT b.d AS booking_date, r.trade_date, r.account, r.event_code, r.exchange, r.sec_type, r.security,
         CAST(SUM(r.qty) AS BIGINT) AS qty
  FROM rows r JOIN td t ON t.d = r.trade_date
  JOIN td b ON b.idx = t.idx + (CASE {' '.join(f"WHEN r.exchange = '{e}' THEN {n}" for e, n in _C.cash_diff_lag)} END)
  GROUP BY ALL
)"""

BASKET_VOLUMES_SQL = f"WITH {BASKET_VOLUMES_CTE.strip()} SELECT * FROM vols"

# Terms are computed in whole cents and rounded half away from zero to
# millionths in integer arithmetic, so no step goes through floating point.
BASKET_CASH_SQL = f"""
WITH {BASKET_VOLUMES_CTE.strip()}, b AS (
  SELECT DISTINCT ON (security, prev_trading_date) security, listed_security,
         CASE WHEN regexp_full_match(prev_trading_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(prev_trading_date, '%Y-%m-%d')::DATE END AS day, unit_size, cash_per_unit
  FROM etf_baskets
), j AS (
  SELECT v.*, b.listed_security, b.unit_size, b.cash_per_unit,
         CASE WHEN v.event_code = '{codes.REDEEM_IN_KIND}' THEN 1
              WHEN v.event_code = '{codes.SUBSCRIBE_IN_KIND}' THEN -1 END
         * CAST(v.qty AS HUGEINT) * CAST(b.cash_per_unit * 100 AS HUGEINT) AS num
  FROM vols v JOIN b ON b.security = v.security AND b.day = v.trade_date
), terms AS (
  SELECT *, CASE
    WHEN event_code = '{codes.REDEEM_IN_KIND}' AND qty < unit_size THEN CAST(cash_per_unit AS DECIMAL(38,6))
    ELSE CAST(sign(num) * ((2 * abs(num) * 10000 + unit_size) // (2 * unit_size)) AS DECIMAL(38,0))
         * CAST(0.000001 AS DECIMAL(38,6))
  END AS term FROM j
)
SELECT booking_date, account, exchange, sec_type, coalesce(listed_security, security) AS fund,
       CAST(SUM(term) AS DECIMAL(38,6)) AS cash_diff_basket
FROM terms GROUP BY ALL
"""

CASH_DIFFERENCE_CHECK_SQL = f"""
WITH expected AS ({BASKET_CASH_SQL.strip()}), settled AS (
  SELECT f.booking_date, f.exchange, f.sec_type, f.canonical_security AS fund,
         SUM(CASE f.event_code WHEN '005_002_011' THEN 1 ELSE -1 END * coalesce(f.gross, 0)) AS settled
  FROM (WITH {KEYED_FILLS_CTE.strip()} SELECT * FROM keyed) f
  WHERE f.account = '{_C.main_account}' AND f.event_code IN ('005_001_011', '005_002_011') GROUP BY ALL
)
SELECT coalesce(e.booking_date, s.booking_date) AS booking_date, coalesce(e.exchange, s.exchange) AS exchange,
       coalesce(e.sec_type, s.sec_type) AS sec_type, coalesce(e.fund, s.fund) AS fund,
       CAST(e.cash_diff_basket AS DECIMAL(38,6)) AS expected, CAST(s.settled AS DECIMAL(28,2)) AS settled,
       CAST(coalesce(s.settled, 0) - coalesce(e.cash_diff_basket, 0) AS DECIMAL(38,6)) AS difference
FROM (SELECT * FROM expected WHERE account = '{_C.main_account}') e
FULL JOIN settled s ON e.booking_date = s.booking_date AND e.exchange IS NOT DISTINCT FROM s.exchange
  AND e.sec_type IS NOT DISTINCT FROM s.sec_type AND e.fund IS NOT DISTINCT FROM s.fund
"""

DISTINCT_FAIR_PRICES_CTE = f"""
dfp AS (
  SELECT DISTINCT {sql_prefix_date('hold_date')} AS biz_date,
         CASE WHEN market = 'XSHG' THEN '0' WHEN market = 'XSHE' THEN '1' END AS exchange, security, fair_price
  FROM fair_prices
  WHERE view_type = '{_C.valuation_view}' AND status = '{_C.valuation_status}' AND account = '{_C.valuation_account}'
)"""

DISTINCT_FAIR_PRICES_SQL = f"WITH {DISTINCT_FAIR_PRICES_CTE.strip()} SELECT * FROM dfp"

FAIR_PRICE_CONFLICTS_SQL = f"""
WITH {DISTINCT_FAIR_PRICES_CTE.strip()}
SELECT biz_date, exchange, security, COUNT(*) AS n_prices, MIN(fair_price) AS min_price, MAX(fair_price) AS max_price
FROM dfp WHERE fair_price IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2
"""
