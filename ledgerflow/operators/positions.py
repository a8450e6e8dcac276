"""Registry balances and the merged position table.

Holdings and derivative snapshots are normalised to one position shape and
merged into the position table: derivatives on six keys first, then spot on
four keys.  Restricted balances are sums over the holdings registry written
onto existing security balance rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions import codes
from ledgerflow.functions.codes import MARKET_PROFILES, sql_case, sql_in
from ledgerflow.functions.dates import prefix_date, sql_prefix_date
from ledgerflow.sinks.merge import update_matched, upsert

POSITION_COLUMNS = [
    "biz_date", "holder", "security", "market", "asset_class", "side", "seat", "qty", "available",
    "unsaleable", "security_name", "source", "loaded_at",
]
NORMAL_COLUMNS = [
    "biz_date", "holder", "security", "market", "asset_class", "side", "qty", "available", "unsaleable",
    "security_name",
]
DERIVATIVE_KEYS = ["biz_date", "holder", "security", "market", "asset_class", "side"]
SPOT_KEYS = ["biz_date", "holder", "security", "market"]
UPDATED = ["qty", "available", "unsaleable", "security_name"]


def market_codes(holdings: DataFrame, derivatives: DataFrame) -> DataFrame:
    """Each profile's market for every raw exchange code seen in its feed, with row counts."""
    def profile(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("exchange").alias("code")).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("profile"), "code", codes.map_market(F.col("code"), name).alias("market"), "n_rows"
        )

    return profile(holdings, "balances").unionByName(profile(holdings, "spot")).unionByName(
        profile(derivatives, "derivatives")
    )


def asset_classes(holdings: DataFrame) -> DataFrame:
    return holdings.select("sec_type").distinct().select(
        "sec_type",
        codes.spot_class(F.col("sec_type")).alias("spot_class"),
        codes.balance_class(F.col("sec_type")).alias("balance_class"),
    )


def normalize_derivatives(derivatives: DataFrame) -> DataFrame:
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return derivatives.select(
        prefix_date("occur_time").alias("biz_date"),
        "holder", "security",
        codes.map_market(F.col("exchange"), "derivatives").alias("market"),
        codes.derivative_class("product").alias("asset_class"),
        codes.derivative_side("buy_sell").alias("side"),
        "qty",
        (z("usable_prior") + z("usable_today")).cast("bigint").alias("available"),
        F.col("frozen").alias("unsaleable"),
        "security_name",
    )


def normalize_spot(holdings: DataFrame) -> DataFrame:
    return holdings.select(
        prefix_date("occur_time").alias("biz_date"),
        "holder", "security",
        codes.map_market(F.col("exchange"), "spot").alias("market"),
        codes.spot_class("sec_type").alias("asset_class"),
        F.lit("L").alias("side"),
        "qty", "available", "unsaleable", "security_name",
    )


def _ts(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def stamps(loaded_at: str | dt.datetime, cfg: LedgerConfig = DEFAULT_CONFIG) -> dict:
    return {"seat": cfg.position_seat, "source": cfg.position_source, "loaded_at": _ts(loaded_at)}


def upsert_derivative_positions(target: DataFrame, derivatives_normal: DataFrame, loaded_at,
                                cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert normalised derivative rows on six keys; exact repeated source rows count once."""
    src = derivatives_normal.select(*NORMAL_COLUMNS).distinct()
    return upsert(target, src, DERIVATIVE_KEYS, UPDATED, stamps(loaded_at, cfg))


def upsert_spot_positions(target: DataFrame, spot_normal: DataFrame, loaded_at,
                          cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert normalised spot rows on four keys; matched rows keep their class and turn long.

    With the corrected rules the match uses all six keys, so a spot row can
    no longer overwrite a derivative row of the same holder and security.
    """
    src = spot_normal.select(*NORMAL_COLUMNS).distinct()
    keys = DERIVATIVE_KEYS if cfg.corrected else SPOT_KEYS
    return upsert(target, src, keys, UPDATED, stamps(loaded_at, cfg), on_match={"side": "L"})


def empty_positions(spark) -> DataFrame:
    from ledgerflow.sources.tables import TARGET_SCHEMAS

    return spark.createDataFrame([], TARGET_SCHEMAS["positions"])


def sync_positions(target: DataFrame, derivatives: DataFrame, holdings: DataFrame, loaded_at,
                   cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derivatives upserted on six keys, then spot holdings on four."""
    step1 = upsert_derivative_positions(target, normalize_derivatives(derivatives), loaded_at, cfg)
    return upsert_spot_positions(step1, normalize_spot(holdings), loaded_at, cfg)


def resync_positions(stored: DataFrame, derivatives: DataFrame, holdings: DataFrame, loaded_at,
                     cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored position table with the delivered days replaced by what the delivery gives alone.

    Merging onto the stored rows would add some positions again: those with a
    NULL in their key never match, and shorts turned long have lost theirs.
    Whole days are replaced instead, so the same delivery twice changes nothing.
    Rows without a readable day stay as stored; delivered ones are left out.
    """
    fresh = sync_positions(empty_positions(stored.sparkSession), derivatives, holdings, loaded_at, cfg)
    fresh = fresh.filter(F.col("biz_date").isNotNull())
    days = derivatives.select(prefix_date("occur_time").alias("biz_date")).unionByName(
        holdings.select(prefix_date("occur_time").alias("biz_date"))).distinct()
    return stored.join(days, "biz_date", "left_anti").select(*stored.columns).unionByName(fresh)


def position_feed_duplicates(holdings: DataFrame, derivatives: DataFrame) -> DataFrame:
    """Merge keys delivered more than once per feed, and whether the copies are identical."""
    def dups(df: DataFrame, feed: str, side) -> DataFrame:
        keyed = df.withColumn("biz_date", prefix_date("occur_time")).withColumn("side", side)
        everything = F.struct(*[F.col(c) for c in df.columns])
        return (
            keyed.groupBy("biz_date", "holder", "security", "exchange", "side")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(everything).alias("_n_distinct"))
            .filter(F.col("n_rows") >= 2)
            .select(
                F.lit(feed).alias("feed"), "biz_date", "holder", "security", "exchange", "side", "n_rows",
                (F.col("_n_distinct") == 1).alias("identical"),
            )
        )

    return dups(holdings, "holdings", F.lit(None).cast("string")).unionByName(
        dups(derivatives, "derivative_positions", F.col("buy_sell"))
    )


def restricted_balances(holdings: DataFrame) -> DataFrame:
    """Pledged, pledge-usable, unsaleable and sale-restricted sums per day, holder, security, market."""
    h = holdings.withColumn("biz_date", prefix_date("occur_time")).withColumn(
        "market", codes.map_market(F.col("exchange"), "balances")
    )
    return h.groupBy("biz_date", "holder", "security", "market").agg(
        F.sum("pledged").alias("pledged"),
        F.sum("pledge_usable").alias("pledge_usable"),
        F.sum("unsaleable").alias("unsaleable"),
        F.sum("sale_restricted").alias("sale_restricted"),
    )


def load_restricted_balances(target: DataFrame, holdings: DataFrame) -> DataFrame:
    """Write pledged, pledge-usable and sale-restricted sums onto existing balance rows.

    ``unsaleable`` is summed for the report but deliberately not written.
    """
    src = restricted_balances(holdings).filter(F.col("market").isNotNull())
    return update_matched(target, src, ["biz_date", "holder", "security", "market"],
                          ["pledged", "pledge_usable", "sale_restricted"])


# Reference SQL (DuckDB, feeds registered as views under their table names).

_SPOT_CLASS = (
    f"CASE WHEN sec_type IN ({sql_in(codes.STOCK_TYPES)}) THEN 'SPT_S' "
    f"WHEN sec_type IN ({sql_in(codes.BOND_TYPES)}) THEN 'SPT_BD' "
    f"WHEN sec_type IN ({sql_in(codes.FUND_TYPES)}) THEN 'SPT_F' ELSE 'ELSE' END"
)
_BALANCE_CLASS = (
    f"CASE WHEN sec_type IN ({sql_in(codes.STOCK_TYPES)}) THEN 'SPT_S' "
    f"WHEN sec_type IN ({sql_in(codes.BOND_TYPES + codes.BALANCE_EXTRA_BOND_TYPES)}) THEN 'SPT_BD' "
    f"WHEN sec_type IN ({sql_in(codes.FUND_TYPES)}) THEN 'SPT_F' ELSE 'OTHER' END"
)

RESTRICTED_BALANCES_SQL = f"""
SELECT {sql_prefix_date('occur_time')} AS biz_date, holder, security,
       {sql_case('exchange', MARKET_PROFILES['balances'])} AS market,
       CAST(SUM(pledged) AS BIGINT) AS pledged, CAST(SUM(pledge_usable) AS BIGINT) AS pledge_usable,
       CAST(SUM(unsaleable) AS BIGINT) AS unsaleable, CAST(SUM(sale_restricted) AS BIGINT) AS sale_restricted
FROM holdings GROUP BY ALL
"""

MARKET_CODES_SQL = f"""
SELECT 'balances' AS profile, exchange AS code, {sql_case('exchange', MARKET_PROFILES['balances'])} AS market,
       COUNT(*) AS n_rows FROM holdings GROUP BY exchange
UNION ALL
SELECT 'spot', exchange, {sql_case('exchange', MARKET_PROFILES['spot'])}, COUNT(*) FROM holdings GROUP BY exchange
UNION ALL
SELECT 'derivatives', exchange, {sql_case('exchange', MARKET_PROFILES['derivatives'])}, COUNT(*)
FROM derivative_positions GROUP BY exchange
"""

ASSET_CLASSES_SQL = f"""
SELECT sec_type, {_SPOT_CLASS} AS spot_class, {_BALANCE_CLASS} AS balance_class
FROM (SELECT DISTINCT sec_type FROM holdings)
"""

NORMALIZE_DERIVATIVES_SQL = f"""
SELECT {sql_prefix_date('occur_time')} AS biz_date, holder, security,
       {sql_case('exchange', MARKET_PROFILES['derivatives'])} AS market,
       CASE WHEN product = 'EO' THEN 'OPT_F' ELSE 'FUT' END AS asset_class,
       CASE WHEN buy_sell = 'B' THEN 'L' WHEN buy_sell = 'S' THEN 'S' END AS side,
       qty, CAST(coalesce(usable_prior, 0) + coalesce(usable_today, 0) AS BIGINT) AS available,
       frozen AS unsaleable, security_name
FROM derivative_positions
"""

NORMALIZE_SPOT_SQL = f"""
SELECT {sql_prefix_date('occur_time')} AS biz_date, holder, security,
       {sql_case('exchange', MARKET_PROFILES['spot'])} AS market, {_SPOT_CLASS} AS asset_class, 'L' AS side,
       qty, available, unsaleable, security_name
FROM holdings
"""

POSITION_FEED_DUPLICATES_SQL = f"""
SELECT 'holdings' AS feed, {sql_prefix_date('occur_time')} AS biz_date, holder, security, exchange,
       CAST(NULL AS VARCHAR) AS side, COUNT(*) AS n_rows,
       COUNT(DISTINCT (occur_time, holder, security, security_name, exchange, sec_type, qty, available, unsaleable,
                       pledged, pledge_usable, sale_restricted)) = 1 AS identical
FROM holdings GROUP BY 1, 2, 3, 4, 5, 6 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'derivative_positions', {sql_prefix_date('occur_time')}, holder, security, exchange, buy_sell, COUNT(*),
       COUNT(DISTINCT (occur_time, holder, security, security_name, exchange, product, buy_sell, qty, usable_prior,
                       usable_today, frozen)) = 1
FROM derivative_positions GROUP BY 1, 2, 3, 4, 5, 6 HAVING COUNT(*) >= 2
"""

SYNC_POSITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({NORMALIZE_DERIVATIVES_SQL})),
s AS (SELECT DISTINCT * FROM ({NORMALIZE_SPOT_SQL})),
t1 AS (SELECT d.*, true AS t_hit FROM d),
j AS (
  SELECT t1.*, s.biz_date AS s_biz_date, s.holder AS s_holder, s.security AS s_security, s.market AS s_market,
         s.asset_class AS s_asset_class, s.qty AS s_qty, s.available AS s_available,
         s.unsaleable AS s_unsaleable, s.security_name AS s_security_name, s.biz_date IS NOT NULL OR s.holder IS NOT NULL
         OR s.security IS NOT NULL AS s_hit_any, s.side AS s_side
  FROM t1 FULL JOIN s ON t1.biz_date = s.biz_date AND t1.holder = s.holder AND t1.security = s.security
    AND t1.market = s.market
)
SELECT
  CASE WHEN t_hit THEN biz_date ELSE s_biz_date END AS biz_date,
  CASE WHEN t_hit THEN holder ELSE s_holder END AS holder,
  CASE WHEN t_hit THEN security ELSE s_security END AS security,
  CASE WHEN t_hit THEN market ELSE s_market END AS market,
  CASE WHEN t_hit THEN asset_class ELSE s_asset_class END AS asset_class,
  CASE WHEN t_hit AND s_side IS NOT NULL THEN 'L' WHEN t_hit THEN side ELSE 'L' END AS side,
  'GW' AS seat,
  CASE WHEN t_hit AND s_side IS NULL THEN qty ELSE s_qty END AS qty,
  CASE WHEN t_hit AND s_side IS NULL THEN available ELSE s_available END AS available,
  CASE WHEN t_hit AND s_side IS NULL THEN unsaleable ELSE s_unsaleable END AS unsaleable,
  CASE WHEN t_hit AND s_side IS NULL THEN security_name ELSE s_security_name END AS security_name,
  'GW' AS source, TIMESTAMP '2025-03-01 18:00:00' AS loaded_at
FROM j
"""
