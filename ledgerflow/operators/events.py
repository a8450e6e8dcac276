"""From raw trade-log rows to the ledger's event input.

The chain is: scope the accounts, decide each row's booking day, aggregate the
fills per booking day and raw codes, attach the day's close, value in-kind
moves at the close, then route the pooled account and canonicalise fund codes,
classify and order the events.  Aggregation happens before any join that is
not a broadcast, so everything downstream works on rows bounded by
days x positions x event codes rather than by raw fills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions import codes
from ledgerflow.functions.codes import sql_in as _in
from ledgerflow.functions.codes import sql_ledger_account as _sql_la
from ledgerflow.functions.codes import sql_routes as _sql_routes
from ledgerflow.functions.dates import prefix_date
from ledgerflow.functions.dates import sql_prefix_date as _pd
from ledgerflow.sources.days import day_table, index_to_date
from ledgerflow.sources.small import broadcast_small

MONEY_SUM = "decimal(28,2)"
EXACT = "decimal(38,6)"


def _routes(security: Column, cfg: LedgerConfig) -> Column:
    expr = None
    for sec, acct in cfg.pool_routes:
        expr = F.when(security == sec, F.lit(acct)) if expr is None else expr.when(security == sec, F.lit(acct))
    return expr


def routed_account(account: Column, security: Column, cfg: LedgerConfig = DEFAULT_CONFIG) -> Column:
    """The account a row books to: the pooled account splits by security, others pass through."""
    return F.when(account == cfg.pooled_account, _routes(security, cfg)).otherwise(account)


def route_accounts(trades: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    return trades.select(
        "log_id", "account", "security",
        routed_account(F.col("account"), F.col("security"), cfg).alias("routed_account"),
    )


def ledger_account(account: Column, security: Column, cfg: LedgerConfig = DEFAULT_CONFIG) -> Column:
    """The ledger account of a row in scope, NULL for rows out of scope."""
    routed = _routes(security, cfg)
    return (
        F.when(account == cfg.main_account, F.lit(cfg.main_account))
        .when((account == cfg.pooled_account) & routed.isin(*cfg.enabled_spot_accounts), routed)
    )


def in_scope(account: Column, security: Column, cfg: LedgerConfig = DEFAULT_CONFIG) -> Column:
    return ledger_account(account, security, cfg).isNotNull()


def scope_accounts(trades: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows the ledger covers, with the account they book to."""
    la = ledger_account(F.col("account"), F.col("security"), cfg)
    return trades.filter(la.isNotNull()).select("log_id", "account", la.alias("ledger_account"))


def unrouted_pool_events(trades: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pooled-account rows whose security has no route; the ledger ignores them."""
    sec = F.col("security")
    return trades.filter(
        (F.col("account") == cfg.pooled_account) & (sec.isNull() | ~sec.isin(*cfg.routed_securities))
    ).select("log_id", "event_code", "security")


def alias_map(baskets: DataFrame) -> DataFrame:
    """Temporary subscription code -> listed fund code, one row per temporary code."""
    return (
        baskets.filter(F.col("listed_security").isNotNull() & (F.col("listed_security") != F.col("security")))
        .groupBy(F.col("security").alias("alias"))
        .agg(F.min("listed_security").alias("listed"))
    )


def with_canonical(df: DataFrame, aliases: DataFrame, col: str = "security",
                   out: str = "canonical_security") -> DataFrame:
    """Add the listed code of ``col``; codes that are no alias map to themselves.

    The alias map holds one row per fund with a temporary code, so Spark
    broadcasts it by measured size.
    """
    a = aliases.select(F.col("alias").alias("_alias"), F.col("listed").alias("_listed"))
    joined = df.join(a, df[col] == a["_alias"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_listed"), F.col(col))).drop("_alias", "_listed")


def canonical_security(trades: DataFrame, baskets: DataFrame) -> DataFrame:
    rows = trades.filter(F.col("security").isNotNull()).select("log_id", "security")
    return with_canonical(rows, alias_map(baskets)).select("log_id", "security", "canonical_security")


def classify_events(trades: DataFrame) -> DataFrame:
    codes_df = trades.select("event_code").distinct()
    return codes_df.select(
        "event_code",
        codes.event_action(F.col("event_code")).alias("action"),
        codes.event_sign(F.col("event_code")).alias("sign"),
    )


def with_booking_date(trades: DataFrame, calendar: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG,
                      out: str = "booking_date") -> DataFrame:
    """Add the business day each row books on (NULL: never booked).

    Cash differences settle a fixed number of trading days after they occur,
    per exchange.  Refunds on the settlement exchange book on their settlement
    date.  Substitution rows whose exchange, type and quantity test is unknown
    are never booked.  In corrected mode, rows dated on a closed day move to
    the next trading day instead of being lost.
    """
    days = day_table(calendar, cfg.calendar_code)
    idx = index_to_date(days)
    code, exch = F.col("event_code"), F.col("exchange")

    d_days = days.select(
        F.col("cal_date").alias("_d"),
        (F.col("open_index") if cfg.corrected else F.col("day_index")).alias("_d_idx"),
    )
    s_days = days.select(
        F.col("cal_date").alias("_s"),
        (F.col("open_index") if cfg.corrected else F.col("day_index")).alias("_s_idx"),
    )
    t = trades.withColumn("_d", prefix_date("occur_time")).withColumn("_s", prefix_date("settle_time"))
    t = t.join(d_days, "_d", "left").join(s_days, "_s", "left")

    lag = None
    for ex, n in cfg.cash_diff_lag:
        lag = F.when(exch == ex, F.lit(n)) if lag is None else lag.when(exch == ex, F.lit(n))
    subst_test = (exch == cfg.subst_exchange) & (F.col("sec_type") == cfg.subst_type) & (F.col("qty") != 0)
    use_settle = code.isin(*codes.REFUND_CODES) & (exch == cfg.refund_settle_exchange)
    book_idx = (
        F.when(code.isin(*codes.CASH_DIFF_CODES), F.col("_d_idx") + lag)
        .when(use_settle, F.col("_s_idx"))
        .when(code.isin(*codes.REFUND_CODES) & exch.isNull(), F.lit(None))
        .when(code.isin(*codes.SUBST_BOOKING_CODES) & subst_test.isNull(), F.lit(None))
        .otherwise(F.col("_d_idx"))
    ).cast("bigint")
    t = t.withColumn("_b_idx", book_idx)
    by_idx = idx.select(F.col("day_index").alias("_b_idx"), F.col("biz_date").alias(out))
    return t.join(by_idx, "_b_idx", "left").drop("_d", "_s", "_d_idx", "_s_idx", "_b_idx")


def booking_dates(trades: DataFrame, calendar: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_booking_date(trades.select("log_id", "occur_time", "settle_time", "event_code", "exchange",
                                           "sec_type", "qty"), calendar, cfg).select("log_id", "booking_date")


def enrich_events(trades: DataFrame, event_types: DataFrame, security_types: DataFrame) -> DataFrame:
    """Attach descriptions; rows whose code or type is missing from a dictionary drop out.

    Dictionaries have one row per code and are broadcast.
    """
    et = broadcast_small(event_types).dropDuplicates(["event_code"])
    st = broadcast_small(security_types).dropDuplicates(["sec_type"])
    return (
        trades.join(et, "event_code", "inner")
        .join(st, "sec_type", "inner")
        .select("log_id", "event_code", "description", "sec_type", "sec_type_name")
    )


def unknown_codes_report(trades: DataFrame, event_types: DataFrame, security_types: DataFrame) -> DataFrame:
    """Rows the ledger drops because a dictionary lacks their event code or type."""
    et = broadcast_small(event_types).select("event_code", F.lit(True).alias("_ev")).dropDuplicates(["event_code"])
    st = broadcast_small(security_types).select("sec_type", F.lit(True).alias("_st")).dropDuplicates(["sec_type"])
    t = trades.select("log_id", "event_code", "sec_type").join(et, "event_code", "left").join(st, "sec_type", "left")
    bad_ev = F.col("_ev").isNull()
    bad_st = F.col("_st").isNull()
    return t.filter(bad_ev | bad_st).select(
        "log_id", "event_code", "sec_type",
        F.when(bad_ev & bad_st, "both").when(bad_ev, "event_code").otherwise("sec_type").alias("reason"),
    )


GROUP_KEYS = ["booking_date", "account", "event_code", "exchange", "security", "sec_type"]


def booked_rows(trades: DataFrame, calendar: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trade-log rows in scope that have a booking day."""
    scoped = trades.filter(in_scope(F.col("account"), F.col("security"), cfg))
    return with_booking_date(scoped, calendar, cfg).filter(F.col("booking_date").isNotNull())


def aggregate_fills(booked: DataFrame) -> DataFrame:
    """Sum fills per booking day and raw codes; fee = |sum(|net|) - sum(gross)|.

    A partial aggregate runs before the shuffle, so a hot account or fund only
    sends one row per task and group across the network.
    """
    g = booked.groupBy(*GROUP_KEYS).agg(
        F.sum("qty").alias("qty"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.sum(F.abs("net")).alias("_abs_net"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return g.select(
        *GROUP_KEYS, "qty", "gross", "net",
        F.abs(F.col("_abs_net") - F.col("gross")).cast(MONEY_SUM).alias("fee"),
        "n_rows",
    )


def daily_quotes_checked(quotes: DataFrame) -> DataFrame:
    """Quotes per day and key with ``n_prices`` (distinct non-NULL prices) and one price.

    Repeated rows collapse; ``n_prices > 1`` marks a conflicting key.
    """
    q = quotes.withColumn("biz_date", prefix_date("occur_time"))
    return q.groupBy("biz_date", "exchange", "security", "sec_type").agg(
        F.min("close_price").alias("close_price"),
        F.max("close_price").alias("_max"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn(
        "n_prices",
        F.when(F.col("close_price").isNull(), 0).when(F.col("close_price") == F.col("_max"), 1).otherwise(2),
    ).drop("_max")


def daily_quotes(quotes: DataFrame, on_conflict: str = "quarantine") -> DataFrame:
    """One close per day, exchange, security and type.

    ``on_conflict``: ``quarantine`` leaves conflicting keys out (see
    :func:`quote_conflicts`), ``raise`` fails the job when one is read.
    """
    q = daily_quotes_checked(quotes)
    if on_conflict == "raise":
        price = F.when(
            F.col("n_prices") > 1,
            F.raise_error(F.concat(F.lit("conflicting quote prices for "), F.col("security"))),
        ).otherwise(F.col("close_price")).cast("decimal(18,6)")
        q = q.withColumn("close_price", price)
    elif on_conflict == "quarantine":
        q = q.filter(F.col("n_prices") <= 1)
    else:
        raise ValueError(on_conflict)
    return q.select("biz_date", "exchange", "security", "sec_type", "close_price")


def quote_conflicts(quotes: DataFrame) -> DataFrame:
    return daily_quotes_checked(quotes).filter(F.col("n_prices") > 1)


def duplicate_quote_keys(quotes: DataFrame) -> DataFrame:
    q = quotes.withColumn("biz_date", prefix_date("occur_time"))
    return (
        q.groupBy("biz_date", "exchange", "security", "sec_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("close_price").alias("n_prices"))
        .filter(F.col("n_rows") >= 2)
    )


def attach_close(fills: DataFrame, day_quotes: DataFrame) -> DataFrame:
    """Add the booking day's close by exchange, type and raw security code."""
    q = day_quotes.select(
        F.col("biz_date").alias("booking_date"), "exchange", "security", "sec_type", "close_price"
    )
    return fills.join(q, ["booking_date", "exchange", "security", "sec_type"], "left")


def value_in_kind(priced: DataFrame) -> DataFrame:
    """``amount``: close x quantity for in-kind moves, else the gross amount; exact."""
    in_kind = F.col("close_price") * F.col("qty").cast("decimal(20,0)")
    return priced.withColumn(
        "amount",
        F.when(F.col("event_code").isin(*codes.IN_KIND_CODES), in_kind)
        .otherwise(F.col("gross")).cast(EXACT),
    )


POSITION_KEY = ["booking_date", "ledger_account", "exchange", "canonical_security", "sec_type"]


def with_position_key(fills: DataFrame, aliases: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the ledger account and the canonical code of each aggregated row."""
    f = fills.withColumn("ledger_account", ledger_account(F.col("account"), F.col("security"), cfg))
    return with_canonical(f, aliases)


def sequence_events(keyed: DataFrame) -> DataFrame:
    """Number a position's events within a day by event code, then raw code."""
    w = Window.partitionBy(*POSITION_KEY).orderBy("event_code", "security")
    return keyed.withColumn("seq", F.row_number().over(w).cast("int"))


def events_on_closed_days(trades: DataFrame, calendar: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows dated on a day the calendar does not trade; the ledger never books them."""
    days = (
        day_table(calendar, cfg.calendar_code).filter(F.col("is_trading")).select(F.col("cal_date").alias("biz_date"))
    )
    t = trades.withColumn("biz_date", prefix_date("occur_time")).filter(F.col("biz_date").isNotNull())
    return t.join(days, "biz_date", "left_anti").select("log_id", "biz_date", "account", "event_code", "security")


def events_missing_quote(trades: DataFrame, quotes: DataFrame, calendar: DataFrame,
                         cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Event keys on trading days without a non-NULL close."""
    days = (
        day_table(calendar, cfg.calendar_code).filter(F.col("is_trading")).select(F.col("cal_date").alias("biz_date"))
    )
    keys = ["biz_date", "exchange", "security", "sec_type"]
    ev = (
        trades.filter(F.col("security").isNotNull())
        .withColumn("biz_date", prefix_date("occur_time"))
        .join(days, "biz_date", "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    priced = (
        quotes.filter(F.col("close_price").isNotNull())
        .withColumn("biz_date", prefix_date("occur_time"))
        .select(*keys)
        .distinct()
    )
    return ev.join(priced, keys, "left_anti")


# Reference SQL (DuckDB, feeds registered as views under their table names).

_C = DEFAULT_CONFIG

# Trading days of the exchange calendar with their 1-based index.
TRADING_DAYS_CTE = f"""
cal AS (
  SELECT cal_date, bool_or(is_trading) AS is_trading FROM trading_calendar
  WHERE cal_code = '{_C.calendar_code}' GROUP BY cal_date
), td AS (
  SELECT cal_date AS d, row_number() OVER (ORDER BY cal_date) AS idx FROM cal WHERE is_trading
)"""

# Trade-log rows with their booking date.
BOOKING_CTE = f"""
{TRADING_DAYS_CTE}, tl AS (
  SELECT *, {_pd('occur_time')} AS d0, {_pd('settle_time')} AS s0 FROM trade_log
), tb AS (
  SELECT tl.*, dd.idx AS d_idx, sd.idx AS s_idx
  FROM tl LEFT JOIN td dd ON dd.d = tl.d0 LEFT JOIN td sd ON sd.d = tl.s0
), tk AS (
  SELECT tb.*, CASE
    WHEN event_code IN ({_in(codes.CASH_DIFF_CODES)})
      THEN d_idx + (CASE {' '.join(f"WHEN exchange = '{e}' THEN {n}" for e, n in _C.cash_diff_lag)} END)
    WHEN event_code IN ({_in(codes.REFUND_CODES)}) AND exchange = '{_C.refund_settle_exchange}' THEN s_idx
    WHEN event_code IN ({_in(codes.REFUND_CODES)}) AND exchange IS NULL THEN NULL
    WHEN event_code IN ({_in(codes.SUBST_BOOKING_CODES)})
      AND ((exchange = '{_C.subst_exchange}') AND (sec_type = '{_C.subst_type}') AND (qty <> 0)) IS NULL THEN NULL
    ELSE d_idx END AS b_idx
  FROM tb
), booked_all AS (
  SELECT tk.*, bd.d AS booking_date FROM tk LEFT JOIN td bd ON bd.idx = tk.b_idx
)"""

# In-scope booked rows aggregated per booking day and raw codes.
FILLS_CTE = f"""
{BOOKING_CTE}, booked AS (
  SELECT * FROM booked_all
  WHERE booking_date IS NOT NULL AND {_sql_la('account', 'security')} IS NOT NULL
), fills AS (
  SELECT booking_date, account, event_code, exchange, security, sec_type,
         CAST(SUM(qty) AS BIGINT) AS qty, CAST(SUM(gross) AS DECIMAL(28,2)) AS gross,
         CAST(SUM(net) AS DECIMAL(28,2)) AS net,
         CAST(abs(SUM(abs(net)) - SUM(gross)) AS DECIMAL(28,2)) AS fee, COUNT(*) AS n_rows
  FROM booked GROUP BY booking_date, account, event_code, exchange, security, sec_type
)"""

ALIAS_CTE = """
aliases AS (
  SELECT security AS alias, MIN(listed_security) AS listed FROM etf_baskets
  WHERE listed_security IS NOT NULL AND listed_security <> security GROUP BY security
)"""

# Aggregated fills with ledger account and canonical code.
KEYED_FILLS_CTE = f"""
{FILLS_CTE}, {ALIAS_CTE.strip()}, keyed AS (
  SELECT f.*, {_sql_la('f.account', 'f.security')} AS ledger_account,
         coalesce(a.listed, f.security) AS canonical_security
  FROM fills f LEFT JOIN aliases a ON a.alias = f.security
)"""

QUOTES_CTE = f"""
qd AS (
  SELECT {_pd('occur_time')} AS biz_date, exchange, security, sec_type,
         MIN(close_price) AS close_price, COUNT(DISTINCT close_price) AS n_prices, COUNT(*) AS n_rows
  FROM quotes GROUP BY ALL
), valid_quotes AS (SELECT * FROM qd WHERE n_prices <= 1)"""

ROUTE_ACCOUNTS_SQL = f"""
SELECT log_id, account, security,
       CASE WHEN account = '{_C.pooled_account}' THEN {_sql_routes('security')} ELSE account END AS routed_account
FROM trade_log
"""

SCOPE_ACCOUNTS_SQL = f"""
SELECT log_id, account, {_sql_la('account', 'security')} AS ledger_account FROM trade_log
WHERE {_sql_la('account', 'security')} IS NOT NULL
"""

UNROUTED_POOL_EVENTS_SQL = f"""
SELECT log_id, event_code, security FROM trade_log
WHERE account = '{_C.pooled_account}' AND (security IS NULL OR security NOT IN ({_in(_C.routed_securities)}))
"""

CANONICAL_SECURITY_SQL = f"""
WITH {ALIAS_CTE.strip()}
SELECT t.log_id, t.security, coalesce(a.listed, t.security) AS canonical_security
FROM trade_log t LEFT JOIN aliases a ON a.alias = t.security WHERE t.security IS NOT NULL
"""

BOOKING_DATES_SQL = f"""
WITH {BOOKING_CTE.strip()}
SELECT log_id, booking_date FROM booked_all
"""

CLASSIFY_EVENTS_SQL = (
    "SELECT event_code, CASE "
    + " ".join(f"WHEN event_code = '{c}' THEN '{a}'" for c, a, _ in codes.EVENT_RULES)
    + " ELSE 'none' END AS action, CAST(CASE "
    + " ".join(f"WHEN event_code = '{c}' THEN {s}" for c, _, s in codes.EVENT_RULES)
    + " ELSE 0 END AS INTEGER) AS sign FROM (SELECT DISTINCT event_code FROM trade_log)"
)

ENRICH_EVENTS_SQL = """
SELECT t.log_id, t.event_code, e.description, t.sec_type, s.sec_type_name
FROM trade_log t JOIN event_types e ON e.event_code = t.event_code JOIN security_types s ON s.sec_type = t.sec_type
"""

UNKNOWN_CODES_REPORT_SQL = """
SELECT t.log_id, t.event_code, t.sec_type,
       CASE WHEN e.event_code IS NULL AND s.sec_type IS NULL THEN 'both'
            WHEN e.event_code IS NULL THEN 'event_code' ELSE 'sec_type' END AS reason
FROM trade_log t LEFT JOIN event_types e ON e.event_code = t.event_code
LEFT JOIN security_types s ON s.sec_type = t.sec_type
WHERE e.event_code IS NULL OR s.sec_type IS NULL
"""

AGGREGATE_FILLS_SQL = f"""
WITH {FILLS_CTE.strip()}
SELECT * FROM fills
"""

ATTACH_CLOSE_SQL = f"""
WITH {FILLS_CTE.strip()}, {QUOTES_CTE.strip()}
SELECT f.booking_date, f.account, f.event_code, f.exchange, f.security, f.sec_type, q.close_price
FROM fills f LEFT JOIN valid_quotes q ON q.biz_date = f.booking_date AND q.exchange = f.exchange
  AND q.security = f.security AND q.sec_type = f.sec_type
"""

VALUE_IN_KIND_SQL = f"""
WITH {FILLS_CTE.strip()}, {QUOTES_CTE.strip()}
SELECT f.booking_date, f.account, f.event_code, f.exchange, f.security, f.sec_type,
       CAST(CASE WHEN f.event_code IN ({_in(codes.IN_KIND_CODES)}) THEN q.close_price * f.qty ELSE f.gross END
            AS DECIMAL(38,6)) AS amount
FROM fills f LEFT JOIN valid_quotes q ON q.biz_date = f.booking_date AND q.exchange = f.exchange
  AND q.security = f.security AND q.sec_type = f.sec_type
"""

SEQUENCE_EVENTS_SQL = f"""
WITH {KEYED_FILLS_CTE.strip()}
SELECT booking_date, ledger_account, exchange, canonical_security, sec_type, event_code, security,
       CAST(row_number() OVER (PARTITION BY booking_date, ledger_account, exchange, canonical_security, sec_type
                               ORDER BY event_code, security) AS INTEGER) AS seq
FROM keyed
"""

DAILY_QUOTES_SQL = f"""
WITH {QUOTES_CTE.strip()}
SELECT biz_date, exchange, security, sec_type, close_price FROM qd WHERE n_prices <= 1
"""

DUPLICATE_QUOTE_KEYS_SQL = f"""
WITH {QUOTES_CTE.strip()}
SELECT biz_date, exchange, security, sec_type, n_rows, n_prices FROM qd WHERE n_rows >= 2
"""

EVENTS_ON_CLOSED_DAYS_SQL = f"""
WITH {TRADING_DAYS_CTE.strip()}, t AS (
  SELECT log_id, {_pd('occur_time')} AS biz_date, account, event_code, security FROM trade_log
)
SELECT t.* FROM t WHERE t.biz_date IS NOT NULL AND t.biz_date NOT IN (SELECT d FROM td)
"""

EVENTS_MISSING_QUOTE_SQL = f"""
WITH {TRADING_DAYS_CTE.strip()}, ev AS (
  SELECT {_pd('occur_time')} AS biz_date, exchange, security, sec_type FROM trade_log WHERE security IS NOT NULL
), evd AS (
  SELECT biz_date, exchange, security, sec_type, COUNT(*) AS n_rows FROM ev
  WHERE biz_date IN (SELECT d FROM td) GROUP BY ALL
), priced AS (
  SELECT DISTINCT {_pd('occur_time')} AS biz_date, exchange, security, sec_type FROM quotes
  WHERE close_price IS NOT NULL
)
SELECT e.* FROM evd e WHERE NOT EXISTS (
  SELECT 1 FROM priced p WHERE p.biz_date = e.biz_date AND p.exchange = e.exchange
    AND p.security = e.security AND p.sec_type = e.sec_type)
"""
