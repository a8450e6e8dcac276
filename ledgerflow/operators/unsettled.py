"""Cash that has been agreed but not yet paid: open from the event's day until the day before it settles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions.dates import prefix_date, sql_prefix_date
from ledgerflow.sources.calendar import trading_days
from ledgerflow.sources.small import broadcast_small

_MEASURES = ("receivable", "payable", "n_rows")


def with_open_days(trades: DataFrame) -> DataFrame:
    """Add the event's day and the settlement day; either is NULL where its time holds no valid date."""
    return trades.withColumns({"event_day": prefix_date("occur_time"), "settle_day": prefix_date("settle_time")})


def undated(trades: DataFrame) -> DataFrame:
    """Rows of which nobody can say how long they are open."""
    return with_open_days(trades).where(F.col("event_day").isNull() | F.col("settle_day").isNull())


def unsettled_cash(trades: DataFrame, calendar: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cash to receive and to pay per account at the end of each trading day with an open row.

    Each row adds to its account on the event's day and is taken off again on
    the settlement day.  The changes are summed per day before they are added
    up, so the work doesn't grow with the time that rows stay open.
    """
    days = trading_days(calendar, cfg.calendar_code).select("biz_date")
    first, last = days.agg(F.min("biz_date"), F.max("biz_date")).first()
    rows = with_open_days(trades).where("event_day < settle_day").select(
        "account", "event_day", "settle_day",
        F.greatest("net", F.lit(0)).alias("receivable"), F.greatest(-F.col("net"), F.lit(0)).alias("payable"),
        F.lit(1).alias("n_rows"),
    )
    ends = F.explode(F.array(
        F.struct(F.col("event_day").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("settle_day").alias("day"), F.lit(-1).alias("sign")),
    ))
    changes = rows.select("*", ends.alias("end")).groupBy("account", "end.day").agg(
        *[F.sum(F.when(F.col("end.sign") == 1, F.col(m)).otherwise(-F.col(m))).alias(m) for m in _MEASURES])
    by_day = Window.partitionBy("account").orderBy("day")
    # A balance holds until the account's next change.
    balances = changes.select(
        "account", F.greatest("day", F.lit(first)).alias("from"),
        F.least(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last)).alias("to"),
        *[F.coalesce(F.sum(m).over(by_day), F.lit(0)).alias(m) for m in _MEASURES],
    ).where("n_rows > 0 and `from` <= `to`")
    return (
        balances.withColumn("biz_date", F.explode(F.sequence("from", "to")))
        .join(broadcast_small(days), "biz_date")
        .select("biz_date", "account", F.col("receivable").cast("decimal(28,2)").alias("receivable"),
                F.col("payable").cast("decimal(28,2)").alias("payable"), "n_rows")
    )


UNSETTLED_CASH_SQL = f"""
WITH r AS (SELECT account, net, {sql_prefix_date('occur_time')} AS d, {sql_prefix_date('settle_time')} AS s FROM trade_log),
c AS (SELECT DISTINCT cal_date AS biz_date FROM trading_calendar WHERE cal_code = 'CHINA_EX' AND is_trading)
SELECT biz_date, account, CAST(SUM(CASE WHEN net > 0 THEN net ELSE 0 END) AS DECIMAL(28,2)) AS receivable,
       CAST(SUM(CASE WHEN net < 0 THEN -net ELSE 0 END) AS DECIMAL(28,2)) AS payable, COUNT(*) AS n_rows
FROM r JOIN c ON biz_date >= d AND biz_date < s
GROUP BY ALL
"""
