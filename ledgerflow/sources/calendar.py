"""Calendars: trading-day index and calendar-day spines.

The trading calendar is a small table (one row per code and day) whose size
does not grow with the data; joins broadcast it after a size check.  Neighbouring trading days are
computed over the whole calendar before any range filter so that the first day
of a range still sees its predecessors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import lit_date


def trading_days(calendar: DataFrame, cal_code: str) -> DataFrame:
    """All trading days of one calendar with ``day_index`` (1-based) and neighbours.

    The window has no partition key; it runs over one calendar's days, a few
    hundred rows per year, which is why it is safe in a single task.
    """
    days = (
        calendar.filter((F.col("cal_code") == cal_code) & F.col("is_trading"))
        .select(F.col("cal_date").alias("biz_date"))
        .distinct()
    )
    w = Window.orderBy("biz_date")
    return days.select(
        "biz_date",
        F.row_number().over(w).cast("bigint").alias("day_index"),
        F.lag("biz_date", 1).over(w).alias("prev_day"),
        F.lag("biz_date", 2).over(w).alias("prev2_day"),
        F.lead("biz_date", 1).over(w).alias("next_day"),
        F.lead("biz_date", 2).over(w).alias("next2_day"),
    )


def trading_day_index(calendar: DataFrame, cal_code: str, start: str, end: str) -> DataFrame:
    """Trading days in ``[start, end]`` with index, previous, second previous and next day."""
    return (
        trading_days(calendar, cal_code)
        .filter(F.col("biz_date").between(lit_date(start), lit_date(end)))
        .select("biz_date", "day_index", "prev_day", "prev2_day", "next_day")
    )


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar day, both ends included; a reversed range is an error."""
    if start > end:
        raise ValueError(f"reversed date range {start} > {end}")
    return spark.range(1).select(
        F.explode(F.sequence(lit_date(start), lit_date(end), F.expr("INTERVAL 1 DAY"))).alias("biz_date")
    )


TRADING_DAY_INDEX_SQL = """
WITH d AS (
  SELECT DISTINCT cal_date AS biz_date FROM trading_calendar
  WHERE cal_code = 'CHINA_EX' AND is_trading
), w AS (
  SELECT biz_date,
         CAST(row_number() OVER (ORDER BY biz_date) AS BIGINT) AS day_index,
         lag(biz_date, 1) OVER (ORDER BY biz_date) AS prev_day,
         lag(biz_date, 2) OVER (ORDER BY biz_date) AS prev2_day,
         lead(biz_date, 1) OVER (ORDER BY biz_date) AS next_day
  FROM d
)
SELECT * FROM w WHERE biz_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""
