"""Day lookup table used to book events on trading days.

``day_table`` gives, for every calendar day of one exchange calendar, whether it
trades, its trading-day index, and the index of the first trading day on or
after it.  The table grows with the calendar span only, never with the data,
so joins broadcast it once its size is checked (``sources.small``).

Each calendar DataFrame gets its day table built once and checkpointed into
the session's checkpoint folder: every join of a job books against the same
written days, the two single-partition windows that number them run once
instead of once per join, and a lost executor costs a re-read, not a
recomputation.  A new read of the calendar (the next job) builds a fresh
table, so a changed calendar file is never served from an old copy.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.small import broadcast_small

_built: "weakref.WeakKeyDictionary[DataFrame, dict[str, DataFrame]]" = weakref.WeakKeyDictionary()


def _number_days(calendar: DataFrame, cal_code: str) -> DataFrame:
    days = (
        calendar.filter(F.col("cal_code") == cal_code)
        .groupBy(F.col("cal_date"))
        .agg(F.max(F.col("is_trading").cast("int")).cast("boolean").alias("is_trading"))
    )
    w = Window.orderBy("cal_date")
    indexed = days.withColumn(
        "day_index",
        F.when(F.col("is_trading"), F.sum(F.col("is_trading").cast("bigint")).over(w)),
    )
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return indexed.withColumn("open_index", F.first("day_index", ignorenulls=True).over(ahead))


def day_table(calendar: DataFrame, cal_code: str) -> DataFrame:
    per_code = _built.setdefault(calendar, {})
    if cal_code not in per_code:
        ensure_checkpoint_dir(calendar.sparkSession)
        written = _number_days(calendar, cal_code).checkpoint(eager=True)
        # The hint travels through the filters and projections callers put
        # on top, so every join against a view of this table broadcasts it.
        per_code[cal_code] = broadcast_small(written)
    return per_code[cal_code]


def index_to_date(days: DataFrame) -> DataFrame:
    """``(day_index, biz_date)`` of the trading days."""
    return days.filter(F.col("is_trading")).select("day_index", F.col("cal_date").alias("biz_date"))
