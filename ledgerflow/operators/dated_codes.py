"""Security codes that are valid for a time: a fund's temporary code stands for its listed code until a cutover.

Positions of a fund move from the temporary to the listed code on the cutover
day.  A quote delivered under the temporary code therefore belongs to the listed
code before that day; from then on the temporary code, if still quoted, is a
code of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.functions.dates import iso_date
from ledgerflow.sources.days import day_table, index_to_date
from ledgerflow.sources.small import broadcast_small


def code_pairs(baskets: DataFrame) -> DataFrame:
    """(temporary, listed, last_day): each pair of codes with the last day a basket names it."""
    return baskets.where(F.col("listed_security") != F.col("security")).groupBy(
        F.col("security").alias("temporary"), F.col("listed_security").alias("listed")
    ).agg(F.max(iso_date("prev_trading_date")).alias("last_day"))


def repeated_codes(baskets: DataFrame) -> DataFrame:
    """Codes found in two or more pairs, with their number of pairs; such pairs can't be told apart."""
    return code_pairs(baskets).select(F.explode(F.array("temporary", "listed")).alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("n_pairs")).where("n_pairs > 1")


def dated_pairs(baskets: DataFrame, calendar: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """(temporary, listed, cutover) of unambiguous pairs.

    The cutover is the second trading day after the pair's last day; it is NULL
    where the calendar has no such day, and the pair then stays valid.
    """
    repeated = repeated_codes(baskets).select("code")
    pairs = code_pairs(baskets)
    for column in ("temporary", "listed"):
        pairs = pairs.join(repeated, pairs[column] == repeated["code"], "left_anti")
    days = day_table(calendar, cfg.calendar_code)
    # A closed day's open_index is that of the next trading day, already the first one after it.
    second = F.when(F.col("is_trading"), F.col("day_index") + 2).otherwise(F.col("open_index") + 1)
    following = days.select(F.col("cal_date").alias("last_day"), second.alias("day_index"))
    cutovers = index_to_date(days).withColumnRenamed("biz_date", "cutover")
    return pairs.join(following, "last_day", "left").join(cutovers, "day_index", "left").select(
        "temporary", "listed", "cutover")


def before_cutover(day: Column) -> Column:
    """Whether the pair is valid on ``day``; false for a NULL day."""
    return day.isNotNull() & (F.col("cutover").isNull() | (day < F.col("cutover")))


def with_dated_security(quotes: DataFrame, pairs: DataFrame, code: str = "delivered_code", day: str = "biz_date") -> DataFrame:
    """Add ``security``: the code that positions carry on the row's day.  ``pairs`` come from :func:`dated_pairs`."""
    known = broadcast_small(pairs).withColumnRenamed("temporary", code)
    listed = F.when(before_cutover(F.col(day)), F.col("listed"))
    return quotes.join(known, code, "left").withColumn("security", F.coalesce(listed, code)).drop("listed", "cutover")
