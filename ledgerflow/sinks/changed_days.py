"""Loads of a redelivered table that replace only the days whose rows changed.

Each load keeps, per day, the number of rows and sums of two hashes of them.
The sums don't depend on the order of the rows, and repeated rows count each
time, so a day is unchanged if its numbers are.  The stored rows are never read.

Layout under the table's folder: ``rows`` by day, and ``days``, a table set with
these numbers.  They are published after the rows: a load that stopped halfway
finds the same days changed when it runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sinks.tables import clustered_by_day
from ledgerflow.sinks.versions import TableSet

_SUM = T.DecimalType(38, 0)
_DAYS = T.StructType([
    T.StructField("biz_date", T.DateType()), T.StructField("n_rows", T.LongType()),
    T.StructField("sum_1", _SUM), T.StructField("sum_2", _SUM)])
# Rows without a date form a day of their own.
_NO_DAY = "none"


def _day_sums(rows: DataFrame, day: str) -> DataFrame:
    # JSON names its fields, so a NULL in one column differs from a NULL in another.
    content = F.to_json(F.struct(*[c for c in rows.columns if c != day]))
    return rows.select(day, content.alias("_row")).groupBy(F.col(day).alias("biz_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.xxhash64("_row").cast(_SUM)).cast(_SUM).alias("sum_1"),
        F.sum(F.xxhash64(F.lit(1), "_row").cast(_SUM)).cast(_SUM).alias("sum_2"))


def load_changed_days(rows: DataFrame, root: str, day: str = "biz_date") -> DataFrame:
    """Make the table at ``root`` equal ``rows``; return its changed days with their rows before and after.

    ``day`` is the column of the rows' day, which may be NULL.
    """
    spark = rows.sparkSession
    known = TableSet(spark, f"{root}/days", {"days": _DAYS})
    now = _day_sums(rows, day).checkpoint()
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in _DAYS.fieldNames()]
    changed = (
        known.read("days").alias("old").join(now.alias("new"), same[0], "full")
        .where(~(same[1] & same[2] & same[3]))
        .select(F.coalesce("old.biz_date", "new.biz_date").alias("biz_date"),
                F.coalesce("old.n_rows", F.lit(0)).alias("old_rows"), F.coalesce("new.n_rows", F.lit(0)).alias("new_rows"))
        .checkpoint())
    # One name per changed day, at most as many as the calendar has.
    written = [_name(r.biz_date) for r in changed.where("new_rows > 0").collect()]
    emptied = [_name(r.biz_date) for r in changed.where("new_rows = 0").collect()]
    named = rows.withColumn("_day", F.coalesce(F.col(day).cast("string"), F.lit(_NO_DAY)))
    # Without changes an empty write still makes the folder that readers expect.
    chosen = named.where(F.col("_day").isin(written)) if written else named.limit(0)
    clustered_by_day(chosen, "_day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(f"{root}/rows")
    for name in emptied:
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{root}/rows/_day={name}")
    known.publish({"days": now})
    return changed


def _name(day) -> str:
    return day.isoformat() if day else _NO_DAY


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of a table that :func:`load_changed_days` keeps."""
    return spark.read.schema(schema).parquet(f"{root}/rows").select(*schema.fieldNames())
