"""Writers: day-partitioned tables, idempotent day replacement and the run log.

A table is a parquet folder partitioned by ``biz_date``.  Rerunning a range
replaces whole days with dynamic partition overwrite; a day of the range that
the rerun leaves empty is cleared with a static overwrite of that partition.
Days outside the range are never touched.
"""

from __future__ import annotations

import datetime as dt
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import TARGET_SCHEMAS


def clustered_by_day(df: DataFrame, day_col: str = "biz_date") -> DataFrame:
    """Rows grouped by day, so that a day is written as one file or a few large ones.

    Adaptive execution splits a day that holds many rows over several tasks and
    lets one task write several small days.
    """
    return df.hint("rebalance", day_col)


def write_by_day(df: DataFrame, path: str, day_col: str = "biz_date", cluster: bool = False) -> None:
    """Write a whole table partitioned by day, replacing what was there."""
    rows = clustered_by_day(df, day_col) if cluster else df
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day_col).parquet(path)


def _days(start: str, end: str) -> list[str]:
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if a > b:
        raise ValueError(f"reversed date range {start} > {end}")
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def replace_days(df: DataFrame, path: str, start: str, end: str, day_col: str = "biz_date",
                 days: list[str] | None = None, cluster: bool = True) -> list[str]:
    """Replace the days ``[start, end]`` (or ``days``) of the table at ``path`` with ``df``.

    Returns the days that were cleared: the table had rows for them and ``df`` has none.
    Days without rows on either side, such as closed ones, are left alone.  The
    lists of days collected are bounded by the range, not the data.
    """
    wanted = days if days is not None else _days(start, end)
    rows = df.filter(F.col(day_col).cast("string").isin(*wanted))
    out = clustered_by_day(rows, day_col) if cluster else rows
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path)
    spark = df.sparkSession
    table = spark.read.schema(rows.schema).parquet(path).filter(F.col(day_col).cast("string").isin(*wanted))
    stale = table.select(day_col).distinct().join(rows.select(day_col).distinct(), day_col, "left_anti")
    emptied = sorted(r[0].isoformat() for r in stale.collect())
    empty = spark.createDataFrame([], rows.drop(day_col).schema)
    for d in emptied:
        part = f"{path.rstrip('/')}/{day_col}={d}"
        empty.write.mode("overwrite").parquet(part)
    return emptied


def run_audit(days: DataFrame, counts: DataFrame, job: str, message: str = "ok") -> DataFrame:
    """One log row per processed day with the rows the job wrote that day (0 if none)."""
    out = days.select("biz_date").join(counts.select("biz_date", "row_count"), "biz_date", "left")
    return out.select(
        F.lit(job).alias("job"),
        "biz_date",
        F.lit(True).alias("ok"),
        F.lit(message).alias("message"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def append_run_log(audit: DataFrame, path: str) -> None:
    audit.select(*TARGET_SCHEMAS["run_log"].fieldNames()).write.mode("append").parquet(path)


def failure_row(spark: SparkSession, job: str, day: str | None, error: BaseException) -> DataFrame:
    text = f"{type(error).__name__}: {error}"[:4000]
    day_val = dt.date.fromisoformat(day) if day else None
    return spark.createDataFrame([(job, day_val, False, text, None)], TARGET_SCHEMAS["run_log"])


def run_logged(spark: SparkSession, job: str, log_path: str, body, day: str | None = None) -> DataFrame:
    """Run ``body()`` (which returns the audit rows) and append them to the run log.

    On error one failure row with the error text is appended and the error is
    raised again, so a scheduler sees the failure.
    """
    try:
        audit = body()
        append_run_log(audit, log_path)
        return audit
    except Exception as exc:
        append_run_log(failure_row(spark, job, day, exc), log_path)
        traceback.print_exc(limit=0)
        raise
