"""Exactly-once materialisation of a streaming aggregate into a day-partitioned table.

The aggregation keeps one state row per group and has no watermark, so a late
row revises its group instead of being dropped.  The query runs in update
mode: each micro-batch carries only the groups it changed, with their new
totals.  The batch writer replaces just the days those groups fall on: it
writes the changed groups beside the checkpoint folder once, so that the
stateful step runs once per batch, takes the table's other rows of those days,
stages both together for that epoch, and swaps the days in with a dynamic
partition overwrite.  Work per batch grows with the days a
batch touches, not with the whole table.

A batch replayed after a failure has the same epoch, input and state, so it
stages and writes the same rows again; progress and state live in the
checkpoint folder, so a restarted query neither loses nor repeats input rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_days(spark: SparkSession, changed: DataFrame, out_path: str, staging: str, keys: list[str],
               day_col: str) -> None:
    """Replace the days of ``changed`` in the table at ``out_path``, keeping their other rows."""
    columns = changed.columns
    current = _existing(spark, out_path)
    if current is None:
        merged = changed
    else:
        days = changed.select(day_col).distinct()
        same_days = current.select(*columns).join(days, day_col, "left_semi")
        ck = changed.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        cond = reduce(lambda a, b: a & b, [same_days[k].eqNullSafe(ck[f"_k_{k}"]) for k in keys])
        kept = same_days.join(ck, cond, "left_anti")
        merged = kept.unionByName(changed)
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).select(*columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(out_path))


def run_to_table(spark: SparkSession, aggregate: DataFrame, out_path: str, checkpoint: str, name: str,
                 keys: list[str], day_col: str) -> DataFrame:
    """Run ``aggregate`` until its source is drained; return the table it maintains.

    ``keys`` identify a group (NULLs compare equal) and include ``day_col``,
    the table's partition column.  Large states belong in the RocksDB state
    store, which the session chooses before a query's first run.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark, staging = batch.sparkSession, f"{checkpoint.rstrip('/')}-staging/epoch={epoch}"
        batch.write.mode("overwrite").parquet(f"{staging}/changed")
        changed = spark.read.schema(batch.schema).parquet(f"{staging}/changed")
        if not changed.isEmpty():
            merge_days(spark, changed, out_path, f"{staging}/merged", keys, day_col)

    query = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = _existing(spark, out_path)
    return spark.createDataFrame([], aggregate.schema) if written is None else written
