"""Daily cash transfers maintained while the trade log arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.transfers import MONEY_SUM, transfer_rows
from ledgerflow.session import scratch_dir
from ledgerflow.sources.tables import SCHEMAS, table_path
from ledgerflow.streaming.sink import run_to_table


def stream_path(base_dir: str, name: str) -> str:
    """Path pattern of a feed for a file stream.

    A feed is a parquet file or a folder of parquet files that keep arriving.
    The file stream source needs a folder or a pattern, so the last path part
    is written as a one-character class, which matches the file or folder
    itself and nothing else.
    """
    path = table_path(base_dir, name)
    head, _, last = path.rpartition("/")
    return f"{head}/[{last[0]}]{last[1:]}"


def trade_log_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["trade_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(base_dir, "trade_log"))


def daily_transfers_stream(trades: DataFrame) -> DataFrame:
    """Streaming form of the daily transfer aggregate (no watermark: late rows still count)."""
    return transfer_rows(trades).groupBy("account", "biz_date").agg(
        F.sum(F.coalesce(F.col("net"), F.lit(0))).cast(MONEY_SUM).alias("transfer"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def run_daily_transfers_stream(spark: SparkSession, base_dir: str, out_path: str | None = None,
                               checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Drain the trade-log stream into the daily transfer table; a rerun with the same folders resumes."""
    out_path = out_path or scratch_dir(spark, "streamed_daily_transfers")
    checkpoint = checkpoint or scratch_dir(spark, "streamed_daily_transfers_ckpt")
    agg = daily_transfers_stream(trade_log_stream(spark, base_dir, files_per_batch))
    return run_to_table(spark, agg, out_path, checkpoint, "daily_transfers", ["account", "biz_date"],
                        "biz_date").select(
        "account", "biz_date", "transfer", "n_rows"
    )
