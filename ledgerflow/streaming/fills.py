"""The ledger's aggregated fills maintained while the trade log arrives as a stream.

Booking days come from a stream-static join to the (small, broadcast)
calendar; the aggregate keeps partial sums per booking key in state, and the
fee is derived from those sums when the table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, LedgerConfig
from ledgerflow.operators import events as ev
from ledgerflow.session import scratch_dir
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.sink import run_to_table
from ledgerflow.streaming.transfers import trade_log_stream


def fill_aggregates_stream(trades: DataFrame, calendar: DataFrame, cfg: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    booked = ev.booked_rows(trades, calendar, cfg)
    g = booked.groupBy(*ev.GROUP_KEYS).agg(
        F.sum("qty").alias("qty"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.sum(F.abs("net")).alias("abs_net"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return g.select(
        *ev.GROUP_KEYS, "qty", "gross", "net",
        F.abs(F.col("abs_net") - F.col("gross")).cast("decimal(28,2)").alias("fee"), "n_rows",
    )


def run_fill_aggregates_stream(spark: SparkSession, base_dir: str, out_path: str | None = None,
                               checkpoint: str | None = None, cfg: LedgerConfig = DEFAULT_CONFIG,
                               files_per_batch: int | None = None) -> DataFrame:
    """Drain the trade-log stream into the fill aggregate table; a rerun with the same folders resumes."""
    out_path = out_path or scratch_dir(spark, "streamed_fill_aggregates")
    checkpoint = checkpoint or scratch_dir(spark, "streamed_fill_aggregates_ckpt")
    calendar = read_table(spark, base_dir, "trading_calendar")
    agg = fill_aggregates_stream(trade_log_stream(spark, base_dir, files_per_batch), calendar, cfg)
    return run_to_table(spark, agg, out_path, checkpoint, "fill_aggregates", ev.GROUP_KEYS, "booking_date").select(
        *ev.GROUP_KEYS, "qty", "gross", "net", "fee", "n_rows"
    )
