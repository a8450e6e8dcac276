"""Totals of share movements and fund cash legs, grown by delivered batches of the trade log.

The totals and the record of batches in them are one table set, so a batch is
either in both or in neither, and one that arrives again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import events as ev
from ledgerflow.operators import legs
from ledgerflow.sinks.merge import accumulate
from ledgerflow.sinks.versions import TableSet

_MONEY = T.DecimalType(28, 2)
_MEASURES = {"share_delta": T.LongType(), "cash_subst": _MONEY, "cash_refund": _MONEY, "cash_diff_settled": _MONEY,
             "n_batches": T.LongType()}
MOVEMENT_SCHEMAS = {
    "totals": T.StructType(
        [T.StructField("booking_date", T.DateType())]
        + [T.StructField(k, T.StringType()) for k in ev.POSITION_KEY[1:]]
        + [T.StructField(m, t) for m, t in _MEASURES.items()]),
    "batches": T.StructType([T.StructField("batch", T.StringType())]),
}


def movements(trades: DataFrame, calendar: DataFrame, aliases: DataFrame) -> DataFrame:
    """Shares moved and cash legs of ``trades`` per position and day, a missing measure as 0."""
    fills = ev.with_position_key(ev.aggregate_fills(ev.booked_rows(trades, calendar)), aliases)
    both = legs.share_movements(fills).drop("n_events").unionByName(legs.etf_cash_legs(fills), allowMissingColumns=True)
    measures = [m for m in _MEASURES if m != "n_batches"]
    return both.groupBy(*ev.POSITION_KEY).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(_MEASURES[m]).alias(m) for m in measures])


def add_batch(stored: TableSet, batch: str, trades: DataFrame, calendar: DataFrame, aliases: DataFrame) -> bool:
    """Add the rows of one delivered batch to the stored totals; false if the batch was added before."""
    added = stored.read("batches")
    if not added.where(F.col("batch") == batch).isEmpty():
        return False
    deltas = movements(trades, calendar, aliases).withColumn("n_batches", F.lit(1))
    record = added.unionByName(stored.spark.createDataFrame([(batch,)], MOVEMENT_SCHEMAS["batches"])).coalesce(1)
    totals = accumulate(stored.read("totals"), deltas, ev.POSITION_KEY, list(_MEASURES), equal_nulls=True)
    stored.publish({"totals": totals, "batches": record})
    return True
