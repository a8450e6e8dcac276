"""Pair single statement lines with the cash events they report.

A line pairs with an event of the same signed amount that was booked on the
line's date or a few days before.  Lines choose in date order, and each takes
the free event booked first.  Lines of one date and amount are alike to this
rule, and so are events but for their order; it is therefore enough to walk
through their numbers per amount and day, however many rows stand behind them.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days that a line may follow the booking of its event.
MAX_DELAY = 3

_SPANS = "amount decimal(18,2), booking_date date, line_date date, first bigint, last bigint"
_SPAN_ROWS = pa.schema([
    ("amount", pa.decimal128(18, 2)), ("booking_date", pa.date32()), ("line_date", pa.date32()),
    ("first", pa.int64()), ("last", pa.int64()),
])


def _spans(counts: DataFrame, max_delay: int) -> DataFrame:
    """Which events of a booking day, by their number, go to the lines of which date; without booking day: lines left over.

    ``counts`` has ``n_lines`` and ``n_events`` per ``amount`` and ``day``.
    """
    delay = dt.timedelta(days=max_delay)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        amount, free = None, deque()  # free: [booking day, events taken, events]
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                day, left = row["day"], row["n_lines"]
                if row["amount"] != amount:
                    amount = row["amount"]
                    free.clear()
                while free and free[0][0] < day - delay:
                    free.popleft()
                if row["n_events"]:
                    free.append([day, 0, row["n_events"]])
                while left and free:
                    booked, taken, n = free[0]
                    last = min(n, taken + left)
                    found.append((amount, booked, day, taken + 1, last))
                    left -= last - taken
                    free[0][1] = last
                    if last == n:
                        free.popleft()
                if left:
                    found.append((amount, None, day, 1, left))
            yield pa.RecordBatch.from_pylist([dict(zip(_SPAN_ROWS.names, f, strict=True)) for f in found], _SPAN_ROWS)

    return counts.repartition("amount").sortWithinPartitions("amount", "day").mapInArrow(walk, _SPANS)


def match_lines(lines: DataFrame, events: DataFrame, max_delay: int = MAX_DELAY) -> DataFrame:
    """(log_id, booking_date, line_date, amount): one row per pair, per line and per event left over.

    ``lines`` has ``line_date`` and ``amount``, ``events`` has ``log_id``,
    ``booking_date`` and ``amount``.  Of events booked on one day the lowest
    ``log_id`` goes first.  A line left over has no ``log_id`` and
    ``booking_date``, an event left over no ``line_date``.  Repeated rows count
    each.  Rows without a date or an amount can't be paired and are not returned.
    """
    money = F.col("amount").cast("decimal(18,2)").alias("amount")
    lines = lines.select("line_date", money).dropna()
    events = events.select("log_id", "booking_date", money).dropna(subset=["booking_date", "amount"])
    counts = (
        lines.select("amount", F.col("line_date").alias("day"), F.lit(1).alias("line"), F.lit(0).alias("event"))
        .unionByName(events.select("amount", F.col("booking_date").alias("day"), F.lit(0).alias("line"), F.lit(1).alias("event")))
        .groupBy("amount", "day").agg(F.sum("line").alias("n_lines"), F.sum("event").alias("n_events"))
    )
    spans = _spans(counts, max_delay)
    number = F.row_number().over(Window.partitionBy("amount", "booking_date").orderBy("log_id"))
    taken = spans.where(F.col("booking_date").isNotNull())
    paired = events.withColumn("number", number).join(taken, ["amount", "booking_date"], "left")
    # An event's day has a few spans at most; the one that holds its number names its line.
    line_date = F.max(F.when(F.col("number").between(F.col("first"), F.col("last")), F.col("line_date"))).alias("line_date")
    paired = paired.groupBy("amount", "booking_date", "number").agg(F.first("log_id").alias("log_id"), line_date)
    alone = spans.where(F.col("booking_date").isNull()).withColumn("copy", F.explode(F.sequence("first", "last")))
    columns = ["log_id", "booking_date", "line_date", "amount"]
    return paired.select(*columns).unionByName(
        alone.select(F.lit(None).cast("bigint").alias("log_id"), "booking_date", "line_date", "amount"))
