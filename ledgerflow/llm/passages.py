"""Long passages repeated across documents, found by exact windows of words.

Every window of ``WINDOW`` words has a minimiser, its smallest hash of
``ANCHOR`` words in a row.  Neighbouring windows mostly share it, so such a run
travels as one packed string to the bucket of its minimiser; equal windows
always meet there.  In a bucket the windows are put in order and compared word
for word.

Minimisers are first counted on their own: a run whose minimiser occurs in one
document only holds no repeated window and stays at home.  A minimiser of very
many documents would fill one bucket, so its windows travel one by one as
128-bit checksums, whose first documents are aggregated before they are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.llm.staging import staged
from ledgerflow.llm.words import mix, shingle_hashes, text_bytes, word_hashes, word_spans

WINDOW = 50
ANCHOR = 12
# Minimisers in more documents than this are spread by window.
BUCKET_DOCUMENTS = 1000

_RUNS = "bucket long, check long, row_id long, doc_id long, first long, words string"
_RANGES = "row_id long, start long, stop long"


def _minimisers(hashes: np.ndarray) -> np.ndarray:
    """The minimiser of each window."""
    low, span, reach = shingle_hashes(hashes, ANCHOR), 1, WINDOW - ANCHOR + 1
    while span * 2 <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = reach - span
    return np.minimum(low[: len(low) - rest], low[rest:])


def _runs(minimisers: np.ndarray) -> np.ndarray:
    """Where each run of windows with one minimiser starts, and the end; long runs are cut."""
    starts = np.flatnonzero(np.concatenate(([True], minimisers[1:] != minimisers[:-1])))
    return np.union1d(starts, np.append(np.arange(0, len(minimisers), 4 * WINDOW), len(minimisers)))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct minimisers of each text."""
    for batch in batches:
        rows, found = [], [np.empty(0, np.uint64)]
        for i, data in enumerate(text_bytes(batch.column(2))):
            starts, ends = word_spans(data)
            if len(starts) >= WINDOW:
                found.append(np.unique(_minimisers(word_hashes(data, starts, ends))))
                rows.append(np.full(len(found[-1]), i))
        at = pa.array(np.concatenate([np.empty(0, np.int64), *rows]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), batch.column(0).take(at), batch.column(1).take(at)],
            ["anchor", "row_id", "doc_id"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows whose minimiser is shared, packed; windows of crowded ones one by one."""
    for batch in batches:
        out: list[list] = [[], [], [], [], []]
        rows = []
        shared, crowded = batch.column(3), batch.column(4)
        for i, data in enumerate(text_bytes(batch.column(2))):
            before = len(out[0])
            starts, ends = word_spans(data)
            hashes = word_hashes(data, starts, ends)
            minimisers = _minimisers(hashes)
            bounds = _runs(minimisers)
            keys = minimisers[bounds[:-1]].view(np.int64)
            for at in np.flatnonzero(np.isin(keys, shared[i].values.to_numpy())):
                first, last = bounds[at], bounds[at + 1] - 1 + WINDOW
                stretch = data[starts[first] : ends[last - 1]].tobytes().decode().translate(_BLANKS)
                packed = " ".join(filter(None, stretch.split(" ")))
                for column, value in zip(out, (keys[at], 0, first, packed), strict=False):
                    column.append(value)
            many = np.flatnonzero(np.isin(minimisers.view(np.int64), crowded[i].values.to_numpy()))
            if len(many):
                a = shingle_hashes(hashes, WINDOW)[many].view(np.int64)
                b = shingle_hashes(mix(hashes + np.uint64(1)), WINDOW)[many].view(np.int64)
                for column, values in zip(out, (a, b, many, [None] * len(many)), strict=False):
                    column.extend(values)
            rows.append(np.full(len(out[0]) - before, i))
        at = pa.array(np.concatenate([np.empty(0, np.int64), *rows]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), batch.column(0).take(at), batch.column(1).take(at),
             pa.array(out[2], pa.int64()), pa.array(out[3], pa.string())],
            ["bucket", "check", "row_id", "doc_id", "first", "words"])


_BLANKS = {c: " " for c in range(9, 14)}


def _repeated(bucket: list[tuple[str, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Ranges of words in windows that also start in a document with a smaller id."""
    windows = []
    packed = sorted(bucket)
    distinct = [i for i, run in enumerate(packed) if not i or run[0] != packed[i - 1][0]]
    for i in distinct:  # equal runs are in order of their document: the first stands for all
        words = packed[i][0]
        ends = [*(j for j, c in enumerate(words) if c == " "), len(words)]
        starts = [0, *(j + 1 for j in ends[:-1])]
        windows.extend((words[starts[j] : ends[j + WINDOW - 1]], packed[i][1], i, j) for j in range(len(ends) - WINDOW + 1))
    windows.sort()
    lowest: dict[int, dict[int, int]] = {i: {} for i in distinct}
    same, low = None, 0
    for window, doc, i, j in windows:
        if window != same:
            same, low = window, doc
        lowest[i][j] = low
    for i, (_, doc, row, first) in enumerate(packed):
        known = lowest[i] if i in lowest else known
        start = None
        for j in range(len(known) + 1):
            if j < len(known) and known[j] < doc:
                start = j if start is None else start
            elif start is not None:
                yield row, first + start, first + j - 1 + WINDOW
                start = None


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each bucket; rows arrive sorted by bucket."""

    def table(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row_id", "start", "stop"])

    key, bucket = None, []
    for batch in batches:
        found = []
        for anchor, words, doc, row, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if anchor != key:
                found.extend(_repeated(bucket))
                key, bucket = anchor, []
            bucket.append((words, doc, row, first))
        yield table(found)
    yield table(list(_repeated(bucket)))


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """(row_id, ranges) for rows of (row_id, doc_id, text): words covered by windows of earlier documents."""
    texts = documents.where("doc_id is not null and text is not null").select("row_id", "doc_id", "text")
    anchors = texts.mapInArrow(_anchors, "anchor long, row_id long, doc_id long")
    counts = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("times")).where("low < high")
    wanted = anchors.join(counts, "anchor").groupBy("row_id").agg(
        F.collect_list(F.when(F.col("times") <= BUCKET_DOCUMENTS, F.col("anchor"))).alias("shared"),
        F.collect_list(F.when(F.col("times") > BUCKET_DOCUMENTS, F.col("anchor"))).alias("crowded"))
    runs = staged(texts.join(wanted, "row_id").select("row_id", "doc_id", "text", "shared", "crowded").mapInArrow(
        _pack, _RUNS), "word_runs")

    few = runs.where("words is not null").select("bucket", "words", "doc_id", "row_id", "first")
    few = few.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare, _RANGES)
    many = runs.where("words is null").select("bucket", "check", "row_id", "doc_id", "first")
    lowest = many.groupBy("bucket", "check").agg(F.min("doc_id").alias("low"))
    many = many.join(lowest, ["bucket", "check"]).where("doc_id > low").select(
        "row_id", F.col("first").alias("start"), (F.col("first") + WINDOW).alias("stop"))
    return few.unionAll(many).groupBy("row_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def _kept(data: np.ndarray | None, ranges: pa.Scalar) -> tuple[int, int, str]:
    if data is None:
        return 0, 0, ""
    starts, ends = word_spans(data)
    gone = np.zeros(len(starts) + 1, np.int64)
    if ranges.is_valid:
        np.add.at(gone, ranges.values.field("start").to_numpy(), 1)
        np.add.at(gone, ranges.values.field("stop").to_numpy(), -1)
    keep = np.cumsum(gone)[:-1] == 0
    # Copy the kept words, each with one byte after it, which becomes a space.
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts[keep]] += 1
    edge[ends[keep] + 1] -= 1
    chosen = np.cumsum(edge, dtype=np.int8)[:-1] > 0
    out = np.append(data, np.uint8(32))[chosen]
    out[np.cumsum(ends[keep] - starts[keep] + 1) - 1] = 32
    return len(starts), int((~keep).sum()), out[:-1].tobytes().decode()


_KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])


@F.arrow_udf(_KEPT)
def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    kept = [_kept(data, found) for data, found in zip(text_bytes(texts), ranges, strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array([k[0] for k in kept], pa.int64()), pa.array([k[1] for k in kept], pa.int64()),
         pa.array([k[2] for k in kept], pa.string())], ["n_words", "n_removed", "text"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, kept) for every row: ``kept`` holds n_words, n_removed and the remaining text.

    A word goes if a window of 50 words around it also starts in a document with
    a smaller id; all windows are judged on the texts as they came.  Words are
    runs of anything but ASCII white space and stay unchanged, one space between
    them.  A null text has no words.  Rows with the same id don't remove each
    other's words, and rows without an id neither lose words nor remove any.
    """
    row: Column = F.xxhash64("doc_id", "text")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row_id", row)
    return texts.join(repeated_ranges(texts), "row_id", "left").select("doc_id", _without("text", "ranges").alias("kept"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those in passages of earlier documents, and a checksum of what is left."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeated_passages(documents).select(
        "doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))
