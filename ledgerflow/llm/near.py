"""Near-duplicate documents: bottom-k sketches find them, full shingle sets confirm them.

1. One hash function maps every word shingle to a number.  A document keeps its
   ``SKETCH_SIZE`` smallest numbers, its sketch.  Documents with equal shingle
   sets form a class, and only its smallest id goes on.
2. Inverted lists of the retained numbers bring similar documents together.  A
   document enters only the lists of its rarest numbers: two documents over the
   threshold share so many retained numbers that one of those must be shared,
   and very common numbers are never needed by documents with rarer ones.
3. In each list the overlap of two sketches, up to the smaller of their
   largest numbers, estimates the similarity.  Clearly dissimilar pairs go; the
   rest connect into candidate clusters.
4. In each cluster, full shingle sets confirm every link exactly.

Lists and clusters of any size are cut into blocks, and every pair of blocks is
its own unit of work, so no task holds a whole group and no pair is skipped.
What leaves a block are links to the smallest id of each connected part, not
all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.staging import staged
from ledgerflow.llm.words import mix, shingle_set, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH_SIZE = 64
# Standard deviations by which an estimate may fall short of the threshold.
SLACK = 4.5
# Sketches in one block of an inverted list, and shingles in one block of a cluster.
BLOCK_SKETCHES = 512
BLOCK_SHINGLES = 1 << 17

_SKETCHES = "doc_id long, n_shingles long, class_a long, class_b long, sketch array<long>, packed binary"
_SETS = "doc_id long, shingles binary"
_LINKS = "a long, b long"


def _sketch(batches: Iterator[pa.RecordBatch], words: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, a, b, sketches, packed = [], [], [], [], []
        for text in text_bytes(batch.column(1)):
            found = shingle_set(text, words)
            low = found[:size].copy()  # a slice would keep every document's whole set until the batch is done
            counts.append(len(found))
            a.append(int(np.sum(mix(found), dtype=np.uint64)))
            b.append(int(np.bitwise_xor.reduce(mix(found + np.uint64(1)))) if len(found) else 0)
            sketches.append(low.view(np.int64))
            packed.append((low >> np.uint64(32)).astype(np.uint32).tobytes())
        ends = np.cumsum([0, *map(len, sketches)])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(counts, pa.int64()),
            pa.array(np.array(a, np.uint64).view(np.int64)), pa.array(np.array(b, np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *sketches]))),
            pa.array(packed, pa.binary()),
        ], ["doc_id", "n_shingles", "class_a", "class_b", "sketch", "packed"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for i, text in enumerate(text_bytes(batch.column(1))):
            yield pa.RecordBatch.from_arrays(
                [ids.slice(i, 1), pa.array([shingle_set(text, words).tobytes()], pa.binary())], ["doc_id", "shingles"])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sets has in common, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1  # values of one set only are in no intersection
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), 2048):
        i, j = np.searchsorted(column, (start, start + 2048))
        table = np.zeros((len(sets), 2048), np.float32)
        table[owner[i:j], column[i:j] - start] = 1
        out += table @ table.T
    return out.astype(np.int64)


def _parts(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id that isn't the smallest of its connected part, and that smallest id."""
    order = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(order, order)] | np.eye(len(ids), dtype=bool)
    low = linked.argmax(axis=1)
    while True:
        reached = np.where(linked, low, len(ids)).min(axis=1)
        reached = reached[reached]
        if (reached == low).all():
            break
        low = reached
    ids = ids[order]
    return ids[low < np.arange(len(ids))], ids[low[low < np.arange(len(ids))]]


def _similar_sketches(sets: list[np.ndarray], size: int, least: Fraction) -> np.ndarray:
    """Pairs whose estimated similarity isn't clearly under the threshold."""
    shared = _shared(sets)
    full = np.array([len(s) >= size for s in sets])
    top = np.array([s[-1] if f else np.iinfo(np.uint32).max for s, f in zip(sets, full, strict=True)], np.int64)
    upto = np.stack([np.searchsorted(s, top, side="right") for s in sets])  # of set i, up to the top of j
    counts = np.where(top[:, None] <= top[None, :], np.diag(upto)[:, None], upto)
    union = counts + counts.T - shared
    t = float(least)
    return shared >= union * (t - SLACK * np.sqrt(t * (1 - t) / np.maximum(union, 1)))


def _confirmed(sets: list[np.ndarray], least: Fraction) -> np.ndarray:
    shared, sizes = _shared(sets), np.array([len(s) for s in sets])
    return shared * least.denominator >= least.numerator * (sizes[:, None] + sizes[None, :] - shared)


def _link_blocks(batches: Iterator[pa.RecordBatch], kind: type, judge) -> Iterator[pa.RecordBatch]:
    """Links within each block.  Rows (group, low, high, doc_id, values) arrive sorted by the first three."""

    def close():
        if len(ids) < 2:
            return [], []
        return _parts(np.array(ids), judge([np.frombuffer(v, kind) for v in held]))

    key, ids, held, a, b = None, [], [], [], []
    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(5)]
        for group, low, high, doc, values in zip(*columns, strict=True):
            if (group, low, high) != key:
                x, y = close()
                a.extend(x)
                b.extend(y)
                key, ids, held = (group, low, high), [], []
            ids.append(doc)
            held.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        a, b = [], []
    x, y = close()
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64())], ["a", "b"])


def _linked_in_blocks(members: DataFrame, kind: type, judge) -> DataFrame:
    """Links between members (group, blocks, doc_id, values), every pair of a group's blocks on its own."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    sent = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        sent.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "doc_id", "values")
        .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
        .mapInArrow(partial(_link_blocks, kind=kind, judge=judge), _LINKS)
    )


def _rarest(sketches: DataFrame, size: int, least: Fraction) -> DataFrame:
    """(group, blocks, doc_id): the inverted lists each document enters."""
    t = float(least)
    surely = math.floor(size * t - SLACK * math.sqrt(size * t * (1 - t)))
    kept = F.size("sketch")
    # Small sets are kept whole, and so are those similar to them: the bound is exact.
    enter = F.when(kept < size * t, kept - F.ceil(kept * F.lit(t) - 1e-9) + 1).otherwise(kept - min(surely, size) + 1)
    values = sketches.select("doc_id", kept.alias("kept"), enter.alias("enter"), F.explode("sketch").alias("group"))
    counts = values.groupBy("group").agg(F.count("*").alias("times")).where("times > 1")
    mine = Window.partitionBy("doc_id")
    return (
        values.join(counts, "group")
        # Numbers of no other document come first in the order of rarity.
        .withColumn("place", F.row_number().over(mine.orderBy("times", "group")) + F.col("kept") - F.count("*").over(mine))
        .where("place <= enter")
        .select("group", F.ceil(F.col("times") / BLOCK_SKETCHES).cast("int").alias("blocks"), "doc_id")
    )


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                    sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked if the Jaccard similarity of their sets of distinct
    ``shingle_words``-word shingles, with A-Z lower-cased, is at least
    ``similarity``.  ``component_id`` is the smallest id reachable over links,
    ``kept`` marks the document with that id.  A shorter text is one shingle; a
    null or blank text has none and is linked with nothing.  Rows with the same
    id count as one document and share its component.  A row without an id is
    linked with nothing, has no component and is kept.
    """
    least = Fraction(str(similarity))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = staged(
        texts.mapInArrow(partial(_sketch, words=shingle_words, size=sketch_size), _SKETCHES), "sketches")
    present = sketches.where("doc_id is not null and n_shingles > 0")
    classes = present.groupBy("class_a", "class_b").agg(F.min("doc_id").alias("first"))
    copies = present.join(classes, ["class_a", "class_b"]).where("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = present.join(
        classes.withColumnRenamed("first", "doc_id"), ["doc_id", "class_a", "class_b"], "left_semi")

    lists = _rarest(firsts, sketch_size, least).join(firsts.select("doc_id", F.col("packed").alias("values")), "doc_id")
    near = _linked_in_blocks(lists, np.uint32, partial(_similar_sketches, size=sketch_size, least=least))
    clusters = connected_components(near)
    clusters = staged(clusters.unionAll(clusters.select(F.col("root").alias("node"), "root").distinct()), "clusters")

    weights = (
        clusters.join(sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), clusters.node == F.col("doc_id"))
        .groupBy("root").agg(F.ceil(F.sum(F.col("n") + 100) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    members = clusters.join(weights, "root").select(F.col("root").alias("group"), "blocks", F.col("node").alias("doc_id"))
    sets = texts.join(members.select("doc_id"), "doc_id", "left_semi").mapInArrow(
        partial(_sets, words=shingle_words), _SETS)
    confirmed = _linked_in_blocks(
        members.join(sets.withColumnRenamed("shingles", "values"), "doc_id"), np.uint64, partial(_confirmed, least=least))
    roots = connected_components(confirmed.unionAll(copies))
    return (
        sketches.select("doc_id", "n_shingles").join(roots, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, similarity of 0.85 or more."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(documents, similarity=0.85, shingle_words=3)
