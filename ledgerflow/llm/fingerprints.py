"""Document fingerprints: one-permutation MinHash, densified and packed to a few bits a bin.

One hash function maps each word shingle to a number; its top bits choose a
bin, and a bin keeps its smallest number.  An empty bin copies the first filled
one of a fixed random sequence of bins.  Only ``BITS`` low-order bits of each
bin are stored, and ``likeness`` corrects for bins that agree by chance.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ledgerflow.llm.words import mix, shingle_set, text_bytes

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
_PROBES = 64


def _probes(start: int) -> np.ndarray:
    """For every bin, the next bins to copy from if it is empty."""
    steps = np.arange(start, start + _PROBES, dtype=np.uint64)
    keys = np.arange(BINS, dtype=np.uint64)[:, None] << np.uint64(32)
    return (mix(keys + steps + np.uint64(1)) % np.uint64(BINS)).astype(np.int64)


_FIRST_PROBES = _probes(0)


def fingerprint_of(text: np.ndarray | None) -> bytes:
    """The packed fingerprint of a text's UTF-8 bytes; empty without words."""
    values = shingle_set(text, SHINGLE_WORDS)
    if not len(values):
        return b""
    places = (values >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.concatenate(([True], places[1:] != places[:-1]))  # sorted: the first of a bin is its smallest
    bins, filled = np.zeros(BINS, np.uint8), np.zeros(BINS, bool)
    bins[places[first]] = mix(values[first]) & np.uint64((1 << BITS) - 1)
    filled[places[first]] = True
    source, empty, start = np.arange(BINS), np.flatnonzero(~filled), 0
    if first.sum() == 1:
        source[:], empty = places[0], empty[:0]
    while len(empty):
        probes = (_FIRST_PROBES if start == 0 else _probes(start))[empty]
        hits = filled[probes]
        found = hits.any(axis=1)
        source[empty[found]] = probes[found, hits[found].argmax(axis=1)]
        empty, start = empty[~found], start + _PROBES
    bins = bins[source]
    return (bins[0::2] << 4 | bins[1::2]).tobytes()


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; equal texts have equal ones, null and blank texts an empty one."""
    return pa.array([fingerprint_of(text) for text in text_bytes(texts)], pa.binary())


def _likeness(a: bytes, b: bytes) -> float:
    if not a or not b:
        return float(a == b)
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    same = (np.count_nonzero(differ & 0xF0 == 0) + np.count_nonzero(differ & 0x0F == 0)) / BINS
    chance = 0.5**BITS
    return max(0.0, (same - chance) / (1 - chance))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints.

    Two empty fingerprints are alike (1), an empty and another one aren't (0).
    """
    return pa.array([_likeness(x.as_py() or b"", y.as_py() or b"") for x, y in zip(a, b, strict=True)], pa.float64())


def with_next(rows: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Each row with ``columns`` of the row next by ``key``; the last row's next is the first.

    Rows are dealt into ranges of the key, about as many as shuffle partitions,
    and the first row of each range also visits the range before it.  Rows with
    equal keys follow each other in any order; those without a key come first.
    """
    spark = rows.sparkSession
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(x) for x in rows.select(order.alias("key")).approxQuantile(
        "key", [i / count for i in range(1, count)], 0.1 / count)}) if count > 1 else []

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, x) for x in keys.to_pylist()], pa.int32())

    lows = rows.select(order.alias("key")).select("key", range_of("key").alias("range")).groupBy("range").agg(
        F.min("key").alias("key")).orderBy("range").collect()
    before = {r["key"]: lows[i - 1]["range"] for i, r in enumerate(lows)}

    @F.arrow_udf("array<struct<range: int, guest: boolean>>")
    def visits(keys: pa.Array) -> pa.Array:
        return pa.array(
            [[{"range": bisect_right(cuts, x), "guest": False}]
             + ([{"range": before[x], "guest": True}] if x in before else []) for x in keys.to_pylist()],
            pa.list_(pa.struct([("range", pa.int32()), ("guest", pa.bool_())])))

    following = Window.partitionBy("__at.range").orderBy("__at.guest", "__key")
    return (
        rows.withColumn("__key", order).withColumn("__at", F.explode(visits("__key")))
        .select("*", *(F.lead(c).over(following).alias(prefix + c) for c in columns))
        .where("not __at.guest").drop("__at", "__key")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited ones, and how like each is to its edit and to the next document.

    An edit replaces the last quarter of a text by the start of the next document's.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(documents.withColumn("print", fingerprint("text")), "doc_id", ["text", "print"])
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited: Column = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    return (
        pairs.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
        .withColumn("edited_print", fingerprint("edited"))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            F.lower(F.hex("print")).alias("fingerprint"), F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
            likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))
    )
