"""Phrases whose words stand together more often than their parts would suggest.

Counts of words, pairs and triples are kept as sorted streams.  Read in order
of its first words, a phrase meets the count of what it begins with; in order
of its last words, the count of what it ends with.  Two merge joins per phrase
length therefore give every left and right count, and the same two orders give
how often a phrase is part of a longer one.

Texts are read twice, because most pairs and triples are rare and only frequent
ones need to be spelled out and sorted.  The first reading adds up pairs by a
short checksum and keeps one bit for each checksum that is frequent.  The second
counts the pairs whose bit is set, and the triples made of two such pairs, as no
other triple can be frequent.  The bits take a fixed amount of memory; when many
pairs share them, more rare phrases are counted in vain and none is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged

#: Least number of occurrences of a phrase.
LEAST = 10
#: A phrase goes if a longer one makes up this share of its occurrences, in per cent.
ABSORBED = 50
#: Phrases returned per language.
TOP = 2_000
UNKNOWN_LANGUAGE = "und"

#: Bits of the map of frequent pairs: 4 MB.
PAIR_BITS = 1 << 25
_BITS_PER_ROW = 32_768
# Texts are tallied in stretches of about this many bytes.
_STRETCH = 4_000_000
_CHECKSUMS = 1 << 32
# Checksums are added up in ranges of this size, each in an array of 8 MB.
_RANGE = 1 << 20
# Pairs that a task holds before it passes them on.
_HELD_PAIRS = 2_000_000
# Every character that ends a piece becomes a full stop, which so is in no word.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b",;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
_COUNTED = "lang string, phrase string, f bigint"
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, lower-cased texts) in stretches that end where a piece ends."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            data, lang = (text.as_py() or "").encode().translate(_PLAIN), lang.as_py()
            start = 0
            while len(data) - start > _STRETCH:
                cut = data.find(b".", start + _STRETCH)
                if cut < 0:
                    break
                yield lang, data[start:cut]
                start = cut
            held.setdefault(lang, []).append(data[start:])
            size[lang] = size.get(lang, 0) + len(data) - start
            if size[lang] > _STRETCH:
                yield lang, b".".join(held.pop(lang))
                size[lang] = 0
    for lang, texts in held.items():
        yield lang, b".".join(texts)


def _words(data: bytes) -> tuple[list[bytes], np.ndarray]:
    """The different words, and the text as their numbers; number 0 ends a piece."""
    tokens = data.replace(b".", b" . ").split()
    index = {w: i for i, w in enumerate(dict.fromkeys([b".", *tokens]))}
    return list(index), np.fromiter(map(index.__getitem__, tokens), np.int64, len(tokens))


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the different values stands at each place, these values in order, and how often each occurs."""
    which, distinct = pd.factorize(values, sort=True)
    return which, distinct, np.bincount(which, minlength=len(distinct))


def _pairs(n: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair begins, and the pair there as first * n + second."""
    begins = np.flatnonzero((numbers[:-1] != 0) & (numbers[1:] != 0))
    return begins, numbers[begins] * n + numbers[begins + 1]


def _checksums(lang: str, words: list[bytes], pairs: np.ndarray) -> np.ndarray:
    one = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) ^ zlib.crc32(lang.encode())
    return (one[pairs // len(words)] * 1_000_003 + one[pairs % len(words)]) % _CHECKSUMS


def _rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(phrases), 100_000):
        part = phrases[i : i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(part)), part, pa.array(counts[i : i + 100_000])], schema=_COUNTS)


def _packed(checksums: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each range of checksums found, with their places in the range and their counts as bytes."""
    order = np.argsort(checksums)
    checksums = checksums[order]
    first = np.flatnonzero(np.diff(checksums, prepend=-1))
    checksums, counts = checksums[first], np.add.reduceat(counts[order], first)
    share, begins = np.unique(checksums // _RANGE, return_index=True)
    ends = pa.py_buffer(np.append(begins, len(checksums)).astype(np.int32) * 4)
    values = [(checksums % _RANGE).astype("<u4"), counts.astype("<u4")]
    return pa.RecordBatch.from_arrays(
        [pa.array(share), *[pa.Array.from_buffers(pa.binary(), len(share), [None, ends, pa.py_buffer(v)]) for v in values]],
        ["share", "places", "counts"])


def _count_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for lang, data in _stretches(batches):
        words, numbers = _words(data)
        _, pairs, counts = _tally(_pairs(len(words), numbers)[1])
        if len(pairs):
            held.append((_checksums(lang, words, pairs), counts))
        if sum(len(c) for _, c in held) > _HELD_PAIRS:
            yield _packed(*map(np.concatenate, zip(*held, strict=True)))
            held.clear()
    if held:
        yield _packed(*map(np.concatenate, zip(*held, strict=True)))


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """One bit for each checksum of a frequent pair; the driver gets at most ``PAIR_BITS`` bits."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of their range, so one range is counted at a time.
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for share, parts in groupby(rows, key=lambda row: row[0].as_py()):
            total = np.zeros(_RANGE, np.int64)
            for _, places, counts in parts:
                total[np.frombuffer(places.as_buffer(), "<u4")] += np.frombuffer(counts.as_buffer(), "<u4")
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total >= least) + share * _RANGE)], ["pair"])

    packed_counts = texts.mapInArrow(_count_checksums, "share bigint, places binary, counts binary")
    pairs = packed_counts.repartition("share").sortWithinPartitions("share").mapInArrow(summed, "pair bigint")
    bit = F.col("pair") % PAIR_BITS + 1
    rows = pairs.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    packed = np.zeros((PAIR_BITS // _BITS_PER_ROW, _BITS_PER_ROW // 8), np.uint8)
    for row, bits in rows.collect():
        packed[row - 1] = np.frombuffer(bits, np.uint8)
    return packed.reshape(-1)


def _count_phrases(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Tallies of all words, of the pairs whose bit is set, and of the triples made of two such pairs."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for lang, data in _stretches(batches):
            words, numbers = _words(data)
            n, spelled = len(words), pa.array(words, pa.binary()).cast(pa.string())

            def joined(*columns: np.ndarray, spelled: pa.Array = spelled) -> pa.Array:
                return pc.binary_join_element_wise(*[spelled.take(pa.array(c)) for c in columns], " ")

            yield from _rows(lang, spelled[1:], np.bincount(numbers, minlength=n)[1:])
            begins, pairs = _pairs(n, numbers)
            which, distinct, counts = _tally(pairs)
            at = _checksums(lang, words, distinct) % PAIR_BITS
            common = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            chosen = distinct[common]
            yield from _rows(lang, joined(chosen // n, chosen % n), counts[common])
            # A triple is two pairs that begin one word apart.
            both = np.flatnonzero((np.diff(begins) == 1) & common[which[:-1]] & common[which[1:]])
            _, triples, counts = _tally(which[both] * n + numbers[begins[both] + 2])
            first = distinct[triples // n]
            yield from _rows(lang, joined(first // n, first % n, triples % n), counts)

    return texts.mapInArrow(counted, _COUNTED)


def _summed(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _beginning(phrase: str) -> Column:
    """All words but the last."""
    return F.regexp_replace(phrase, " [^ ]+$", "")


def _ending(phrase: str) -> Column:
    """All words but the first."""
    return F.regexp_replace(phrase, "^[^ ]+ ", "")


def _with_parts(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Each phrase with the rows of its beginning (``left``) and its ending (``right``), by merge joins."""
    parts = shorter.select("lang", "phrase", F.struct(*[c for c in shorter.columns if c != "lang"]).alias("part"))
    rows = longer.withColumns({"beginning": _beginning("phrase"), "ending": _ending("phrase")})
    for key, name in (("beginning", "left"), ("ending", "right")):
        stream = parts.select("lang", F.col("phrase").alias(key), F.col("part").alias(name))
        rows = rows.join(stream.hint("merge"), ["lang", key])
    return rows


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exactly."""
    a, left, right = (f"cast({x} as decimal(16,0))" for x in (a, left, right))
    return F.expr(f"(cast(1000000 as decimal(7,0)) * ({a} * {a})) div ({left} * {right})")


def _cut(k: int, left: str, right: str) -> Column:
    return F.struct(_score("f", left, right).alias("score"), F.lit(k).alias("k"),
                    F.expr(left).alias("l"), F.expr(right).alias("r"))


def collocations(documents: DataFrame, least: int = LEAST, absorbed: int = ABSORBED) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of two and three words found ``least`` times or more.

    ``documents`` has ``lang`` and ``text``; other columns are not read.  Words
    are lower-cased (A-Z) and never joined over ``.,;:!?`` or a line break.
    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut,
    ``n`` all words of the language.  A null language is ``und``; null and blank
    texts count nothing, and repeated rows count each time.  A phrase goes if
    one that holds it has at least ``absorbed`` per cent of its occurrences.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text"))
    one, three = ~F.contains("phrase", F.lit(" ")), F.col("phrase").like("% % %")
    counts = staged(_summed(_count_phrases(texts, _frequent(texts, least))).where(one | (F.col("f") >= least)), "phrase_counts")
    totals = counts.where(one).groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = counts.where(F.col("f") >= least)
    words, pairs, triples = frequent.where(one), frequent.where(~one & ~three), frequent.where(three)

    pairs = _with_parts(pairs, words).select("lang", "phrase", "f", F.col("left.f").alias("l"), F.col("right.f").alias("r"))
    triples = _with_parts(triples, pairs)
    longest = (
        triples.select("lang", F.explode(F.array("beginning", "ending")).alias("phrase"), F.col("f").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (
        pairs.join(longest.hint("merge"), ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("f")))
        .select("lang", "phrase", "f", _cut(1, "l", "r").alias("cut")))
    whole = triples.select(
        "lang", "phrase", "f", F.least(_cut(1, "left.l", "right.f"), _cut(2, "left.f", "right.r")).alias("cut"))
    return kept.unionByName(whole).join(totals, "lang").select(
        "lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def top_collocations(found: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language by score, frequency and spelling, with their rank from 1."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    # Each share of a language is cut to its first rows before one task orders the rest.
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
    ranked = first.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return top_collocations(collocations(spark.read.parquet(f"{folder}/documents.parquet")))
