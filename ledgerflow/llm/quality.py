"""Quality rules: fixed limits on a document's length and repetition, then boosted trees over its statistics.

The trees learn from labelled documents.  They are kept as flat arrays of
nodes, so a batch of documents walks down a tree level by level in numpy.  For
statistics that can only speak against a document (``NEVER_BETTER``) a higher
value never raises its score: splits that would do so are not made, and the
values below a split stay on their side of its middle.

One statistic needs words: how many begin like words that the labels reject.
For the trees each half of the sample is measured with the beginnings learned
from the other half, so that they see the statistic as new documents will show it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged
from ledgerflow.llm.words import lower_ascii, shingle_hashes, text_bytes, word_hashes, word_spans

#: Documents with fewer words fail.
LEAST_WORDS = 50
#: Documents fail if more than this share of their words, in per cent, stands in repeated windows.
MOST_REPEATED = 50
#: Words of a window.
WINDOW = 3
#: Labelled documents that the model learns from, at most (about; drawn by a hash of the text).
SAMPLE = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = [
    "words", "word_length", "symbols", "duplicate_lines", "repeated_words", "distinct_words", "capitals", "digits",
    "marks", "words_per_line", "rejected_words", "rejected_share",
]
NEVER_BETTER = {"symbols", "duplicate_lines", "repeated_words", "rejected_words", "rejected_share"}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?.,;:-\"'()[]/"))
# Words are told apart by their first bytes, which different endings share.
_BEGINNINGS = (5, 7)


def _beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first five and the first seven bytes of each word, lower-cased, as one number each."""
    padded = np.concatenate((lower_ascii(data), np.zeros(max(_BEGINNINGS), np.uint8)))
    read, out = np.zeros(len(starts), np.int64), []
    for i in range(max(_BEGINNINGS)):
        read = read << 8 | np.where(starts + i < ends, padded[starts + i], 0)
        if i + 1 in _BEGINNINGS:
            out.append(read)
    return np.stack(out)


def _measure(data: np.ndarray, rejected: np.ndarray) -> tuple[list[int], list[float]]:
    """``COUNTS`` and ``STATISTICS`` of one text."""
    starts, ends = word_spans(data)
    n = len(starts)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(STATISTICS)
    letters = (data & 0xC0) != 0x80
    blank = (data == 32) | (data - np.uint8(9) < 5)
    chars = int(np.count_nonzero(letters & ~blank))
    symbols = int(np.count_nonzero(_SYMBOLS[data]))
    lines = [line for line in data.tobytes().split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    hashes = word_hashes(data, starts, ends)
    repeated = 0
    if n >= WINDOW:
        _, which, times = np.unique(shingle_hashes(hashes, WINDOW), return_inverse=True, return_counts=True)
        again = np.concatenate((times[which] > 1, np.zeros(WINDOW - 1, bool)))
        covered = again.copy()
        for i in range(1, WINDOW):
            covered[i:] |= again[:-i]
        repeated = int(np.count_nonzero(covered))
    bad = int(np.count_nonzero(np.isin(_beginnings(data, starts, ends), rejected).any(axis=0)))
    return [n, chars, symbols, duplicates, repeated], [
        n, chars / n, symbols / chars, duplicates / len(lines), repeated / n, len(np.unique(hashes)) / n,
        np.count_nonzero(data - np.uint8(65) < 26) / chars, np.count_nonzero(data - np.uint8(48) < 10) / chars,
        np.count_nonzero(_MARKS[data]) / chars, n / len(lines), bad, bad / n]


@dataclass
class Trees:
    """Trees as flat arrays: node i asks whether ``feature[i]`` is at most ``limit[i]`` and goes to
    ``below[i]`` or the node after it; a leaf leads to itself."""

    feature: list[int] = field(default_factory=list)
    limit: list[float] = field(default_factory=list)
    below: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    depth: int = 0
    base: float = 0.0

    def add(self, value: float) -> int:
        node = len(self.value)
        self.feature.append(0)
        self.limit.append(np.inf)
        self.below.append(node)
        self.value.append(value)
        return node

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of each row of ``statistics`` to be a good document."""
        feature, limit, below, value = map(np.array, (self.feature, self.limit, self.below, self.value))
        total = np.full(len(statistics), self.base)
        rows = np.arange(len(statistics))
        for root in self.roots:
            node = np.full(len(statistics), root)
            for _ in range(self.depth):
                node = below[node] + (statistics[rows, feature[node]] > limit[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(statistics: np.ndarray, good: np.ndarray, never_better: list[int], trees: int = 60, depth: int = 4,
              rate: float = 0.2, least: float = 5.0, bins: int = 64) -> Trees:
    """Boosted trees for the log-odds of ``good``, whose value never rises with the columns ``never_better``."""
    out = Trees(depth=depth)
    share = np.clip(good.mean(), 0.001, 0.999)
    out.base = float(np.log(share / (1 - share)))
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in statistics.T]
    binned = np.stack([np.searchsorted(edge, column) for edge, column in zip(limits, statistics.T, strict=True)])
    total = np.full(len(good), out.base)

    def step(gradient: float, weight: float, low: float, high: float) -> float:
        return float(np.clip(gradient / (weight + 1), low, high))

    def grow(node: int, rows: np.ndarray, level: int, low: float, high: float) -> None:
        g, h = gradient[rows], weight[rows]
        best = (1e-6, None)
        for column, edge in enumerate(limits):
            if level == depth or not len(edge):
                continue
            left_g = np.cumsum(np.bincount(binned[column, rows], g, len(edge) + 1))[:-1]
            left_h = np.cumsum(np.bincount(binned[column, rows], h, len(edge) + 1))[:-1]
            right_g, right_h = g.sum() - left_g, h.sum() - left_h
            gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
            allowed = (left_h >= least / 4) & (right_h >= least / 4)
            if column in never_better:
                allowed &= left_g / (left_h + 1) >= right_g / (right_h + 1)
            gain = np.where(allowed, gain, 0)
            at = int(gain.argmax())
            if gain[at] > best[0]:
                sides = step(left_g[at], left_h[at], low, high), step(right_g[at], right_h[at], low, high)
                best = (gain[at], (column, at, *sides))
        if best[1] is None:
            total[rows] += rate * out.value[node]
            out.value[node] *= rate
            return
        column, at, left, right = best[1]
        below = out.add(left)
        out.add(right)
        out.feature[node], out.limit[node], out.below[node] = column, float(limits[column][at]), below
        middle = (left + right) / 2
        bounds = ((middle, high), (low, middle)) if column in never_better else ((low, high), (low, high))
        upper = binned[column, rows] > at
        grow(below, rows[~upper], level + 1, *bounds[0])
        grow(below + 1, rows[upper], level + 1, *bounds[1])

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = good - chance, chance * (1 - chance)
        root = out.add(step(gradient.sum(), weight.sum(), -np.inf, np.inf))
        out.roots.append(root)
        grow(root, np.arange(len(good)), 0, -np.inf, np.inf)
    # A leaf asks for at most infinity, so its rows stay where they are.
    return out


@dataclass(frozen=True)
class Model:
    rejected: np.ndarray
    trees: Trees | None


_MEASURED = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ", statistics: array<double>, score: double>"


def measure(text: Column, model: Model, spark: SparkSession) -> Column:
    """Struct of a text's counts, its ``statistics`` and the model's ``score`` (null without trees).

    Words are separated by spaces, tabs and line breaks.  ``word_chars`` counts
    code points of words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words of three-word windows that the text holds more than
    once.  Null and blank texts count nothing.
    """
    shared = spark.sparkContext.broadcast(model)

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        nothing = np.empty(0, np.uint8)
        for texts in batches:
            rows = [_measure(nothing if data is None else data, known.rejected) for data in text_bytes(texts)]
            statistics = np.array([s for _, s in rows], float).reshape(len(rows), len(STATISTICS))
            counts = np.array([c for c, _ in rows], np.int64).reshape(len(rows), len(COUNTS))
            score = pa.array(known.trees.score(statistics)) if known.trees else pa.nulls(len(rows), pa.float64())
            yield pa.StructArray.from_arrays(
                [*map(pa.array, counts.T), pa.array(list(statistics), pa.list_(pa.float64())), score],
                [*COUNTS, "statistics", "score"])

    return F.arrow_udf(measured, _MEASURED)(text)


def _word_beginnings(text: Column) -> Column:
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [[] if data is None else np.unique(_beginnings(data, *word_spans(data))) for data in text_bytes(texts)],
                pa.list_(pa.int64()))

    return F.arrow_udf(found, "array<bigint>")(text)


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from about ``sample`` labelled documents, or from all if there are fewer.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  A document is good if
    its quality is 1 and it isn't toxic; labels with a null are left out, and a
    text counts once.  Without good and bad documents the model has no trees.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min(good).alias("good"))
    texts = (
        documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(known, "doc_id")
        .select("good", "text", F.xxhash64("text").alias("id")))
    share = min(1.0, sample / max(1, known.count()))
    drawn = staged(texts.where(F.pmod("id", F.lit(1_000_000)) < int(share * 1_000_000))
                   .dropDuplicates(["id"]).withColumn("half", F.shiftright("id", 40) % 2 == 0), "quality_sample")

    spark = documents.sparkSession
    words = staged(drawn.select("half", "good", F.explode(_word_beginnings(F.col("text"))).alias("word"))
                   .groupBy("word", "half").agg(F.sum("good").alias("clean"), F.sum(1 - F.col("good")).alias("dirty")),
                   "quality_words")

    def rejected(half: Column) -> np.ndarray:
        """Beginnings that are twenty times as frequent in rejected documents of the given part as in good ones."""
        clean, dirty = drawn.where(half).agg(F.sum("good"), F.sum(1 - F.col("good"))).first()
        counts = words.where(half).groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("dirty").alias("dirty"))
        often = (F.col("dirty") >= 3) & (F.col("dirty") * ((clean or 0) + 1) > 20 * (F.col("clean") + 1) * (dirty or 0))
        return np.array(sorted(r.word for r in counts.where(often).select("word").collect()), np.int64)

    # Each half is measured with the beginnings that the other half rejects.
    half = F.col("half")
    taught = [
        drawn.where(here).select("good", "id", measure(F.col("text"), Model(rejected(~here), None), spark).alias("m"))
        for here in (half, ~half)]
    rows = taught[0].unionAll(taught[1]).select("good", "id", "m.statistics").toArrow().sort_by("id")
    good_rows = rows["good"].to_numpy()
    everywhere = rejected(F.lit(True))
    if len(np.unique(good_rows)) < 2:
        return Model(everywhere, None)
    statistics = np.array(rows["statistics"].to_pylist(), float)
    return Model(everywhere, fit_trees(statistics, good_rows, [STATISTICS.index(s) for s in NEVER_BETTER]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, whether it fails the fixed limits, and whether it is kept.

    A document that passes the limits is kept if the trees give it at least even odds.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    found = documents.select("doc_id", measure(F.col("text"), model, spark).alias("m"))
    failed = (F.col("m.n_words") < LEAST_WORDS) | (100 * F.col("m.n_repeat_words") > MOST_REPEATED * F.col("m.n_words"))
    return found.select(
        "doc_id", *[f"m.{c}" for c in COUNTS], failed.alias("base_failed"),
        (~failed & (F.coalesce("m.score", F.lit(1.0)) >= 0.5)).alias("kept"), F.col("m.score").alias("score"))
