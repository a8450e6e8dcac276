"""Periodic runs of words: the same words over and over, however long the repeated part is.

A run of period q is a longest stretch of words in which every word equals the
one q words before it, with no smaller period, at least ``SHORTEST`` words and
at least two whole periods.  Machine-made texts hold them: stuck templates,
counters, generators that loop.

Texts are read from left to right.  The earlier occurrences of what stands at a
place tell at which lags the text repeats itself there; each lag that goes on
repeating grows its match, and one that stops is judged and forgotten at once.
For lags below ``SINGLE`` the unit is a word.  Longer lags need longer matches,
so there the unit is a stretch of words that grows with the lag, and only
occurrences within the unit's range of lags count.  That keeps the work near
n log n even for a text that says one word a million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import functions as F

#: Least number of words of a run.
SHORTEST = 12
# Lags below this are followed word by word.
SINGLE = 8

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Stretches:
    """Numbers that are equal for equal stretches of 1, 2, 4, … words of one text."""

    def __init__(self, words: list[bytes]):
        index = {w: i for i, w in enumerate(dict.fromkeys(words))}
        self.n = len(words)
        self.numbers = {1: np.fromiter(map(index.__getitem__, words), np.int64, self.n)}
        self.repeats = len(index) < self.n

    def double(self, size: int) -> None:
        """Number the stretches of ``2 * size`` words; ``repeats`` tells whether any occurs twice."""
        one = self.numbers[size]
        pairs = one[:-size] * self.n + one[size:]
        distinct, numbers = np.unique(pairs, return_inverse=True)
        self.numbers[2 * size] = numbers
        self.repeats = len(distinct) < len(pairs)

    def ends(self, first: int, last: int, lag: int, size: int) -> tuple[int, int]:
        """Widen the match [first, last) by up to ``size - 1`` words on either side."""
        while size > 1:
            size //= 2
            numbers = self.numbers[size]
            if last + size <= self.n and numbers[last] == numbers[last - lag]:
                last += size
            if first - lag - size >= 0 and numbers[first - size] == numbers[first - size - lag]:
                first -= size
        return first, last


def _short_lags(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for lag in range(1, min(SINGLE, len(words))):
        same = np.zeros(len(words) - lag + 2, np.int8)
        same[1:-1] = words[lag:] == words[:-lag]
        edges = np.flatnonzero(np.diff(same))
        firsts, lasts = edges[0::2], edges[1::2]
        enough = lasts - firsts + lag >= max(SHORTEST, 2 * lag)
        for first, last in zip(firsts[enough].tolist(), lasts[enough].tolist(), strict=True):
            yield first, last + lag, lag


def _long_lags(text: _Stretches, size: int) -> Iterator[tuple[int, int, int]]:
    """Runs with lags from ``2 * size`` to ``4 * size - 1``.

    Such a run matches at least ``2 * size`` words, so it holds a whole stretch
    that starts at a multiple of ``size``.
    """
    numbers, n = text.numbers[size], text.n
    places = np.sort(numbers * n + np.arange(len(numbers)))
    units = np.arange(2 * size, len(numbers), size)
    wanted = numbers[units] * n
    low = np.searchsorted(places, wanted + np.maximum(units - 4 * size + 1, 0))
    high = np.searchsorted(places, wanted + units - 2 * size, side="right")
    seen = high > low
    active: dict[int, int] = {}  # lag -> where its match began
    end = 0
    for unit, a, b in zip(units[seen].tolist(), low[seen].tolist(), high[seen].tolist(), strict=True):
        lags = (unit - places[a:b] % n).tolist()
        going_on = active if unit == end else {}
        now = {lag: going_on.get(lag, unit) for lag in lags}
        for lag, first in active.items():
            if lag not in now or now[lag] != first:
                yield from _judged(text, first, end, lag, size)
        active, end = now, unit + size
    for lag, first in active.items():
        yield from _judged(text, first, end, lag, size)


def _judged(text: _Stretches, first: int, last: int, lag: int, size: int) -> Iterator[tuple[int, int, int]]:
    first, last = text.ends(first, last, lag, size)
    if last - first >= lag:
        yield first - lag, last, lag


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    text = _Stretches(words)
    size = 1
    while size < 4 and text.repeats and 2 * size <= text.n:
        text.double(size)
        size *= 2
    if size < 4 or not text.repeats or text.n < SHORTEST:  # every run repeats four words
        return []
    found = list(_short_lags(text.numbers[1]))
    while text.repeats and 4 * size <= text.n:
        found.extend(_long_lags(text, size))
        text.double(size)
        size *= 2
    # A multiple of a run's period describes the same stretch again.
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    return sorted((start, end - start, period) for (start, end), period in smallest.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and each run's first period, joined by one space."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    starts, lengths, periods = np.array(runs).T
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return b" ".join([words[i] for i in kept.tolist()])


def find_runs(text: Column) -> Column:
    """Struct of a text's ``runs`` and its ``collapsed`` text, with each run cut to its first period.

    Words are separated by spaces, tabs and line breaks, and compared as they
    are.  A null or blank text has no runs and collapses to an empty text.
    """

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, collapsed = [], []
            for value in texts:
                words = (value.as_py() or "").encode().split()
                here = periodic_runs(words)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in here])
                collapsed.append(collapse(words, here).decode())
            yield pa.StructArray.from_arrays(
                [pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(found, RUNS_TYPE)(text)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest run, and checksums of all runs and of the collapsed text.

    Of runs of equal length the first one counts.  Without a run its columns
    are null.  Documents of the same id have a row each.
    """
    found = documents.select("doc_id", find_runs(F.col("text")).alias("found"))
    longest = F.expr(
        "array_max(transform(found.runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(found.runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.select("doc_id", "found", longest.alias("run")).select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        (-F.col("run.start")).alias("start"),
        F.col("run.length").alias("length"),
        (-F.col("run.period")).alias("period"),
        F.expr("1000 * run.length div -run.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
