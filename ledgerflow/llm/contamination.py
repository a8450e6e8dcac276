"""Benchmark items that leaked into documents, found even when slightly edited.

An item may differ from its copy by an error budget in proportion to its
length.  Cut into one piece more than that budget, at least one piece must be
left whole in any such copy.  One automaton finds every whole piece in a
document, and a bit-parallel edit distance around each hit decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Edits (insertions, deletions, replacements) allowed for each character of an item.
ERROR_RATE = 0.06
# Shorter items are ordinary phrases; they count only where they are the whole document.
LEAST_CHARS = 30
# Items are searched in blocks of about this many characters, one pass each.
BLOCK_CHARS = 1_000_000

_LEAKS = "array<struct<item_id: long, edits: int>>"


def _plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def edit_distance(item: str, text: str) -> int:
    """The least number of edits between the item and any stretch of the text (Myers' bit vectors)."""
    size = len(item)
    if not size:
        return 0
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        where[char] |= 1 << i
    up, down, score, least = full, 0, size, size
    for char in text:
        same = where.get(char, 0)
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(level | up)), up & level
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            least = min(least, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return least


class _Search:
    """Pieces of a block of items, ready to be found in texts."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.rate, self.short, self.items = rate, defaultdict(list), []
        pieces = defaultdict(list)
        for item_id, text in items:
            plain = _plain(text)
            if len(plain) < LEAST_CHARS:
                if plain:
                    self.short[plain].append(item_id)
                continue
            count = int(len(plain) * rate) + 1
            bounds = [len(plain) * i // count for i in range(count + 1)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                pieces[plain[start:end]].append((len(self.items), start))
            self.items.append((item_id, plain))
        self.pieces = None
        if pieces:
            self.pieces = ahocorasick.Automaton()
            for piece, places in pieces.items():
                self.pieces.add_word(piece, (len(piece), places))
            self.pieces.make_automaton()

    def leaks(self, text: str | None) -> list[tuple[int, int]]:
        plain = _plain(text or "")
        found = {item_id: 0 for item_id in self.short.get(plain, ())}
        tried: dict[int, list[tuple[int, int]]] = defaultdict(list)  # stretches searched for each item
        for end, (size, places) in self.pieces.iter(plain) if self.pieces else ():
            for at, start in places:
                item_id, item = self.items[at]
                if found.get(item_id) == 0:
                    continue
                budget = int(len(item) * self.rate)
                first = end + 1 - size - start
                # A copy around this hit lies between these.
                low, high = first - budget, first + len(item) + budget
                if any(a <= low and high <= b for a, b in tried[at]):
                    continue
                # Later hits need stretches that end after them.
                tried[at] = [(a, b) for a, b in tried[at] if b > end] + [(low - budget, high + budget)]
                stretch = plain[max(0, low - budget) : high + budget]
                edits = 0 if item in stretch else edit_distance(item, stretch)
                if edits <= min(budget, found.get(item_id, budget)):
                    found[item_id] = edits
        return sorted(found.items())


def _leaks(text: Column, items: list[tuple[int, str]], rate: float, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = _Search(shared.value, rate)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
        for texts in batches:
            yield pa.array(
                [[{"item_id": i, "edits": n} for i, n in block.leaks(t.as_py())] for t in texts], kind)

    return F.arrow_udf(search, _LEAKS)(text)


def with_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               column: str = "leaks") -> DataFrame:
    """``documents`` with an array of the benchmark items that each ``text`` holds, and their edits.

    Case and the amount of white space don't count.  Items without an id or a
    text, or with a blank one, are in no document; neither are items in a null
    text.  The benchmark may be of any size: each block of items is collected,
    shared and searched on its own.  Repeated items are found each by its id.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = items.select(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    found = F.array().cast(_LEAKS)
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        leaks = _leaks(F.col("text"), [tuple(r) for r in block], error_rate, documents.sparkSession)
        found = leaks if blocks == 1 else F.concat(found, leaks)
    return documents.withColumn(column, found)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item that a document holds."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return with_leaks(documents, benchmark).select("doc_id", F.inline("leaks"))
