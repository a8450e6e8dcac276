"""Language identification: known words first, shorter and shorter character runs for the rest.

A word seen in training scores by its log frequency in each language.  An
unseen word is cut, left to right, into the longest known character runs, from
``GRAM_SIZE`` characters down to one, and scores by theirs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged

# Training reads about this many texts of each language, picked by their hash.
TEXTS_PER_LANGUAGE = 3000
# The model holds at most this many words of each language, the most frequent.
WORDS_PER_LANGUAGE = 20_000
GRAM_SIZE = 4
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}+")
_MEMO_WORDS = 300_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies (rows: words, then character runs; columns: languages) and where each is."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def _log_frequencies(counts: dict[str, np.ndarray], size: int) -> np.ndarray:
    table = np.array(list(counts.values()), np.float64).reshape(len(counts), size) + 0.5
    return np.log(table / table.sum(axis=0))


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
        words_per_language: int = WORDS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``.  Rows with a null in either teach nothing, copies of a text no more than one.

    The sample is bounded for each language, and so is what reaches the driver:
    the most frequent words of each language with their counts.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    totals = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not totals:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    share = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(min(1.0, texts_per_language / n))) for k, n in totals.items()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).dropDuplicates(
        ["text", "lang"])
    # Written once, so that the texts aren't read again for each language.
    counts = staged(
        sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
        .groupBy("lang", "word").count(), "language_words")
    languages, words = sorted(totals), {}
    for at, lang in enumerate(languages):
        most = counts.where(F.col("lang") == lang).orderBy(F.desc("count"), "word").limit(words_per_language)
        for r in most.select("word", "count").collect():
            words.setdefault(r["word"], np.zeros(len(languages)))[at] = r["count"]
    # Character runs come from the same words, each with its count.
    by_size: list[dict[str, np.ndarray]] = [{} for _ in range(GRAM_SIZE + 1)]
    for word, n in words.items():
        marked = f" {word} "
        for size in range(1, GRAM_SIZE + 1):
            for gram, times in Counter(marked[i : i + size] for i in range(len(marked) - size + 1)).items():
                if gram in by_size[size]:
                    by_size[size][gram] += n * times
                else:
                    by_size[size][gram] = n * times
    words = {w: n for w, n in words.items() if n.sum() > 1}
    tables = [t for t in [words, *by_size[1:]] if t]
    order = {g: i + len(words) for i, g in enumerate(chain.from_iterable(by_size[1:]))}
    scores = np.concatenate([_log_frequencies(t, len(languages)) for t in tables])
    return LanguageModel(languages, {w: i for i, w in enumerate(words)}, order, scores)


class _Rows(dict):
    """For each word, the rows of the model that score it."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> tuple[int, ...]:
        at = self.model.words.get(word)
        if at is None:
            marked, grams, i, found = f" {word} ", self.model.grams, 0, []
            while i < len(marked):
                for size in range(GRAM_SIZE, 0, -1):
                    if (row := grams.get(marked[i : i + size])) is not None:
                        found.append(row)
                        break
                i += size
            out = tuple(found)
        else:
            out = (at,)
        if len(self) >= _MEMO_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = out
        return out


def _judge(text: str | None, rows: _Rows) -> tuple[str, float]:
    words = _WORD.findall(text.lower()) if text else []
    languages = rows.model.languages
    if not words or not languages:
        return UNDETERMINED, 0.0
    at = np.fromiter(chain.from_iterable(map(rows.__getitem__, words)), np.int64)
    total = rows.model.scores[at].sum(axis=0) if len(at) else np.zeros(len(languages))
    # Neighbouring words aren't independent: evidence counts as that of ten pieces at most.
    total = (total - total.max()) * (min(len(at), 10) / max(len(at), 1))
    odds = np.exp(total)
    best = int(odds.argmax())
    return languages[best], float(odds[best] / odds.sum())


def language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text.

    A text that is null or has no letter, or a model that learned nothing,
    gives ``und`` and 0.  Equal scores go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows = _Rows(shared.value)
        for texts in batches:
            judged = [_judge(t.as_py(), rows) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in judged], pa.string()), pa.array([x[1] for x in judged], pa.float64())],
                ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(~held_out()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), language(F.col("text"), model, spark).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
