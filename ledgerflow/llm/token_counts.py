"""Token counts of whole texts from the counts of their pre-tokens.

A byte-level vocabulary splits a text into pre-tokens and each of these, on its
own, into tokens.  The tokens of a pre-token are counted once however often it
occurs, its count is joined to the frequencies in each document, and the sums
are the documents' counts; no token ids are kept.  Frequent pre-tokens form a
bounded table that every task holds; all others meet their counts in a join.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.staging import staged

#: The vocabulary's file in a folder of tokenizers.
VOCABULARY = "byte_bpe_50k.json"
# The split rule of byte-level vocabularies of this family.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The shared table holds at most this many pre-tokens, from about so many texts.
SHARED_PRE_TOKENS = 300_000
SAMPLE_TEXTS = 20_000

_WORDS = regex.compile(PRE_TOKEN)


def _special(vocabulary: str) -> regex.Pattern | None:
    found = [regex.escape(t["content"]) for t in json.loads(vocabulary)["added_tokens"]]
    return regex.compile("|".join(found)) if found else None


def _frequencies(text: str, special: regex.Pattern | None) -> tuple[Counter, int]:
    """How often each pre-token occurs, and how many special tokens are written out."""
    if not special or not special.search(text):
        return Counter(_WORDS.findall(text)), 0
    parts, counts = special.split(text), Counter()
    for part in parts:
        counts.update(_WORDS.findall(part))
    return counts, len(parts) - 1


def _counter(vocabulary: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    return [len(x) for i in range(0, len(words), 5000)
            for x in tokenizer.encode_batch_fast(words[i : i + 5000], add_special_tokens=False)]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents``, as the vocabulary's library counts.

    Special tokens written out in a text count as one each; none are added.  A
    null text has none.  Repeated rows give a row each.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_id"), "text")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = _special(shared.value)
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0):
                counts.update(_frequencies(text.as_py(), special)[0])
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             ["word", "times"])

    shared = spark.sparkContext.broadcast(vocabulary)
    share = min(1.0, SAMPLE_TEXTS / max(texts.count(), 1))
    sample = texts.where(F.pmod("text_id", F.lit(1_000_000)) < share * 1_000_000).select("text")
    frequent = sample.mapInArrow(split, "word string, times long").groupBy("word").agg(F.sum("times").alias("times")).where(
        "times > 1").orderBy(F.desc("times"), "word").limit(SHARED_PRE_TOKENS).select("word").toArrow()["word"].to_pylist()
    table = spark.sparkContext.broadcast(dict(zip(frequent, _pieces(_counter(vocabulary), frequent), strict=True)))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text its size and the tokens of shared pre-tokens, and the frequency of every other one."""
        known, special = table.value, _special(shared.value)
        for batch in batches:
            at, words, times, sizes = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                counts, total = _frequencies(text.as_py(), special)
                for word, n in counts.items():
                    if (pieces := known.get(word)) is None:
                        at.append(i)
                        words.append(word)
                        times.append(n)
                        sizes.append(None)
                    else:
                        total += n * pieces
                at.append(i)
                words.append(None)
                times.append(total)
                sizes.append(len(text.as_buffer()))
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(words, pa.string()),
                 pa.array(times, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "text_id", "word", "times", "n_bytes"])

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _counter(shared.value)
        for words in batches:
            yield pa.array(_pieces(tokenizer, words.to_pylist()), pa.int64())

    kind = documents.schema["doc_id"].dataType.simpleString()
    tallied = staged(
        texts.mapInArrow(tally, f"doc_id {kind}, text_id long, word string, times long, n_bytes long"), "pre_tokens")
    rare = tallied.where("word is not null")
    pieces = rare.select("word").distinct().select("word", F.arrow_udf(measure, "long")("word").alias("pieces"))
    parts = rare.join(pieces, "word").select(
        "doc_id", "text_id", (F.col("times") * F.col("pieces")).alias("times"), "n_bytes")
    # Equal rows are summed together: share the sum out and give each its row.
    sums = parts.unionAll(tallied.where("word is null").drop("word")).groupBy("doc_id", "text_id").agg(
        F.sum("times").alias("times"), F.max("n_bytes").alias("n_bytes"), F.count("n_bytes").cast("int").alias("copies"))
    return sums.select("doc_id", "n_bytes", F.expr("times div copies").alias("n_tokens"),
                       F.explode(F.expr("array_repeat(0, copies)"))).drop("col")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(documents, vocabulary).withColumn("over_limit", F.col("n_tokens") > 512)
