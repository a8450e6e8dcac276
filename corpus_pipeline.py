"""From raw documents to token ids: five stages, each written before the next one reads it.

    corpus_pipeline.run(spark, "/data/corpus")

Each stage takes (session, documents, folder of the tables) and returns the
documents it keeps with the columns they came with; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, languages, near, secrets, subwords
from ledgerflow.llm.staging import staged

# Texts of mixed or garbled language, whose best guess is less likely than this, go.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null or letterless texts, and doubtful ones."""
    model = languages.fit(docs.where(~languages.held_out()))
    found = languages.language(F.col("text"), model, spark)
    judged = docs.select(*docs.columns, found.alias("__found"))
    keep = (F.col("__found.lang") != languages.UNDETERMINED) & (F.col("__found.score") >= LEAST_SCORE)
    return judged.where(keep).drop("__found")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = near.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination.with_leaks(docs, benchmark, column="__leaks").where(F.size("__leaks") == 0).drop("__leaks")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; the other documents stay as they are."""
    ledger = staged(secrets.scan_unseen(docs), "secret_ledger")
    found = ledger.where(F.size("findings") > 0).select(F.col("content").alias("__content"), F.lit(True).alias("__found"))
    marked = (
        docs.withColumn("__content", secrets.content_id(F.col("text"))).join(found, "__content", "left")
        .withColumn("__text", F.when(F.col("__found"), F.col("text")))
    )
    changed = {"text": F.coalesce("__text", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("__text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return secrets.redact(marked, "__text").withColumns(changed).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids): ids as little-endian unsigned 32-bit integers."""
    ids = docs.select("doc_id", "lang", "source", subwords.encode(F.col("text"), subwords.read_vocabulary(), spark).alias("ids"))
    return ids.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
