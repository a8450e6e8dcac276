"""URL filters: rules by host and path, and templates of paths judged by their labelled pages.

For each host the paths form a tree.  A segment stays literal where it holds
enough pages to judge; all others of a level are variable and become one
wildcard.  From the deepest level up, branches whose share of bad pages is close
to that of their siblings merge with them.  A template is blocked if its share of good
labelled pages, smoothed towards the share of all pages, is too low.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged

# A literal segment has this many pages, however many its siblings have.
LITERAL_PAGES = 5
# Siblings merge when their bad shares differ by fewer standard errors than this.
MERGE_ERRORS = 2.0
# The share of all pages counts as this many labelled pages of each template.
PRIOR_PAGES = 20
LEAST_GOOD = 0.8

# Texts end where such an element of a page begins or ends.
_SECTION = r"(?i)</?(?:article|aside|body|div|footer|header|main|nav|section)\b[^>]*>"
_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|&#?\w{1,32};"
# A word, or one or more tags, of which ``<`` is left.
_PIECE = r"[\p{L}\p{N}]+|<(?:[^\p{L}\p{N}<]*+<)*+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[Rule, ...] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits columns ``host`` and ``path``; null if none does."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith(
            F.col("path"), F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def path_templates(pages: DataFrame) -> DataFrame:
    """Rows of (host, path, ...) with a ``template`` of their path, like ``/en/*``."""
    columns = pages.columns
    rows = pages.withColumn("template", F.lit("")).withColumn("rest", F.filter(F.split("path", "/"), lambda s: s != ""))
    while True:
        rows = staged(rows.withColumn("segment", F.get("rest", F.lit(0))), "paths")
        below = rows.where("segment is not null").groupBy("host", "template", "segment").count()
        # Where fewer pages go on, none of their segments can be literal.
        if below.groupBy("host", "template").agg(F.sum("count").alias("pages")).where(F.col("pages") >= LITERAL_PAGES).isEmpty():
            break
        literal = below.where(F.col("count") >= LITERAL_PAGES).select("host", "template", "segment", F.lit(True).alias("literal"))
        step = F.when(F.col("segment").isNull(), "").otherwise(
            F.concat(F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise("*")))
        rows = rows.join(literal, ["host", "template", "segment"], "left").select(
            *columns, F.concat("template", step).alias("template"),
            F.when(F.size("rest") > 1, F.slice("rest", 2, F.greatest(F.size("rest") - 1, F.lit(1)))).otherwise(
                F.array().cast("array<string>")).alias("rest"))
    return rows.select(*columns, F.concat("template", F.repeat(F.lit("/*"), F.size("rest"))).alias("template"))


def _merged(nodes: DataFrame, level: int) -> DataFrame:
    """Let branches that differ only in the segment at ``level`` join where their shares of bad pages are alike.

    The others are marked with ``=`` and stay on their own.
    """
    parts = F.split("branch", "/")
    family = F.when(~F.startswith("branch", F.lit("=")) & (F.size(parts) > level), F.array_join(
        F.transform(parts, lambda part, i: F.when(i == level, "*").otherwise(part)), "/"))
    each = nodes.groupBy("host", "branch").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).withColumn(
        "family", family).where("family is not null")
    families = each.groupBy("host", "family").agg(F.sum("labelled").alias("of"), F.sum("bad").alias("all_bad"))
    share = F.try_divide("all_bad", "of")
    error = F.sqrt(F.col("labelled") * share * (1 - share))
    # Counts are whole numbers, so half a page more or less says nothing.
    alike = F.coalesce(F.abs(F.col("bad") - F.col("labelled") * share) <= error * MERGE_ERRORS + 0.5, F.lit(True))
    moved = each.join(families, ["host", "family"]).select(
        "host", "branch", F.when(alike, F.col("family")).otherwise(F.concat(F.lit("="), F.col("branch"))).alias("to"))
    return nodes.join(moved, ["host", "branch"], "left").select(
        "host", "template", "labelled", "bad", F.coalesce("to", "branch").alias("branch"))


def judge_templates(rows: DataFrame) -> DataFrame:
    """(host, template, good_share, blocked) from rows of (host, template, bad), where ``bad`` may be null."""
    each = staged(rows.groupBy("host", "template").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad")), "url_counts")
    levels = each.select(F.posexplode(F.split("template", "/")).alias("level", "part")).where("part not in ('', '*')")
    branches = each.withColumn("branch", F.col("template"))
    for level in sorted((r.level for r in levels.select("level").distinct().collect()), reverse=True):
        branches = staged(_merged(branches, level), "url_branches")
    merged = branches.groupBy("host", "branch").agg(F.sum("labelled").alias("of"), F.sum("bad").alias("branch_bad"))
    overall = each.agg((1 - F.coalesce(F.try_divide(F.sum("bad"), F.sum("labelled")), F.lit(0.0))).alias("share")).first()[0]
    good = (F.col("of") - F.col("branch_bad") + PRIOR_PAGES * (overall if overall is not None else 1.0)) / (F.col("of") + PRIOR_PAGES)
    return branches.select("host", "template", "branch").join(merged, ["host", "branch"]).select(
        "host", "template", good.alias("good_share"), (good < LEAST_GOOD).alias("blocked"))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, good_share) for every row of ``pages``.

    ``labels`` holds (page_id, bad).  A rule decides where one fits; otherwise the
    template does.  A page without a url has an empty host and path and is judged
    with the others like it.  Labels without an id or a value teach nothing; of
    several for a page, one bad label counts.
    """
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    bad = labels.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.bool_or("bad").alias("bad"))
    rows = staged(path_templates(urls.join(bad, "page_id", "left")), "url_templates")
    return (
        rows.join(judge_templates(rows), ["host", "template"]).withColumn("matched", matching_rule(rules))
        .select("page_id", "host", "path", "matched.rule", F.coalesce(
            "matched.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"), "template", "good_share")
    )


def _pieces(text: Column) -> Column:
    """Words and tags of a text, the last one first."""
    return F.reverse(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)))


def page_labels(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, bad) for pages of (page_id, html) that hold the text of a labelled document.

    ``documents`` holds (doc_id, text) and ``labels`` (doc_id, bad).  A page holds a
    text if the same words run from some tag to the end of that section.  The longest
    text counts, labelled or not, as a short one may be the end of another.  Of several
    labels for a text, one bad label counts.
    """
    none = F.lit(0).cast("long")
    # Each word is hashed with what follows it, so that one pass gives the hash from every tag on.
    known = documents.select("doc_id", F.filter(_pieces(F.col("text")), lambda x: ~F.startswith(x, F.lit("<"))).alias("words")).select(
        "doc_id", F.size("words").alias("size"), F.aggregate("words", none, lambda run, x: F.xxhash64(x, run)).alias("run"))
    bad = labels.where("doc_id is not null and bad is not null").groupBy("doc_id").agg(F.bool_or("bad").alias("bad"))
    texts = known.where("size > 0").join(bad, "doc_id", "left").groupBy("run", "size").agg(F.bool_or("bad").alias("bad"))

    sections = pages.select("page_id", F.explode(F.split(F.regexp_replace("html", _HIDDEN, " "), _SECTION)).alias("section"))
    marked = F.concat(F.lit("<"), F.regexp_replace("section", "<[^>]*>", "<"))
    start = F.struct(none.alias("run"), F.lit(0).alias("size"))
    runs = F.aggregate(
        _pieces(marked), F.struct(start.alias("now"), F.array().cast("array<struct<run: bigint, size: int>>").alias("found")),
        lambda all_, x: F.when(F.startswith(x, F.lit("<")), F.struct(
            all_["now"].alias("now"), F.concat(all_["found"], F.array(all_["now"])).alias("found"),
        )).otherwise(F.struct(
            F.struct(F.xxhash64(x, all_["now"]["run"]).alias("run"), (all_["now"]["size"] + 1).alias("size")).alias("now"),
            all_["found"].alias("found"))),
        lambda all_: all_["found"])
    return (
        sections.select("page_id", F.inline(runs)).join(texts, ["run", "size"])
        .groupBy("page_id").agg(F.max(F.struct("size", "bad")).alias("longest")).select("page_id", "longest.bad")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the crawled pages to keep, learned from those whose text is labelled as toxic or not."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("toxic").cast("int") == 1).alias("bad"))
    return filter_urls(pages.select("page_id", "url"), page_labels(pages, documents, labels))
