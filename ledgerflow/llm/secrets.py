"""Secrets in texts: a ledger of scanned contents, so that nothing is scanned twice.

Every version of every text is addressed by the SHA-256 of its content.  Only
contents that the ledger doesn't hold for the current rule version are scanned,
once each however many paths share them, and findings are joined back to all
paths.  Scanning runs in the JVM as SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, left to right, whose ``group`` has ``least`` characters.

    Texts without ``hint``, if given, can't match and are skipped.  Matches of a rule
    that ``encloses`` others may hold theirs, so it is the first to redact.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str = ""
    encloses: bool = False


# What stands between a key's lines: white space, also as \n or \r in a quoted string, and signs of quoting.
_BREAK = r"""(?:\\[nr]|[\s\\"'+,;>#*|])++"""
# A key reaches to its END line, whatever stands between.  Without one it is what looks like key lines: headers
# and long runs of base64, then a shorter last line, which stands alone unless all lines were joined by spaces.
_PRIVATE_KEY = (
    "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    "(?:[^-]*+(?:-{1,4}+(?!-)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{_BREAK}[A-Za-z-]{{1,40}}+:\x20?[^\s\\]++)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+=*+)++"
    rf"(?:{_BREAK}[A-Za-z0-9+/]++=*+(?=[\\\"']|\x20*+(?:[\r\n]|\z))|\x20[A-Za-z0-9+/]++=*+)?+"
    rf"|{_BREAK}[A-Za-z0-9+/]++=*+(?=\s*+\z))?+"
)

# The first three are the base kinds, in their order.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18, "AKIA"),
    # A run under 16 characters fails, so only longer ones are looked for.
    Rule("hex", "[0-9a-f]{16,}", 0, 16),
)
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY, hint="PRIVATE KEY-----", encloses=True),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
    Rule("login_url", r"[a-z]{2,10}://[^\s/:@]{1,100}:[^\s/:@]{3,100}@", hint="://"),
)
RULES = BASE_RULES + MORE_RULES
#: Goes up with every change of the rules; contents scanned under another version are scanned again.
RULES_VERSION = 2

MARK = "[secret]"


def content_id(text: Column) -> Column:
    """The address of a content; a null text is an empty one."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def _cuts(text: Column, rule: Rule) -> tuple[Column, Column, Column]:
    """Matches, for each whether it is long enough, and the stretches around them (one more)."""
    may = F.contains(text, F.lit(rule.hint)) if rule.hint else F.lit(True)
    none = F.array().cast("array<string>")
    matches = F.when(may, F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).otherwise(none)
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    return matches, F.transform(judged, lambda x: F.length(x) >= rule.least), F.split(text, rule.pattern, -1)


def scan(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(content, findings) for each row of (content, text), findings as ``scan_unseen`` describes them."""
    runs = []
    for rank, rule in enumerate(rules):
        matches, fits, around = _cuts(F.col("text"), rule)
        sizes = F.arrays_zip(F.transform(around, lambda x: F.length(x)).alias("before"),
                             F.transform(matches, lambda x: F.length(x)).alias("size"), fits.alias("fits"))
        runs.append(F.struct(F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                             F.when(F.size(matches) > 0, sizes).alias("sizes")))
    some = F.filter(F.array(*runs), lambda run: run["sizes"].isNotNull())
    # Each match ends where all stretches and matches up to it end.
    rows = (
        contents.select("content", F.explode_outer(some).alias("run"))
        .select("content", "run.rank", "run.kind", F.posexplode_outer("run.sizes").alias("at", "x"))
    )
    so_far = Window.partitionBy("content", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("x.before") + F.coalesce("x.size", F.lit(0))).over(so_far).cast("long")
    return (
        rows.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("x.size"))
        .groupBy("content").agg(F.sort_array(F.collect_list(
            F.when(F.col("x.fits"), F.struct("start", "rank", "kind", "end")))).alias("found"))
        .select("content", F.transform("found", lambda x: F.struct(
            x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("findings"))
    )


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                rules_version: int = RULES_VERSION) -> DataFrame:
    """Ledger rows (content, rules_version, findings) for contents of ``text`` not yet in ``ledger``.

    ``findings`` is an array of (kind, start, end), in order of start and then of
    the rules; it is empty for clean contents, so these aren't scanned again
    either.  Copies of a text are dropped before the shuffle and give one row.
    """
    contents = versions.select(content_id(F.col("text")).alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rules_version") == rules_version).select("content").distinct()
        contents = contents.join(seen, "content", "left_anti")
    found = scan(contents.dropDuplicates(["content"]), rules)
    return found.select("content", F.lit(rules_version).alias("rules_version"), "findings")


def redact(rows: DataFrame, column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows with every finding in a text column replaced by ``MARK``; null stays null."""
    # A projection each: nested into one, the expressions would multiply.
    for rule in sorted(rules, key=lambda r: not r.encloses):
        text = F.col(column)
        matches, fits, around = _cuts(text, rule)
        left = F.zip_with(matches, fits, lambda match, fit: F.when(fit, F.lit(MARK)).otherwise(match))
        marked = F.array_join(F.zip_with(around, left, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
        rows = rows.withColumn(column, F.when(F.exists(fits, lambda x: x), marked).otherwise(text))
    return rows


def _of_kinds(findings: str, kinds: list[str]) -> Column:
    return F.filter(findings, lambda x: x["kind"].isin(kinds))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(
        findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, starting from an empty ledger."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    ledger = staged(scan_unseen(documents), "secret_ledger")
    base = [r.kind for r in BASE_RULES]
    found = F.coalesce("findings", F.array().cast(ledger.schema["findings"].dataType))
    return (
        documents.select("doc_id", content_id(F.col("text")).alias("content")).join(ledger, "content", "left")
        .select("doc_id", found.alias("findings"))
        .select(
            "doc_id",
            *(F.size(_of_kinds("findings", [kind])).cast("long").alias(f"n_{kind}") for kind in base),
            F.sha2(_listed(_of_kinds("findings", base)), 256).alias("base_sha256"),
            _listed(F.col("findings")).alias("spans"),
        )
    )
