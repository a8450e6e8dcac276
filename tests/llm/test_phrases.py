"""Phrase counts and scores against plain counting; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import phrases
from ledgerflow.llm.phrases import collocations, top_collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n string"


def plain_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(size)), strict=False))
    out = []
    for lang, f in counts.items():
        long_enough = [p for p in f if len(p) > 1 and f[p] >= least]
        absorbed = {q for p in long_enough if len(p) == 3 for q in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[q]}
        ranked = []
        for p in long_enough:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_rows(rnd, n):
    words = ["The", "cat", "sat", "ON", "mat", "é", "Éa", "x y", "#", "new york"]
    rows = []
    for i in range(n):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"])
                       for _ in range(rnd.randrange(60)))
        rows.append((i, rnd.choice([text, text, text, None]), rnd.choice(["en", "en", "fr", None, "und"]), "clash", "clash"))
    return rows


@pytest.mark.parametrize("stretch", [40, 8_000_000])
def test_phrases_equal_plain_counting(spark, monkeypatch, stretch):
    monkeypatch.setattr(phrases, "_STRETCH", stretch)
    rnd = random.Random(stretch)
    rows = made_up_rows(rnd, 300)
    rows += rows[:20]  # repeated rows count each time
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((10, 2_000), (3, 7)):
        got = sorted(tuple(r) for r in top_collocations(collocations(docs, least), top).collect())
        assert got and got == plain_phrases([(r[1], r[2]) for r in rows], least, top)


def test_one_long_text_and_no_text(spark):
    docs = spark.createDataFrame([(1, "tick tock " * 400_000, "en", "", "")], SCHEMA)
    (row,) = [r for r in collocations(docs).collect() if r.phrase == "tick tock tick"]
    assert (row.a, row.l, row.r, row.n, row.score) == (399_999, 400_000, 400_000, 800_000, 999_995)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.selectExpr("cast(null as string) text", "lang")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    huge = spark.createDataFrame([(3_000_000_001, 3_000_000_007, 3_000_000_019)], "a bigint, l bigint, r bigint")
    (row,) = huge.select(phrases._score("a", "l", "r")).collect()
    assert row[0] == 10**6 * 3_000_000_001**2 // (3_000_000_007 * 3_000_000_019)
