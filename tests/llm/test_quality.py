"""Document statistics against plain counting, and what the trees learn; all texts and labels are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.quality import COUNTS, STATISTICS, Model, document_quality, fit_trees, measure


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_counting(spark):
    rnd = random.Random(12)
    parts = ["a", "é", "漢字", "<b>", "x&y", "$5", "the", " ", "ä"]
    texts = [None, "", " \n ", "one", "one two", "a a a a", "x " * 100_000]
    for _ in range(400):
        texts.append("".join(rnd.choice(parts) + rnd.choice([" ", "\n", "\r\n", "\t", "  ", ""]) for _ in range(rnd.randrange(80))))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    model = Model(np.empty(0, np.int64), None)
    for i, m in docs.select("doc_id", measure(F.col("text"), model, spark)).collect():
        assert tuple(m[c] for c in COUNTS) == plain_counts(texts[i]), texts[i]
        assert len(m.statistics) == len(STATISTICS) and m.score is None


def test_trees_keep_their_constraint_and_learn():
    rnd = np.random.default_rng(12)
    rows = rnd.random((4_000, 3))
    # Column 0 speaks against a row, but not steadily; column 1 counts both ways.
    chance = 0.9 - 0.7 * rows[:, 0] + 0.25 * np.sin(20 * rows[:, 0]) * (rows[:, 1] > 0.5)
    good = (rnd.random(4_000) < np.clip(chance, 0, 1)).astype(float)
    trees = fit_trees(rows, good, never_better=[0])
    for other in rnd.random((50, 3)):
        line = np.tile(other, (200, 1))
        line[:, 0] = np.linspace(-1, 2, 200)
        assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert ((trees.score(rows) > 0.5) == (good > 0.5)).mean() > 0.7


def one_row(trees, row):
    """A walk down each tree, node by node."""
    total = trees.base
    for node in trees.roots:
        while trees.below[node] != node:
            node = trees.below[node] + (row[trees.feature[node]] > trees.limit[node])
        total += trees.value[node]
    return 1 / (1 + np.exp(-total))


def test_batches_score_as_single_rows_do():
    rnd = np.random.default_rng(3)
    rows = rnd.random((500, 4))
    trees = fit_trees(rows, (rows[:, 1] > rows[:, 2]).astype(float), never_better=[2], trees=10)
    assert np.allclose(trees.score(rows), [one_row(trees, r) for r in rows])


def made_up_documents(rnd, first, n):
    """Plain texts, texts full of marks, and texts with a few words that labels reject."""
    words = [f"w{i:04d}" for i in range(500)]
    documents, labels = [], []
    for i in range(first, first + n):
        kind, text = i % 4, [rnd.choice(words) for _ in range(rnd.randrange(60, 200))]
        if kind == 1:
            text = [w + " | ***" for w in text]
        if kind == 2:
            for _ in range(4):
                text[rnd.randrange(len(text))] = rnd.choice(["badword", "worseword"])
        documents.append((i, " ".join(text)))
        labels.append((i, int(kind != 1), int(kind == 2)))
    return documents, labels


def test_unseen_documents_get_the_right_verdict(spark, tmp_path):
    rnd = random.Random(5)
    documents, labels = made_up_documents(rnd, 0, 1_200)
    odd = [(9_001, None), (9_002, "too short"), (9_003, "again and " * 100), (9_003, "again and " * 100)]
    marks = [(9_001, 1, None), (9_002, None, 1), (7, None, 0), (None, 1, 0)]
    spark.createDataFrame(documents + odd, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels[:800] + marks, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = [(r.doc_id, r.kept, r.base_failed) for r in document_quality(spark, str(tmp_path)).collect()]
    verdict = {i: kept for i, kept, _ in found}
    held_out = [(i, q == 1 and not t) for i, q, t in labels[800:]]
    assert np.mean([verdict[i] == good for i, good in held_out]) > 0.97
    assert sorted(r for r in found if r[0] > 9_000) == [(9_001, False, True), (9_002, False, True), *[(9_003, False, True)] * 2]


def test_without_labels_the_fixed_limits_decide(spark, tmp_path):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "short")], "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id: (r.kept, r.score) for r in document_quality(spark, str(tmp_path)).collect()} == {1: (True, None), 2: (False, None)}
