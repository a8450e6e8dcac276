"""Periodic runs against a search of every period; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import time

from ledgerflow.llm.periodic import collapse, periodic_runs, run_report


def plain_runs(words):
    """Every stretch that repeats itself at some lag, if no smaller lag explains it."""
    n, found = len(words), []
    for lag in range(1, n // 2 + 1):
        i = lag
        while i < n:
            first = i
            while i < n and words[i] == words[i - lag]:
                i += 1
            start, length = first - lag, i - first + lag
            part = words[start : start + length]
            smaller = any(part[p:] == part[:-p] for p in range(1, lag))
            if length >= max(12, 2 * lag) and not smaller:
                found.append((start, length, lag))
            i += 1
    return sorted(found)


def made_up_words(rnd):
    words, kinds = [], rnd.choice([1, 2, 3, 5, 50])
    while len(words) < rnd.choice([5, 13, 40, 120, 200]):
        part = [b"%d" % rnd.randrange(kinds) for _ in range(rnd.randrange(1, 20))]
        words += part * rnd.choice([1, 1, 2, 3, 5])
    return words * rnd.choice([1, 1, 2])


def test_runs_equal_a_search_of_every_period():
    rnd = random.Random(11)
    found = 0
    for _ in range(1_500):
        words = made_up_words(rnd)
        runs = periodic_runs(words)
        assert runs == plain_runs(words), words
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapse(words, runs) == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        found += len(runs)
    assert found > 1_000


def test_long_texts_take_little_longer_per_word():
    begun = time.perf_counter()
    assert periodic_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    block = [b"%d" % i for i in range(70_000)]
    assert periodic_runs(block * 3) == [(0, 210_000, 70_000)]
    assert time.perf_counter() - begun < 60


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_on_odd_rows(spark):
    rows = [
        (1, "so it goes " * 5 + "on", "x"), (2, None, "x"), (3, " \n\t", None), (4, "a b c", "x"), (4, "a b c", "x"),
        (None, "tick " * 12 + "tock " * 12, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, found string")
    got = sorted((tuple(r) for r in run_report(docs).collect()), key=lambda r: (r[0] is None, r[0] or 0))
    none = (0, None, None, None, None, sha(""))
    assert got == [
        (1, 1, 0, 15, 3, 5000, sha("0,15,3\n"), sha("so it goes on")),
        (2, *none, sha("")), (3, *none, sha("")), (4, *none, sha("a b c")), (4, *none, sha("a b c")),
        # Equal lengths: the first run counts.
        (None, 2, 0, 12, 1, 12000, sha("0,12,1\n12,12,1\n"), sha("tick tock")),
    ]
    assert run_report(docs.limit(0)).count() == 0
