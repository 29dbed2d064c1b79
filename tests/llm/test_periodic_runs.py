"""Periodic runs against brute force, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimscope.llm.periodic_runs import find_runs, without_periodic_runs


def runs_by_force(words: list, repeats: int, least: int) -> set[tuple[int, int, int]]:
    found, n = set(), len(words)
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(words[start:start + length - q] == words[start + q:start + length] for q in range(1, period))
            if end > start and length >= max(least, repeats * period) and not shorter:
                found.add((start, length, period))
            start = max(end, start + 1)
    return found


@pytest.mark.parametrize("repeats,least", [(2, 1), (3, 2), (4, 6)])
def test_runs_of_few_symbols(repeats, least):
    rng = random.Random(repeats)
    for _ in range(1500):
        words = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(0, 30))]
        words += (words[-rng.randint(1, 5):] * 6)[:rng.randint(0, 20)]
        assert find_runs(np.array(words, np.int64), repeats, least) == runs_by_force(words, repeats, least), words


def test_texts_keep_one_period(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "so\tit  goes\non " * 9 + "so it", "x y " * 20]
    for _ in range(60):
        words = [rng.choice("abcdefg") for _ in range(rng.randint(1, 60))]
        texts.append(" ".join(words + words[-rng.randint(1, 6):] * rng.randint(1, 9) + words[:9]))
    texts += ["over and over " * 60_000, texts[-1]]
    rows = [(i // 2 if i > 2 else None, text, "clash", [1]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs array<int>").repartition(3)
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_force(words, 4, 6) if len(words) < 1000 else {(0, 180_000, 3)}
        covered = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, sorted(runs, key=lambda r: (r[0], r[2])),
                         " ".join(w for i, w in enumerate(words) if i not in covered)))
    got = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["kept_text"]) for r in without_periodic_runs(docs).collect()]
    key = lambda row: (row[0] is None, row[0] or 0, row[2], row[1])
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_no_rows_and_bad_arguments(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert without_periodic_runs(none).count() == 0
    with pytest.raises(ValueError):
        without_periodic_runs(none, repeats=1)
