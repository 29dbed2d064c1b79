"""Trained models: exact recursions, and accuracy on held-out made-up rows."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from claimscope.llm import hidden_markov, line_quality, toxicity


def held_out_accuracy(scores, rows) -> float:
    labels = dict((i, label) for i, _, label in rows)
    return np.mean([(r["score"] >= 0.5) == labels[r["doc_id"]] for r in scores if r["doc_id"] in labels])


def made_up_rows(bad, count: int = 300) -> list[tuple[int, str, int]]:
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioumnst") for _ in range(rng.randint(2, 6)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(30)]
        rows.append((i, bad(words, rng) if i % 3 == 0 else " ".join(words), int(i % 3 == 0)))
    return rows


def test_toxicity_on_held_out_rows(spark):
    # "grobl..." stands for an invented insult with changing endings.
    rows = made_up_rows(lambda words, rng: " ".join([*words, "grobl" + rng.choice("aeiou"), *words[:9]]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    known = docs.where("doc_id < 200").selectExpr("doc_id as id", "cast(text as binary) as text", "label")
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0), (None, "x", 0)], docs.schema)
    scores = toxicity.toxicity(docs.where("doc_id >= 200").union(odd), known).collect()
    assert held_out_accuracy(scores, rows) > 0.95 and len(scores) == 103
    assert all(0 <= r["score"] <= 1 for r in scores)


def test_toxicity_in_a_rare_language(spark):
    # Two invented languages; the rare one has insults of its own, built like its other words.
    rng = random.Random(7)
    def word(letters):
        return "".join(rng.choice(letters) for _ in range(rng.randint(3, 7)))
    common, rare = ([word(letters) for _ in range(400)] for letters in ("aeioumnst", "bdfgkrvyz"))
    insults = {True: [word("bdfgkrvyz") for _ in range(3)], False: [word("aeioumnst") for _ in range(3)]}
    rows = []
    for i in range(1500):
        is_rare, toxic = i % 8 == 0, i % 5 == 0
        words = rng.choices(rare if is_rare else common, k=40)
        rows.append((i, " ".join(words + insults[is_rare] * toxic), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    known = docs.where("doc_id < 1000").selectExpr("doc_id as id", "cast(text as binary) as text", "label")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity(docs.where("doc_id >= 1000"), known).collect()}
    own = [(scores[i] >= 0.3, label) for i, _, label in rows[1000:] if i % 8 == 0]
    assert sum(hit for hit, label in own if label) >= 0.9 * sum(label for _, label in own)
    assert sum(hit for hit, label in own if not label) <= 2


def test_quality_on_held_out_rows(spark):
    rows = made_up_rows(lambda words, rng: "\n".join(["A fine line.", *(w.upper() + " $$ %%" for w in words)]))
    rows = [(i, text, 1 - label) for i, text, label in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    known = docs.where("doc_id < 200").selectExpr("doc_id as id", "cast(text as binary) as text", "label")
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0)], docs.schema)
    scores = line_quality.quality(docs.where("doc_id >= 200").union(odd), known).collect()
    assert held_out_accuracy(scores, rows) > 0.95 and len(scores) == 102


def test_quality_needs_little_memory():
    # Made-up lines, eight megabytes of them in one batch.
    texts = ["A fine line, and another.\n" * 80] * 4_000
    model = np.zeros(line_quality.line_features([b""])[0].shape[1]), np.zeros((2, 2)), np.zeros(2)
    tracemalloc.start()
    try:
        rows = sum(b.num_rows for b in line_quality.scored(
            iter([pa.record_batch([texts], ["text"])]), model, "text", "score"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts) and peak < 100e6


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    logits, links, lines = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([4, 1, 2])
    got, _ = line_quality.marginals(logits, lines, links)
    for start, n in zip(np.cumsum(lines) - lines, lines):
        total, good = 0.0, np.zeros(n)
        for path in itertools.product((0, 1), repeat=int(n)):
            value = np.exp(sum(logits[start + i] * y for i, y in enumerate(path))
                           + sum(links[a, b] for a, b in zip(path, path[1:])))
            total, good = total + value, good + value * np.array(path)
        assert got[start:start + n] == pytest.approx(good / total)


def test_likelihood_matches_enumeration():
    rng = np.random.default_rng(1)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 5, 2).T
    symbols, lengths = rng.integers(0, 5, 9), np.array([2, 6, 1])
    got = hidden_markov.log_likelihood(symbols, lengths, start, move, emit)
    for i, (at, n) in enumerate(zip(np.cumsum(lengths) - lengths, lengths)):
        total = 0.0
        for path in itertools.product((0, 1), repeat=int(n)):
            chance = start[path[0]] * np.prod([move[a, b] for a, b in zip(path, path[1:])])
            total += chance * np.prod([emit[s, k] for s, k in zip(symbols[at:at + n], path)])
        assert got[i] == pytest.approx(np.log10(total))


def test_expected_counts_match_enumeration():
    rng = np.random.default_rng(4)
    start, move, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 5, 2).T
    symbols, lengths = rng.integers(0, 5, 10), np.array([2, 6, 1, 1])
    starts, moves, counts = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 5))
    for at, n in zip(np.cumsum(lengths) - lengths, lengths):
        text = symbols[at:at + n]
        paths = list(itertools.product((0, 1), repeat=int(n)))
        chances = np.array([start[p[0]] * np.prod([move[a, b] for a, b in zip(p, p[1:])])
                            * np.prod([emit[s, k] for s, k in zip(text, p)]) for p in paths])
        for path, share in zip(paths, chances / chances.sum()):
            starts[path[0]] += share
            np.add.at(moves, (path[:-1], path[1:]), share)
            np.add.at(counts, (path, text), share)
    got = hidden_markov.expected_counts(symbols, lengths, start, move, emit)
    for found, wanted in zip(got, (starts, moves, counts)):
        assert found == pytest.approx(wanted)


def test_pieces_share_the_token_at_a_cut():
    starts, lengths, inner = hidden_markov.pieces(np.array([3, 256, 600]))
    assert starts.tolist() == [0, 3, 259, 514, 770] and lengths.tolist() == [3, 256, 256, 257, 89]
    assert inner.tolist() == [False, False, False, True, True]


def test_cut_texts_give_the_same_moves():
    """Where each symbol belongs to one state, cutting a text loses nothing."""
    start, move = np.array([0.9, 0.1]), np.array([[0.7, 0.3], [0.4, 0.6]])
    emit = np.array([[1, 0], [0, 1.0]])
    symbols = np.random.default_rng(5).integers(0, 2, 1500)
    whole = hidden_markov.expected_counts(symbols, np.array([1500]), start, move, emit)
    starts, lengths, inner = hidden_markov.pieces(np.array([1500]))
    cut = np.concatenate([symbols[a:a + n] for a, n in zip(starts, lengths)])
    for found, wanted in zip(hidden_markov.expected_counts(cut, lengths, start, move, emit, inner), whole):
        assert found == pytest.approx(wanted)


def test_every_round_reads_all_training_texts(spark, monkeypatch):
    docs = spark.range(1000).selectExpr("id as doc_id", "repeat('one two three ', 1000) as text")
    read = []
    monkeypatch.setattr(hidden_markov, "baum_welch",
                        lambda coded, model, prior: read.append(coded.count()) or model)
    hidden_markov.text_scores(docs, docs["doc_id"] >= 100)
    assert len(read) > 1 and set(read) == {900}


def test_model_beats_token_counts_on_held_out_rows(spark):
    from pyspark.sql import functions as F
    rng = random.Random(3)
    tongues = [["".join(rng.choice(letters) for _ in range(3)) for _ in range(40)] for letters in ("abcd", "wxyz")]
    rows = [(i, " ".join(rng.choice(tongues[i % 2]) for _ in range(60))) for i in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = hidden_markov.text_scores(docs, F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1").collect()
    assert len(got) == 61 and all(r["n_tokens"] in (1, 61) for r in got)
    assert sum(r["score"] - r["base_score"] for r in got) > 0.15 * sum(r["n_tokens"] for r in got)
