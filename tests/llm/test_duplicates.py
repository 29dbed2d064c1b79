"""Equal, similar and repeated texts against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from claimscope.llm import exact_dedup, jaccard, substrings
from claimscope.llm.components import components

SCHEMA = "doc_id long, text string, id string, n long, kept string"


def made_up_texts() -> list[tuple]:
    """Copies, near copies, shared passages and odd rows, all invented."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioumnst") for _ in range(rng.randint(2, 5)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t ", "one", "One", "a b c", "a b  c", "a b c"]
    base = [word() for _ in range(120)]
    for change in range(12):
        near = list(base)
        for _ in range(change // 2):
            near[rng.randrange(len(near))] = word()
        texts += [" ".join(near)] * (1 + change % 2)
    texts += [" ".join([word() for _ in range(20)] + passage + [word()]) for _ in range(6)]
    texts += [" ".join(passage * 3), "x " * 400, "\n".join(" ".join(base[i:i + 9]) for i in range(60))]
    rng.shuffle(texts)
    return [(3 * i + 1, text, "other", 7, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("key_bits", [64, 2])
def test_equal_texts(docs, rows, key_bits):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = {(i, min(g), len(g), i == min(g), hashlib.sha256(text.encode()).hexdigest())
                for text, g in groups.items() for i in g}
    got = exact_dedup.equal_texts(docs, bucket_rows=5, key_bits=key_bits).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) as key")
    depth, buckets = exact_dedup.directory(keys, 300)
    sizes = {}
    for row in keys.selectExpr(f"shiftrightunsigned(key, {64 - depth}) as slot").collect():
        sizes[buckets[row["slot"]]] = sizes.get(buckets[row["slot"]], 0) + 1
    assert sum(sizes.values()) == 4000 and max(sizes.values()) <= 300


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.equal_texts(docs).collect()
    assert sorted((r["text_sha256"][:2], r["kept"]) for r in got) == sorted(
        [("ca", True), ("ca", False), ("ca", False), ("3e", True)])


def similar_by_force(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    least = {i: i for i in sets}
    moved = True
    while moved:
        moved = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], moved = least[b], True
    return {i: (len(sets[i]), least[i]) for i in sets}


def test_similar_groups(docs, rows):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs).collect()}
    assert got == similar_by_force(rows)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_without_repeats(docs, rows):
    first, expected = {}, {}
    for doc_id, text, *_ in sorted(rows):
        words = (text or "").split(" ") if text and not re.search(r"[\t\n]", text) else (text or "").split()
        words = [w for w in words if w]
        covered = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i:i + 13]), doc_id) < doc_id:
                covered[i:i + 13] = [True] * 13
        kept = [w for w, c in zip(words, covered) if not c]
        expected[doc_id] = len(words), len(words) - len(kept), " ".join(kept)
    got = {r["doc_id"]: tuple(r)[1:] for r in substrings.without_repeats(docs).collect()}
    assert got == expected and sum(r[1] for r in got.values()) > 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.equal_texts(none).count() == 0
    assert jaccard.similar_groups(none).count() == 0
    assert substrings.without_repeats(none).count() == 0
