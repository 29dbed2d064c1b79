"""Distances of sources against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from claimscope.llm.source_divergence import divergence

SCHEMA = "text string, lang string, source string, term string, value int"


def divergence_by_force(rows, min_documents: int, top_terms: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in terms]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    result = set()
    for lang in held.keys() | {lang for lang, _ in counts}:
        kept = [term for term, n in held[lang].items() if n >= min_documents]

        def smoothed(own: Counter) -> dict[str, int]:
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = {source: smoothed(own) for (of, source), own in counts.items() if of == lang}
        whole = smoothed(sum((own for (of, _), own in counts.items() if of == lang), Counter()))
        for source, p in sources.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in sources.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                result |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return result


@pytest.mark.parametrize("min_documents,top_terms", [(1, 50), (3, 4), (1000, 50)])
def test_against_all_pairs_of_sources(spark, min_documents, top_terms):
    rng = random.Random(min_documents)
    words = ["a", "B", "b", "été", "Été", "x1y", "don't", " ", "naïve", "😀", "zz"]
    rows = [(" ".join(rng.choices(words, [9 - n % 7 for n in range(len(words))], k=rng.randint(0, 12))),
             rng.choice(["en", "en", "fr"]), rng.choice(["s1", "s1", "s2", "s10", None, ""]), "clash", 1)
            for _ in range(80)]
    rows += [(None, None, None, None, None), (None, "en", "silent", None, 2), ("a b", "la", "alone", "", 3), rows[0],
             ("word " * 50_000, "en", "s2", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = divergence(docs, min_documents=min_documents, top_terms=top_terms)
    found = [tuple(r) for r in got.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert set(found) == divergence_by_force(rows, min_documents, top_terms) and len(set(found)) == len(found)


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0
