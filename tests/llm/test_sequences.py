"""Packing, mixing, vector search and quotations, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from claimscope.llm import mixing, packing, queries, quotations, top_k


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    texts = [None, "", "Hello, World! 42", "don't <|endoftext|> stop here", "é é " * 50, "word " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    pieces = packing.packed_pieces(docs, queries.word_tokenizer(), length=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own[0]["start"] == 0 and {p["doc_tokens"] for p in own} == {len(ids)}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == 64 for s, n in filled.items() if s < max(filled))


def test_words_are_tokenized_once_for_all_cases_and_signs():
    from tokenizers import Tokenizer
    # Made-up words; some hold special tokens, combining marks or signs that join with letters.
    texts = ["Hello, hello! HELLO (hello) $$$ it's IT'S. 'tis Été, été É\u0301t H\u0331. İx; a\u0301, x9. <|endoftext|>, ok<|endoftext|>",
             "", " \u3000 日本語, ΑΣ. x\u00a0y! \x1c"]
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    words, asked = packing.WordTokens(tokenizer.to_str()), []
    encode_words = words.encode_words
    words.encode_words = lambda new: asked.extend(new) or encode_words(new)
    got = words.encode(pa.array([text.encode() for text in texts]), b"\1\0\0\0").to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts]
    assert asked.count("hello") == 1 and not {"Hello,", "hello!", "HELLO"} & set(asked)


def test_mixture_meets_weights_and_repeats(spark):
    rows = [(i, "big" if i % 3 else None, "w " * (1 + i % 9)) for i in range(900)] + [(900, "small", "w " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mixture(docs, max_repeats=3.0).collect()
    total = sum(r["tokens"] for r in got)
    assert len(got) == len(rows) and max(r["copies"] for r in got) <= 4
    for source in ("big", None, "small"):
        own = [r for r in got if r["source"] == source]
        read, largest = sum(r["tokens"] * r["copies"] for r in own), max(r["tokens"] for r in own)
        assert -1 <= read - own[0]["weight"] * total <= largest + 1


def test_exponent_reaches_an_entropy(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    exponent = mixing.find_exponent(totals, min_entropy=1.2)
    weights = np.array([0.9, 0.09, 0.01]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.2, abs=1e-3)


def test_nearest_against_all_scores(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) for _ in range(6)]) for i in range(300)]
    rows += [(5000, None), (5001, []), (5002, [1, None]), (None, [1] * 6), (5003, [2] * 3), rows[0]]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {tuple(r) for r in top_k.nearest(vectors, vectors.where("id % 20 = 0 or id = 5003"), k=4).collect()}
    expected = set()
    for query, own in rows[:300:20]:
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows[:300] if i != query)
        expected |= {(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])}
    assert got == expected


def test_quotes_link_replies(spark):
    # Invented messages: two branches, a nested quote, a quote of nothing known, odd rows.
    rows = [(1, 0, "user", "Shall we meet?\nOn Monday."), (1, 1, "assistant", "> Shall we meet?\nYes."),
            (1, 2, "user", ">on  monday\nTuesday!"), (1, 3, "assistant", "> > Shall we meet?\n> Yes.\nGood."),
            (1, 4, None, "> never said\nHm."), (2, 0, "user", "> Yes.\nElsewhere"), (None, 1, "user", "> Yes."),
            (2, None, "user", None)]
    got = quotations.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r["conv_id"], r["turn"]): (r["reply_to"], r["thread"], r["depth"], r["content"]) for r in got.collect()}
    assert found == {(1, 0): (None, 0, 0, "Shall we meet?\nOn Monday."), (1, 1): (0, 0, 1, "Yes."),
                     (1, 2): (0, 0, 1, "Tuesday!"), (1, 3): (1, 0, 2, "Good."), (1, 4): (None, 4, 0, "Hm."),
                     (2, 0): (None, 0, 0, "Elsewhere"), (None, 1): (None, 1, 0, ""), (2, None): (None, None, 0, "")}


def links_by_force(rows) -> dict:
    """What each message replies to, by looking through all earlier ones."""
    def passages(text):
        found, last = [], None
        for line in re.split(r"\r\n|\r|\n", text or ""):
            marks = re.match(r"(?:[ \t]*>)*", line)[0]
            words = re.sub(r"[\W_]+", " ", line[len(marks):].lower()).strip()
            level = marks.count(">") if line[len(marks):].strip() else None
            if level is not None and level != last:
                found.append((level, []))
            if words:
                found[-1][1].append(words)
            last = level
        return [(level, said) for level, lines in found for said in {*lines, " ".join(lines)} - {""}]

    links = {}
    for conv, turn, _, text in rows:
        votes = {}
        for level, said in passages(text):
            earlier = [t for c, t, _, other in rows if c == conv and t < turn and (0, said) in passages(other)]
            if level and earlier:
                votes[-level, max(earlier)] = votes.get((-level, max(earlier)), 0) + 1
        if votes:
            links[conv, turn] = max((level, n, source) for (level, source), n in votes.items())[2]
    return links


def test_links_against_all_earlier_messages(spark):
    # Invented chats of few words, so that passages recur; quotes are wrapped anew, cut short or nested.
    rng, rows = random.Random(8), []
    for conv in range(25):
        said = []
        for turn in range(8):
            lines = [" ".join(rng.choice("no yes 7 Maybe, so! --".split(" ")) for _ in range(rng.randint(1, 4)))
                     for _ in range(rng.randint(0, 3))]
            text = rng.choice(["\n", "\n", "\r\n", "\n\n"]).join(lines)
            if said and rng.random() < 0.7:
                quoted = rng.choice(said)
                if rng.random() < 0.5:
                    quoted = re.sub(r" (?!>)", lambda _: rng.choice(" \n"), quoted)
                text = re.sub(r"(?m)^", rng.choice(["> ", ">", " > "]), quoted) + "\n" + text
            said.append(text)
            rows.append((conv, turn, "user", text))
    rows.append((3, 9, "user", "\x01 > no\x02\n> \x03yes"))
    messages = spark.createDataFrame(rows, "conv long, turn long, role string, text string")
    got = {(r["conv"], r["turn"]): r["reply_to"] for r in quotations.reply_links(messages.drop("role")).collect()}
    assert got == links_by_force(rows) and len(got) > 50


def test_a_quote_wrapped_anew_is_linked(spark):
    # Invented messages.
    rows = [(1, 0, "Could we move the meeting to Monday, please?"), (1, 1, "Which room?"),
            (1, 2, "> Could we move the\n> meeting to Monday,\n> please?\nYes."), (1, 3, "x " * 300_000)]
    got = quotations.reply_links(spark.createDataFrame(rows, "conv long, turn long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 0)]


def test_threads_of_long_chains(spark):
    chain = [(1, i, i - 1) for i in range(1, 70)] + [(2, 5, 1), (2, 6, 1), (2, 9, 6)]
    got = quotations.threads(spark.createDataFrame(chain, "conv long, turn long, reply_to long")).collect()
    assert {tuple(r) for r in got} == {(1, i, i - 1, 0, i) for i in range(1, 70)} | {
        (2, 5, 1, 1, 1), (2, 6, 1, 1, 1), (2, 9, 6, 1, 2)} and len(got) == len(chain)
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert quotations.conversations(none).count() == 0
