"""Pack tokenized documents into sequences of equal length.

All documents are laid end to end and cut at every ``length`` tokens, so only
the last sequence needs padding. The place of a document follows from two
passes: tasks tokenize their documents and note running totals, then the
totals of all tasks are summed up in front of each. Tokens are stored once
and cut by DataFrame expressions. A document that crosses a boundary leaves a
piece in each of its sequences.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.stores import stored
from claimscope.llm.words import id_and_bytes, slices

REMEMBERED_WORDS = 500_000
WORD_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
#: Splits letters from the signs behind them.
SPLITTING = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
               {"type": "Lowercase"}]


def splits_signs(definition: dict) -> bool:
    """Whether a tokenizer ignores case and never joins letters with the signs
    behind them."""
    normalizer, splitter = (definition.get(k) or {} for k in ("normalizer", "pre_tokenizer"))
    first = splitter.get("pretokenizers", [{}])[0]
    return (normalizer.get("normalizers") == NORMALIZERS and first.get("type") == "Split"
            and first["pattern"] == {"Regex": SPLITTING} and first["behavior"] == "Removed"
            and all(re.search("[^A-Za-z]+[A-Za-z]", t["content"]) for t in definition["added_tokens"]))


class WordTokens:
    """Token ids of texts, as little-endian unsigned 32-bit values.

    Valid for tokenizers that drop white space and never join words across it.
    Words recur, so the tokens of a bounded number of them are remembered. When
    that many are known they become the older half, of which those that come up
    again are kept; the rest is forgotten the next time."""

    loaded: dict[int, WordTokens] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.signs_apart = splits_signs(json.loads(definition))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> WordTokens:
        key = hash(definition)
        if key not in cls.loaded:
            cls.loaded = {key: cls(definition)}
        return cls.loaded[key]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Tokens of each word. Many are laid end to end and encoded at once; the
        place of a token tells which word it belongs to."""
        known = {"": b""}
        for start in range(0, len(words), 200):
            part = words[start:start + 200]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            places = np.fromiter((place for place, _ in found.offsets), np.int64, len(found))
            ends = 4 * np.searchsorted(places, np.cumsum([0, *(len(w) + 1 for w in part)]))
            data, ends = np.array(found.ids, "<u4").tobytes(), ends.tolist()
            known.update((w, data[a:b]) for w, a, b in zip(part, ends, ends[1:]))
        return known

    def learn(self, words: list[str]) -> None:
        """Remember the tokens of ``words``. Those of a Latin word and of the signs
        behind it are found apart where that makes no difference, as many words
        differ only in case and signs."""
        if not self.signs_apart:
            self.known.update(self.encode_words(words))
            return
        cuts = [(m[1].lower(), m[2]) if (m := WORD_AND_SIGNS.fullmatch(w)) else (w, "") for w in words]
        found = self.encode_words(list(set(chain.from_iterable(cuts)).difference(self.known, [""])))
        for word, (letters, signs) in zip(words, cuts):
            own = found.get(letters)
            more = found.get(signs)
            self.known[word] = ((self.known[letters] if own is None else own)
                                + (self.known[signs] if more is None else more))

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """Tokens of each of ``texts`` (UTF-8 bytes, none null), followed by ``end``."""
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.older, self.known, new = self.known, {}, set(words)
        self.known.update((w, self.older[w]) for w in new.intersection(self.older))
        self.learn(list(new.difference(self.older)))
        tokens = pa.array([*map(self.known.__getitem__, words), end], pa.large_binary())
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        laid = tokens.take(pa.array(np.insert(coded.indices.to_numpy(), ends, len(words))))
        _, places, data = laid.buffers()
        cuts = np.frombuffer(places, np.int64)[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(cuts), data])


def tokenized(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str,
              end_id: int) -> DataFrame:
    """(id, place, tokens, ids), stored: the token ids of each row of ``docs``
    followed by ``end_id``, their number, and how many tokens lie before them."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = WordTokens.of(definition.value), 0
        task = TaskContext.get().partitionId()
        for batch in slices(batches):
            ids = words.encode(batch.column("text"), end)
            counts = pc.binary_length(ids).to_numpy() // 4
            before = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(ids), task, np.int32)), pa.array(before),
                 pa.array(counts), ids.cast(pa.binary())],
                ["id", "task", "before", "tokens", "ids"])

    tokens = stored(id_and_bytes(docs, id_col, text_col).mapInArrow(
        encode, "id long, task int, before long, tokens long, ids binary"), "tokens")
    totals = tokens.groupBy("task").agg(F.max(F.expr("before + tokens")).alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return tokens.join(F.broadcast(offsets), "task").select(
        "id", F.expr("offset + before").alias("place"), "tokens", "ids")


def packed_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                  text_col: str = "text", length: int = 2048, end_id: int = 1) -> DataFrame:
    """(id_col, start, length, ids, doc_tokens, sequence_id, offset): one row
    per piece of a document in a sequence of ``length`` tokens.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's; ``ids`` holds little-endian unsigned 32-bit token ids. Every
    row of ``docs`` is packed, repeated ones each time; a null or empty text is
    its end token alone. Sequences but the last are full. The number of input
    partitions bounds the one table that is broadcast."""
    tokens = tokenized(docs, tokenizer_file, id_col, text_col, end_id)
    pieces = tokens.select("*", F.explode(F.expr(
        f"sequence(place div {length}, (place + tokens - 1) div {length})")).alias("sequence_id"))
    start = F.greatest(F.lit(0), F.expr(f"sequence_id * {length} - place"))
    end = F.least("tokens", F.expr(f"(sequence_id + 1) * {length} - place"))
    return (pieces.withColumns({"start": start, "end": end})
            .select(F.col("id").alias(id_col), "start", F.expr("end - start").alias("length"),
                    F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * (end - start) as int))")
                    .alias("ids"),
                    F.col("tokens").alias("doc_tokens"), "sequence_id",
                    F.expr(f"place + start - sequence_id * {length}").alias("offset")))
