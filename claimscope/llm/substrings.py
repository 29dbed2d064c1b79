"""Remove passages that an earlier document already holds.

A passage counts from ``window`` consecutive words on. Comparing every window
of every document would move several times the corpus, so windows are compared
in two steps.

1. Anchors. A run of ``window - 6`` words is hashed only where its position
   modulo 7 is 0, 1 or 3. These residues form a difference cover: for any two
   positions there is a shift below 7 that brings both onto the cover, so two
   equal windows always share an anchor at the same place within them.
2. Extension. Only windows around an anchor that occurs in two documents are
   hashed whole and compared, and the smallest document id of each is found.

A slice of documents answers what it can itself (a window seen in a smaller id
of the same slice is settled), and asks about each distinct window once, so a
passage held by a third of all documents costs one question a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimscope.llm.repeats import is_shared, sharing_levels
from claimscope.llm.words import (WordHashes, hashed_words, id_and_bytes, scrambled, slices,
                                  window_hashes)

PERIOD = 7
COVER = np.isin(np.arange(PERIOD), (0, 1, 3))
WORDS = WordHashes()


def _anchors(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Word hashes, start of each text and of the next, and for every anchor
    its position among all words, its text and its hash."""
    words, counts = hashed_words(texts, WORDS, lower=False)
    ends = np.cumsum(counts)
    starts = ends - counts
    size = window - PERIOD + 1
    hashes = window_hashes(words, size)
    owner = np.repeat(np.arange(len(texts)), counts)[:len(hashes)]
    at = np.arange(len(hashes))
    use = COVER[(at - starts[owner]) % PERIOD] & (at + size <= ends[owner]) \
        & (counts[owner] >= window)
    return words, starts, ends, at[use], owner[use], hashes[use]


def _least_run(words: np.ndarray, window: int, size: int = 5) -> np.ndarray:
    """The least hash of the runs of ``size`` words in each window. Equal
    windows agree on it, and so do most neighbours, which keeps the windows of
    a passage together."""
    runs = window_hashes(words, size)
    n = len(words) - window + 1
    return scrambled(np.minimum.reduce([runs[i:i + n] for i in range(window - size + 1)]))


def _lists(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct ``groups`` (sorted) and the list of ``values`` of each."""
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) \
        if len(groups) else np.empty(0, np.int64)
    offsets = pa.array(np.append(first, len(groups)).astype(np.int32))
    return groups[first], pa.ListArray.from_arrays(offsets, pa.array(values))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(id, starts): word positions at which a window of ``docs`` (id, text)
    starts that a document with a smaller id also holds, one row an id."""
    spark = docs.sparkSession
    docs = docs.where("id is not null")

    def fingerprints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        *_, owner, hashes = _anchors(texts, window)
        return hashes, owner

    shared = spark.sparkContext.broadcast(sharing_levels(docs.select("text"), fingerprints, tagged=True))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            ids = batch.column("id").to_numpy()
            words, starts, ends, at, owner, hashes = _anchors(batch.column("text").to_pylist(), window)
            hit = is_shared(shared.value, hashes)
            at, owner = at[hit], owner[hit]
            low = np.maximum(at - PERIOD + 1, starts[owner])
            high = np.minimum(at, ends[owner] - window)
            edges = np.bincount(low, minlength=len(words) + 1) \
                - np.bincount(high + 1, minlength=len(words) + 1)
            chosen = np.flatnonzero(np.cumsum(edges) > 0)
            if not len(chosen):
                continue
            text = np.searchsorted(ends, chosen, "right")
            hashes, doc = window_hashes(words, window)[chosen], ids[text]
            position = (chosen - starts[text]).astype(np.int32)
            part = (_least_run(words, window)[chosen] % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((doc, hashes))
            hashes, doc, position, part = (x[order] for x in (hashes, doc, position, part))
            begins = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            least = doc[np.flatnonzero(begins)][np.cumsum(begins) - 1]
            open_ = doc == least
            asked = [x[open_] for x in (hashes.view(np.int64), doc, position)]
            part = part[open_]
            order = np.lexsort((asked[2], asked[1], part))
            keys = np.unique(part).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), *(_lists(x[order], part[order])[1] for x in asked)],
                ["part", "hashes", "ids", "starts"])
            if not open_.all():
                settled = ~open_
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(number * 7919 + int(ids[0])) % parts], pa.int32()),
                     pa.array([[]], pa.list_(pa.int64())),
                     pa.array([doc[settled]], pa.list_(pa.int64())),
                     pa.array([position[settled]], pa.list_(pa.int32()))],
                    ["part", "hashes", "ids", "starts"])

    def answer(table: pa.Table) -> pa.Table:
        lists = {name: table.column(name).combine_chunks() for name in ("hashes", "ids", "starts")}
        lengths = np.diff(lists["ids"].offsets.to_numpy())
        asked = np.repeat(np.diff(lists["hashes"].offsets.to_numpy()) > 0, lengths)
        doc, start = (lists[name].flatten().to_numpy() for name in ("ids", "starts"))
        settled = doc[~asked], start[~asked]
        hashes, doc, start = lists["hashes"].flatten().to_numpy(), doc[asked], start[asked]
        order = np.lexsort((doc, hashes))
        hashes, doc, start = hashes[order], doc[order], start[order]
        begins = np.ones(len(hashes), bool)
        begins[1:] = hashes[1:] != hashes[:-1]
        later = doc > doc[begins][np.cumsum(begins) - 1]
        doc = np.concatenate([doc[later], settled[0]])
        start = np.concatenate([start[later], settled[1]])
        target = (scrambled(doc.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(target, kind="stable")
        keys, found = _lists(doc[order], target[order])
        return pa.table({"part": keys, "ids": found, "starts": _lists(start[order], target[order])[1]})

    def gather(table: pa.Table) -> pa.Table:
        doc, start = (table.column(name).combine_chunks().flatten().to_numpy() for name in ("ids", "starts"))
        order = np.argsort(doc, kind="stable")
        keys, found = _lists(start[order], doc[order])
        return pa.table({"id": keys, "starts": found})

    questions = docs.mapInArrow(
        ask, "part int, hashes array<long>, ids array<long>, starts array<int>")
    answers = questions.groupBy("part").applyInArrow(answer, "part int, ids array<long>, starts array<int>")
    return answers.groupBy("part").applyInArrow(gather, "id long, starts array<int>")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = 13) -> DataFrame:
    """``docs`` without the words covered by a window of ``window`` words that
    also starts in a document with a smaller id.

    Returns (id_col, n_words, n_removed, kept_text) for every row; kept words
    are joined by one space. Windows are judged on the input, so the result
    does not depend on an order of removal. Null texts have no words. Texts
    shorter than a window keep everything. Rows that share an id count as one
    document and never remove words from each other. A row without an id
    keeps all its words and removes none elsewhere."""
    if window <= PERIOD:
        raise ValueError(f"window must be above {PERIOD} words")
    texts = id_and_bytes(docs, id_col, text_col)
    covered = repeated_windows(texts, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept_texts, totals, removed = [], [], []
            starts = batch.column("starts")
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = text.split()
                totals.append(len(words))
                if starts[i].is_valid:
                    at = starts[i].values.to_numpy()
                    edges = np.bincount(at, minlength=len(words) + 1) \
                        - np.bincount(at + window, minlength=len(words) + 1)
                    keep = np.cumsum(edges)[:len(words)] == 0
                    words = [words[j] for j in np.flatnonzero(keep)]
                removed.append(totals[-1] - len(words))
                kept_texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept_texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    return (texts.join(covered, "id", "left")
            .mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
