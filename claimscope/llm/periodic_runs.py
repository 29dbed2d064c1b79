"""Find stretches of words that repeat with a period, and keep one period of each.

A run is a stretch of words in which words ``period`` apart are equal and which
neither neighbour continues. Texts that got stuck on a phrase are full of them.

Suffixes are sorted into groups by the first phase of Baier's suffix sorter,
which gives the longest Lyndon word that starts at every position. Each run is
built of equal Lyndon words, side by side, under one of two opposite orders of
the words. So the groups are formed under both orders, and a chain of neighbours
in one group is extended to both sides, by less than a period, to its run.

Every text is worked on by itself where it is read; nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimscope.llm.words import id_and_bytes, slices

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def lyndon_chains(symbols: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of every series of at least ``least`` equal longest
    Lyndon words that follow one another in ``symbols``.

    Groups are taken from the highest down. A position whose suffix was taken
    leaves the list of open positions, so the Lyndon word at a position reaches
    to the next open one. The open position before a series of k such words
    takes them into its own word. It moves to a new group right above its old
    one, and higher for a larger k."""
    n = len(symbols)
    before, after = list(range(-1, n)), list(range(1, n + 2))
    members: dict[int, list[int]] = defaultdict(list)
    for i, symbol in enumerate(symbols):
        members[symbol].append(i)
    group = list(symbols)
    ordered = sorted(members)
    lower = dict(zip(ordered, [-1, *ordered]))
    higher = dict(zip(ordered, [*ordered[1:], -1]))
    unused, current = ordered[-1] + 1 if ordered else 0, ordered[-1] if ordered else -1
    while current != -1:
        series = []
        last = start = None
        for i in members.pop(current):
            if group[i] != current:
                continue
            left, right = before[i], after[i]
            if left == last:
                count += 1
            else:
                if start is not None:
                    series.append((last, count, start, end))
                last, count, start, period = left, 1, i, right - i
            end = right
            before[right], after[left] = left, right
        if start is not None:
            series.append((last, count, start, end))
        moving = defaultdict(list)
        for left, count, start, end in series:
            if count >= least:
                yield start, end, period
            if left >= 0:
                moving[count, group[left]].append(left)
        for count, old in sorted(moving, reverse=True):
            above = higher[old]
            lower[unused], higher[unused], higher[old], lower[above] = old, above, unused, unused
            for i in moving[count, old]:
                group[i] = unused
            members[unused] = moving[count, old]
            unused += 1
        current = lower[current]


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays of equal length have in common at their start."""
    differ = a != b
    return int(differ.argmax()) if differ.any() else len(a)


def find_runs(symbols: np.ndarray, repeats: int, least: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of ``symbols`` with at least
    ``repeats`` periods and ``least`` elements."""
    runs = set()
    for order in (symbols, symbols.max(initial=0) - symbols):
        for start, end, period in lyndon_chains(order.tolist(), repeats - 1):
            left, right = min(period, start), min(period, len(symbols) - end)
            back = common_start(symbols[start - left:start][::-1],
                                symbols[start + period - left:start + period][::-1])
            ahead = common_start(symbols[end:end + right], symbols[end - period:end - period + right])
            length = back + end - start + ahead
            if max(back, ahead) < period and length >= max(least, repeats * period):
                runs.add((start - back, length, period))
    return runs


def repeating_stretches(symbols: np.ndarray, texts: np.ndarray, repeats: int, least: int
                        ) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches, within one of ``texts`` each, in which
    every symbol occurs at least ``repeats`` times. Each symbol of a run with as
    many periods does, so no run lies elsewhere or reaches beyond a stretch."""
    at, piece = np.arange(len(symbols)), texts
    while len(at):
        _, key, counts = np.unique(piece * (symbols.max() + 1) + symbols[at],
                                   return_inverse=True, return_counts=True)
        frequent = counts[key] >= repeats
        kept, old = at[frequent], piece[frequent]
        begins = np.ones(len(kept), bool)
        begins[1:] = (np.diff(kept) > 1) | (np.diff(old) > 0)
        piece = np.cumsum(begins)
        long = np.bincount(piece)[piece] >= least if len(piece) else begins
        if long.all() and len(kept) == len(at):
            edges = np.append(np.flatnonzero(begins), len(kept))
            yield from ((int(kept[a]), int(kept[b - 1]) + 1) for a, b in zip(edges, edges[1:]))
            return
        at, piece = kept[long], piece[long]


def without_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          repeats: int = 4, least: int = 6) -> DataFrame:
    """(id_col, runs, kept_text) for every row of ``docs``.

    ``runs`` lists start (word number from 0), length and period, in words, of
    every run of at least ``repeats`` periods and ``least`` words, by start and
    period. ``kept_text`` holds the words, joined by one space, that no run
    covers after its first period. Words are compared unchanged. Null and empty
    texts have no runs and no words. Repeated rows and rows without an id are
    treated like any other, and further columns are not read. A task holds one
    text at a time whole, however long."""
    if repeats < 2:
        raise ValueError("a run has at least two periods")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            numbers = Numbers()
            words = [text.split() for text in batch.column("text").to_pylist()]
            counts = np.array([len(w) for w in words])
            first = np.cumsum(counts) - counts
            symbols = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
            texts = np.repeat(np.arange(len(words)), counts)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
            for start, end in repeating_stretches(symbols, texts, repeats, least):
                text = texts[start]
                runs[text] += [(start + at - int(first[text]), length, period) for at, length, period
                               in find_runs(symbols[start:end], repeats, least)]
            for text, own in enumerate(runs):
                if own:
                    own.sort(key=lambda run: (run[0], run[2]))
                    edges = np.zeros(len(words[text]) + 1, np.int64)
                    for at, length, period in own:
                        edges[at + period] += 1
                        edges[at + length] -= 1
                    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                    words[text] = [words[text][i] for i in kept]
            found = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"),
                 pa.array(found, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                 pa.array([b" ".join(own) for own in words], pa.binary()).cast(pa.string())],
                ["id", "runs", "kept_text"])

    return (id_and_bytes(docs, id_col, text_col)
            .mapInArrow(find, f"id long, runs array<{RUN}>, kept_text string")
            .withColumnRenamed("id", id_col))
