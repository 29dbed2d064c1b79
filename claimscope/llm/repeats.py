"""How many documents share a fingerprint, in a table of fixed size.

Operators that look for shared passages first ask which fingerprints occur in
more than one document; most do not and need no further work. The answer is a
byte per cell of a table whose size never depends on the corpus:
0 when no fingerprint of the cell occurs in two documents, else
``1 + floor(log2(n - 1))`` for the largest number ``n`` of documents among them.
A cell may overstate a fingerprint that shares it, never understate it, so
skipping fingerprints at level 0 loses nothing. Where only the yes or no
matters, cells hold eight more bits of their shared fingerprint instead, which
tells nearly all strangers apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimscope.llm.words import slices

CELL_BITS = 25
ANY = 255
SLICE_BYTES = 2 << 20


def cells_of(fingerprints: np.ndarray) -> np.ndarray:
    """Index into the table for each 64-bit fingerprint."""
    return (fingerprints >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def is_shared(tags: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints occur in two documents, by a table with ``tagged``."""
    held = tags[cells_of(fingerprints)]
    return (held == ANY) | (held == _tags((fingerprints >> np.uint64(56 - CELL_BITS))))


def _tags(bits: np.ndarray) -> np.ndarray:
    return (1 + (bits & bits.dtype.type(0xFF)) % bits.dtype.type(ANY - 1)).astype(np.uint8)


def sharing_levels(texts: DataFrame,
                   fingerprints: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                   tagged: bool = False) -> np.ndarray:
    """The table for ``texts`` (column ``text``, bytes).

    ``fingerprints`` maps a list of texts to all their fingerprints and the
    position in the list of the text each belongs to. Every task sends one
    sorted array of 32-bit remainders for each range of fingerprints, with a
    document count where it is above one, so a fingerprint of a third of all
    documents costs one entry a slice. Each range is counted by one task and
    returns its part of the table; the driver receives 32 MB in all. With
    ``tagged``, cells are for :func:`is_shared`: 0, the tag of their one shared
    fingerprint, or 255 if they have several."""
    spark = texts.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_bits = min(14, max(8, (partitions - 1).bit_length()))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            values, owners = fingerprints(batch.column("text").to_pylist())
            order = np.lexsort((owners, values))
            values, owners = values[order], owners[order]
            first = np.ones(len(values), bool)
            first[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
            values, counts = np.unique(values[first], return_counts=True)
            part = (values >> np.uint64(64 - range_bits)).astype(np.int64)
            short = (values >> np.uint64(32 - range_bits)).astype(np.uint32)
            ends = np.searchsorted(part, np.arange(1 << range_bits), "right")
            starts = np.concatenate([[0], ends[:-1]])
            rows = [(i, short[a:b][counts[a:b] == 1].tobytes(),
                     short[a:b][counts[a:b] > 1].tobytes(),
                     counts[a:b][counts[a:b] > 1].astype(np.uint32).tobytes())
                    for i, (a, b) in enumerate(zip(starts, ends)) if b > a]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                    ["part", "once", "more", "times"])

    cells = 1 << (CELL_BITS - range_bits)

    def levels(table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32)
                   for c in ("once", "more", "times")]
        values = np.concatenate(columns[:2])
        weights = np.concatenate([np.ones(len(columns[0]), np.int64), columns[2].astype(np.int64)])
        order = np.argsort(values)
        values, weights = values[order], weights[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        total = np.add.reduceat(weights, starts)
        shared = total > 1
        out = np.zeros(cells, np.uint8)
        cell = values[starts][shared] >> np.uint32(32 - CELL_BITS + range_bits)
        if tagged:
            tags = _tags(values[starts][shared] >> np.uint32(range_bits - 1))
            np.maximum.at(out, cell, tags)
            out[cell[out[cell] != tags]] = ANY
        else:
            np.maximum.at(out, cell, 1 + np.floor(np.log2(total[shared] - 1)).astype(np.uint8))
        return pa.table({"part": table.column("part").slice(0, 1), "levels": [out.tobytes()]})

    sent = texts.mapInArrow(ranges, "part int, once binary, more binary, times binary")
    found = sent.groupBy("part").applyInArrow(levels, "part int, levels binary")
    whole = np.zeros(1 << CELL_BITS, np.uint8)
    for row in found.collect():
        whole[row["part"] * cells:(row["part"] + 1) * cells] = np.frombuffer(row["levels"], np.uint8)
    return whole
