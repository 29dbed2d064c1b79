"""Helpers shared by the text operators: Arrow slices and words.

A word is a maximal run of bytes other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``), which is exactly what ``bytes.split()`` yields.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.shipping import ship_package

SLICE_BYTES = 8 << 20
REMEMBERED_WORDS = 400_000


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str, *more) -> DataFrame:
    """``id``, ``text`` as UTF-8 bytes (null counts as empty) and ``more``."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"),
                       *more)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in
    each piece; a single longer value makes a piece of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


class WordHashes(dict):
    """64-bit hashes of words. Remembers a bounded number of words, since most
    words of a text are frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def hashed_words(texts: list[bytes], known: WordHashes, lower: bool
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, one text after the other, and the
    number of words of each text. ``lower`` maps A-Z to a-z first."""
    counts, parts = [], []
    for text in texts:
        words = text.lower().split() if lower else text.split()
        counts.append(len(words))
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    hashes = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return hashes, np.array(counts, np.int64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    factor = 0x9E3779B97F4A7C15
    for i in range(size):
        mixed += words[i:i + n] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 % 2**64 | 1
    return scrambled(mixed)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
