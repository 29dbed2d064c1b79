"""Group documents whose word shingles overlap, exactly.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. The join never compares all pairs:

* Documents with equal sets are one member from the start.
* Each document is put into tiles named by a size band and a shingle. It uses
  its rarest shingles, just as many as guarantee that two linked documents
  meet in a tile; those that occur in no other document need no tile at all.
* In a tile each member is first compared with one of them, the text with the
  fewest shingles of its own: among copies with small changes, that is the one
  they were made from. Only tiles that still hold several groups afterwards
  have their remaining pairs between groups compared, so a large group of near
  copies costs one comparison a member, and no link is missed.
* A pair is compared by bitmaps of hashed shingles first. Bits set in only one
  bitmap bound the overlap from above; pairs that could still reach the
  threshold have their sorted shingle arrays intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.components import components
from claimscope.llm.repeats import cells_of, sharing_levels
from claimscope.llm.stores import stored
from claimscope.llm.words import (WordHashes, hashed_words, id_and_bytes, scrambled, slices,
                                  window_hashes)

BITS = 1024
SLICE_BYTES = 2 << 20
WORDS = WordHashes()


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the text of each.
    A text of fewer than ``size`` words is one shingle, an empty one has none."""
    words, counts = hashed_words(texts, WORDS, lower=True)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    hashes = window_hashes(words, size)
    inside = np.arange(len(hashes)) + size <= ends[owner[:len(hashes)]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [window_hashes(words[ends[i] - counts[i]:ends[i]], int(counts[i])) for i in short]
    hashes = np.concatenate([hashes[inside], *whole])
    owner = np.concatenate([owner[:len(inside)][inside], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[first], owner[first]


def _bitmap(hashes: np.ndarray) -> bytes:
    bits = np.zeros(BITS, np.uint8)
    bits[(hashes % np.uint64(BITS)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def signatures(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per text: id, n (set size), set (128-bit hash of the set), keys
    (shingles naming its tiles) and at (their places in the order of rarity);
    own (shingles found nowhere else); with keys also bitmap and shingles."""
    spark = texts.sparkSession
    levels = spark.sparkContext.broadcast(
        sharing_levels(texts.select("text"), lambda batch: shingle_sets(batch, size)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            hashes, owner = shingle_sets(batch.column("text").to_pylist(), size)
            level = levels.value[cells_of(hashes)]
            ends = np.searchsorted(owner, np.arange(batch.num_rows), "right")
            rows, start = [], 0
            for end in ends:
                own, rank = hashes[start:end], level[start:end]
                n = len(own)
                digest = (int(own.sum()).to_bytes(8, "little")
                          + int(scrambled(own ^ np.uint64(0x5851F42D4C957F2D)).sum())
                          .to_bytes(8, "little")) if n else None
                needed = -(-percent * n // 100)
                first = np.lexsort((own, rank))[:n - needed + 1]
                places = np.flatnonzero(rank[first] > 0)
                keys = own[first][places]
                rows.append((n, digest, keys.view(np.int64), places, int((rank == 0).sum()), _bitmap(own) if len(keys) else None,
                             own.view(np.int64) if len(keys) else None))
                start = end
            types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                ["id", "n", "set", "keys", "at", "own", "bitmap", "shingles"])

    return stored(texts.mapInArrow(
        describe, "id long, n long, set binary, keys array<long>, at array<long>, own long, "
                  "bitmap binary, shingles array<long>"), "jaccard-signatures")


def _bounded(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose bitmaps allow the threshold."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64)
                .reshape(batch.num_rows, -1) for c in ("bitmap_a", "bitmap_b"))
        n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
        overlap = np.minimum(n_a - np.bitwise_count(a & ~b).sum(1, dtype=np.int64),
                             n_b - np.bitwise_count(b & ~a).sum(1, dtype=np.int64))
        possible = 100 * overlap >= percent * (n_a + n_b - overlap)
        yield batch.select(["a", "b"]).filter(pa.array(possible))


def _exact(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose shingle arrays reach the threshold."""
    for batch in batches:
        lists_a, lists_b = batch.column("shingles_a"), batch.column("shingles_b")
        linked = []
        for i in range(batch.num_rows):
            a, b = lists_a[i].values.to_numpy(), lists_b[i].values.to_numpy()
            both = len(a) + len(b) - len(np.union1d(a, b))
            linked.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold, stored."""
    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            own = sets.where("bitmap is not null").select(
                F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
            pairs = pairs.join(own, side)
        return pairs

    possible = stored(with_both(pairs, "n", "bitmap").mapInArrow(
        lambda batches: _bounded(batches, percent), "a long, b long"), "jaccard-possible")
    return stored(with_both(possible, "shingles").mapInArrow(
        lambda batches: _exact(batches, percent), "a long, b long"), "jaccard-links")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 5, percent: int = 75) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. ``component_id`` is the smallest id reachable over links of at
    least ``percent`` per cent Jaccard similarity, the row's own if it has no
    link. Null and empty texts have no shingles and no links. Repeated rows
    get equal answers; a row without an id belongs to the group of equal
    texts, if there is one."""
    spark = docs.sparkSession
    sets = signatures(id_and_bytes(docs, id_col, text_col), size, percent)
    band = "cast(floor(log2({}) / 2) as int)"
    reach = f"cast(floor({100} * n / {percent}) as long)"
    members = (sets.where("id is not null and size(keys) > 0")
               .select("id", "n", "set", "own", F.explode(F.arrays_zip("keys", "at")).alias("k"))
               .groupBy(F.col("k.keys").alias("key"), F.col("k.at").alias("at"), "set", "n", "own")
               .agg(F.min("id").alias("id"))
               .select("id", "n", "at", "own", "key", F.explode(F.array_distinct(F.array(
                   F.expr(band.format("n")), F.expr(band.format(reach))))).alias("band")))
    members = stored(members.select(F.xxhash64("key", "band").alias("tile"), "id", "n", "at", "own"),
                     "jaccard-members")
    tiles = stored(members.groupBy("tile").agg(
        F.min(F.struct(F.expr("own / n"), "id", "n", "at")).alias("first"), F.count("*").alias("members"))
        .where("members > 1").select("tile", F.col("first.id").alias("id_a"), F.col("first.n").alias("n_a"),
                                     F.col("first.at").alias("at_a"), "members"), "jaccard-tiles")
    # A pair meets first at the rarest shingle it shares; all others it shares come later in both.
    close = (f"{100 + percent} * least(n_a - at_a, n_b - at_b) >= {percent} * (n_a + n_b) "
             f"and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    pairs = (members.select("tile", *(F.col(c).alias(f"{c}_b") for c in ("id", "n", "at")))
             .join(tiles, "tile").where(f"id_a <> id_b and {close}")
             .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())
    links = linked_pairs(pairs, sets, percent)
    groups = components(links)

    rest = (members.join(tiles.where("members > 2").select("tile"), "tile")
            .join(groups, "id", "left")
            .select("tile", "id", "n", "at", F.coalesce("component", "id").alias("component")))
    mixed = (rest.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("tile"))
    rest = stored(rest.join(mixed, "tile"), "jaccard-rest")
    left, right = (rest.select("tile", *(F.col(c).alias(f"{new}_{side}") for c, new in
                                         (("id", "id"), ("n", "n"), ("at", "at"), ("component", "of"))))
                   for side in ("a", "b"))
    across = (left.join(right, "tile").where(f"of_a < of_b and {close}")
              .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    more = linked_pairs(across, sets, percent)
    groups = components(links.union(more))

    classes = (sets.where("set is not null").groupBy("set").agg(F.min("id").alias("id"),
                                                               F.count("*").alias("copies"))
               .join(groups, "id", "left").where("copies > 1 or component is not null")
               .select("set", F.coalesce("component", "id").alias("component")))
    classes = stored(classes, "jaccard-classes")
    return (sets.select("id", "n", "set").join(classes, "set", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
