"""Exact nearest vectors by inner product, in three phases.

The components of a vector are split into slices, each with its own list of
partial scores, and a score is the sum over the slices.

1. Every block of candidates names, for each query, the leaders of each
   slice's list. Their full scores give a cutoff that ``k`` candidates reach.
2. The cutoff is sent to all blocks. A candidate below ``cutoff / slices`` in
   every slice cannot reach it, so only the others are gathered.
3. Their scores are resolved in full, and the best ``k`` of each block meet.

Queries and candidates are packed into blocks of bounded size, and each task
works on one block of either kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.shipping import ship_package
from claimscope.llm.stores import stored

QUERY_ROWS, CANDIDATE_ROWS, SLICES = 512, 2048, 4
BLOCK = "dims int, ids array<long>, parts array<long>"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """(dims, ids, parts): up to ``rows`` vectors of ``dims`` components."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dims: int) -> pa.RecordBatch:
            ids, parts = zip(*held.pop(dims))
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([np.concatenate(parts)], pa.list_(pa.int64()))], ["dims", "ids", "parts"])

        for batch in batches:
            lists = batch.column("vector")
            for i, vec_id in enumerate(batch.column("id").to_pylist()):
                parts = lists[i].values.to_numpy()
                held.setdefault(len(parts), []).append((vec_id, parts))
                if len(held[len(parts)]) == rows:
                    yield block(len(parts))
        for dims in list(held):
            yield block(dims)

    return vectors.mapInArrow(pack, BLOCK)


def _matrix(batch: pa.RecordBatch, ids: str, parts: str, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids of a block and their vectors."""
    found, first = np.unique(batch.column(ids)[row].values.to_numpy(), return_index=True)
    values = batch.column(parts)[row].values.to_numpy()
    return found, values.reshape(-1, batch.column("dims")[row].as_py())[first]


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores by slice, query and candidate. Floating point is used only while
    every sum stays exact in it."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0))
    kind = np.float64 if largest * queries.shape[1] < 2**52 else np.int64
    cuts = np.array_split(np.arange(queries.shape[1]), min(SLICES, queries.shape[1]))
    return np.stack([queries[:, c].astype(kind) @ candidates[:, c].astype(kind).T
                     for c in cuts]).astype(np.int64)


def _scored(pairs: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of each pair of blocks: the slices' leaders,
    or with a column ``cutoffs`` the best of all that can reach the cutoff."""
    final = "cutoffs" in pairs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                queries, left = _matrix(batch, "query_ids", "query_parts", row)
                ids, right = _matrix(batch, "ids", "parts", row)
                partial = _partial_scores(left, right)
                own = queries[:, None] == ids[None, :]
                if final:
                    known = dict(batch.column("cutoffs")[row].as_py())
                    least = np.array([known.get(q, np.iinfo(np.int64).min) for q in queries])
                    able = (partial >= np.ceil(least / len(partial))[None, :, None]).any(0) & ~own
                else:
                    able, least = np.zeros(own.shape, bool), None
                    for part in partial:
                        part = np.where(own, np.iinfo(np.int64).min, part)
                        lead = np.argpartition(-part, min(k, len(ids)) - 1, axis=1)[:, :k]
                        np.put_along_axis(able, lead, True, axis=1)
                    able &= ~own
                q, c = np.nonzero(able)
                total = partial[:, q, c].sum(0)
                if final:
                    q, c, total = (x[total >= least[q]] for x in (q, c, total))
                order = np.lexsort((ids[c], -total, q))
                q, c, total = q[order], c[order], total[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                best = rank < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[q[best]]), pa.array(ids[c[best]]), pa.array(total[best])],
                    ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(score, "query_id long, vec_id long, score long").distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (id, vector) with the highest inner product
    for each of ``queries`` (same columns): query_id, rank, vec_id, score.

    Vectors hold integers (array<long>). Ties go to the smaller id. A query
    never finds its own id, and only vectors of its own length. Rows that
    repeat an id count once. Null ids, null or empty vectors and vectors that
    hold a null take no part."""
    ship_package(vectors.sparkSession)
    valid = "id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    candidates = stored(_blocks(vectors.where(valid), CANDIDATE_ROWS), "top-candidates")
    asked = stored(_blocks(queries.where(valid), QUERY_ROWS).select(
        F.monotonically_increasing_id().alias("block"), "dims",
        F.col("ids").alias("query_ids"), F.col("parts").alias("query_parts")), "top-queries")

    first = _scored(asked.join(candidates, "dims"), k)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (first.withColumn("rank", F.row_number().over(place)).where(f"rank = {k}")
               .select("query_id", F.col("score").alias("cutoff")))
    with_cutoffs = (asked.select("block", F.explode("query_ids").alias("query_id"))
                    .join(cutoffs, "query_id").groupBy("block")
                    .agg(F.map_from_entries(F.array_distinct(F.collect_list(
                        F.struct("query_id", "cutoff")))).alias("cutoffs")))
    asked = stored(asked.join(with_cutoffs, "block", "left").withColumn(
        "cutoffs", F.coalesce("cutoffs", F.expr("cast(map() as map<bigint, bigint>)"))), "top-cutoffs")
    return (_scored(asked.join(candidates, "dims"), k)
            .withColumn("rank", F.row_number().over(place)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))


def scaled(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 256) -> DataFrame:
    """(id, vector) with each component x as floor(scale * x). A vector that is
    null or holds a null or non-finite component is left out."""
    finite = (f"`{vector_col}` is not null and forall(`{vector_col}`, x -> x is not null and "
              "not isnan(x) and abs(x) < double('infinity'))")
    return embeddings.where(finite).select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.transform(f"`{vector_col}`", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        .alias("vector"))
