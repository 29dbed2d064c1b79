"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution can split a skewed sort-merge join only when both inputs
reach the join straight from a shuffle; a de-duplicated side (its aggregate
sits between shuffle and join) defeats that. :func:`skew_join` therefore
spreads hot keys explicitly:

1. Hot keys of the large side are estimated from a seeded sample: keys with at
   least ``min_share`` of the sampled rows. There are at most
   ``1 / min_share`` of them, so the list is small by construction.
2. A large-side row with a hot key gets a salt in ``[0, splits)`` from a hash
   of the row and its input partition; other rows get salt 0. A key has one
   split for every ``SPLIT_ROWS`` rows it is estimated to have, and two at least.
3. The other side's rows with hot keys are repeated once per salt.

Each large-side row meets every matching row of the other side exactly once,
so inner, left outer, left semi and left anti joins keep their meaning.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

MIN_SHARE = 0.001
SPLIT_ROWS = 1_000_000
SAMPLE_FRACTION = 0.01
SALT = "_salt"
SPLITS = "_splits"


def hot_keys(df: DataFrame, key: str, min_share: float = MIN_SHARE,
             sample_fraction: float = SAMPLE_FRACTION, seed: int = 29) -> DataFrame | None:
    """(key, _splits) for keys holding at least ``min_share`` of a seeded
    sample of ``df`` -- at most ``1 / min_share`` of them -- as a small local
    DataFrame; None when there is no hot key."""
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    # The rollup's row without a key counts the whole sample, so it comes first.
    counts = (sample.rollup(key).agg(F.count(F.lit(1)).alias("_n"))
              .orderBy(F.desc("_n"), F.asc_nulls_first(key)).limit(int(1 / min_share) + 1).collect())
    if not counts:
        return None
    floor_count = max(2, int(min_share * counts[0]["_n"]))
    rows = [(r[key], max(2, ceil(r["_n"] / sample_fraction / SPLIT_ROWS)))
            for r in counts[1:] if r["_n"] >= floor_count]
    if not rows:
        return None
    schema = StructType(list(df.select(key).schema.fields) + [StructField(SPLITS, IntegerType())])
    return df.sparkSession.createDataFrame(rows, schema)


def skew_join(big: DataFrame, other: DataFrame, key: str, how: str = "inner",
              min_share: float | None = None) -> DataFrame:
    """``big.join(other, key, how)`` with ``big``'s hot keys spread over
    several tasks. ``how`` is inner, left, left_semi or left_anti."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = hot_keys(big, key, MIN_SHARE if min_share is None else min_share)
    return salted_join(big, other, key, how, hot)


def salted_join(big: DataFrame, other: DataFrame, key: str, how: str,
                hot: DataFrame | None) -> DataFrame:
    """The join of :func:`skew_join` for a hot-key list found beforehand
    (``hot_keys``); useful when the same large side is joined repeatedly."""
    if hot is None:
        return big.join(other, key, how)
    hot_small = F.broadcast(hot)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns], F.spark_partition_id()),
                  F.col(SPLITS))
    salted_big = (big.join(hot_small, key, "left")
                  .withColumn(SALT, F.when(F.col(SPLITS).isNull(), F.lit(0))
                              .otherwise(salt).cast("int"))
                  .drop(SPLITS))
    copies = F.when(F.col(SPLITS).isNull(), F.array(F.lit(0))) \
        .otherwise(F.sequence(F.lit(0), F.col(SPLITS) - 1))
    salted_other = (other.join(hot_small, key, "left")
                    .withColumn(SALT, F.explode(copies)).drop(SPLITS))
    return salted_big.join(salted_other, [key, SALT], how).drop(SALT)
