"""Salted joins return exactly what plain joins return, and spread a key
holding a third of the rows over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimscope.operators.skew import hot_keys, skew_join


def skewed(spark, n=60000):
    big = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("K"), (F.col("id") % 500).cast("string"))).alias("k"),
        F.col("id").alias("v"),
        F.when(F.col("id") % 7 == 0, F.lit("same")).otherwise(F.lit("x")).alias("tag"))
    # Exact copies of one row, also on the hot key.
    copies = spark.range(2000).select(F.lit("HOT").alias("k"), F.lit(-1).cast("long").alias("v"),
                                      F.lit("copy").alias("tag"))
    other = spark.range(400).select(
        F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"),
        (F.col("id") * 10).alias("w"))
    other = other.unionByName(spark.createDataFrame([("HOT", 1), ("HOT", 2)], "k string, w long"))
    # Odd rows: null keys on both sides, which must never match.
    nulls = spark.createDataFrame([(None, 1, "n"), (None, 2, "n")], "k string, v long, tag string")
    other = other.unionByName(spark.createDataFrame([(None, 7)], "k string, w long"))
    return big.unionByName(copies).unionByName(nulls).repartition(8), other


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hot_keys_are_bounded_and_found(spark):
    big, _ = skewed(spark)
    hot = {r.k: r._splits for r in hot_keys(big, "k", min_share=0.01, sample_fraction=0.2)
           .collect()}
    assert "HOT" in hot and hot["HOT"] > 1 and len(hot) <= 100


def test_salted_joins_equal_plain_joins(spark):
    big, other = skewed(spark)
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = skew_join(big, other, "k", how, min_share=0.01)
        plain = big.join(other, "k", how)
        assert rows(salted.select(*plain.columns)) == rows(plain), how


def test_hot_key_spreads_over_tasks(spark):
    # Plan as for large inputs: shuffled joins, partitions kept as planned.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        big, other = skewed(spark)
        joined = skew_join(big, other, "k", "inner", min_share=0.01)
        hot_parts = (joined.where(F.col("k") == "HOT")
                     .select(F.spark_partition_id().alias("p")).distinct().count())
        plain = big.join(other, "k", "inner")
        plain_parts = (plain.where(F.col("k") == "HOT")
                       .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain_parts == 1 and hot_parts > 1
