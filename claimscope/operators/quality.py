"""Data-quality views over the raw insurance tables: unknown references,
repeated keys, and the raw payment status values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions.payments import is_invalid_payment


def _empty(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == F.lit("")


def link_check(rows: DataFrame, ref: str, keys: DataFrame, key: str,
                    table_name: str) -> DataFrame:
    """One row: table_name, rows, missing_ref (null or empty reference) and
    orphans (non-empty reference matching no key). Rows are counted per
    reference before the join, so a reference of many rows is one row in it."""
    known = keys.select(F.col(key).alias("_ref")).distinct().withColumn("_known", F.lit(True))
    counts = rows.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(known, "_ref", "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
    return joined.agg(
        F.lit(table_name).alias("table_name"),
        total(F.lit(True)).alias("rows"),
        total(_empty(F.col("_ref"))).alias("missing_ref"),
        total(~_empty(F.col("_ref")) & F.col("_known").isNull()).alias("orphans"))


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Unknown-reference counts for policies (to customers) and for claims,
    complaints and payments (to policies)."""
    checks = [link_check(tables["policies"], "customerid", tables["customers"],
                              "customerid", "policies")]
    for name in ("claims", "complaints", "payments"):
        checks.append(link_check(tables[name], "policyid", tables["policies"],
                                      "policyid", name))
    return reduce(DataFrame.unionByName, checks)


def duplicate_keys(rows: DataFrame, table_name: str) -> DataFrame:
    """Key values (first column) on two or more rows, with the number of rows
    and of distinct full rows among them.

    Two aggregations: full rows are first collapsed to counts (combined
    map-side), then grouped by key, so a key shared by a huge number of
    identical rows costs one row per partition in the shuffle.
    """
    key = rows.columns[0]
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"),
                    "rows", "versions"))


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [duplicate_keys(df, name) for name, df in tables.items()])


def payment_status_profile(payments: DataFrame) -> DataFrame:
    """Each raw status value with its payment count and whether it is invalid."""
    return (payments.groupBy("status").agg(F.count(F.lit(1)).alias("payments"))
            .withColumn("invalid", is_invalid_payment("status")))
