"""The packed summary record handed from the summary job to the risk job.

A record is ``policyid;customerid;claim_count;complaint_count;payment_state``
with counts in decimal and a null field written as the text ``None``; it is
stored as a SequenceFile key with the integer value 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.schemas import SUMMARY_SCHEMA

NULL_TEXT = "None"
SEPARATOR = ";"


def _field(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT))


def pack_transactions(summary: DataFrame) -> DataFrame:
    """Summary rows to ``(key string, value int)`` records."""
    key = F.concat_ws(SEPARATOR, *[_field(f.name) for f in SUMMARY_SCHEMA.fields])
    return summary.select(key.alias("key"), F.lit(1).alias("value"))


def unpack_transactions(records: DataFrame, key: str = "key") -> DataFrame:
    """Packed records back to typed summary rows; ``None`` becomes null."""
    parts = F.split(F.col(key), SEPARATOR, -1)

    def part(i: int) -> Column:
        text = F.get(parts, i)
        return F.when(text != F.lit(NULL_TEXT), text)

    return records.select(
        part(0).alias("policyid"),
        part(1).alias("customerid"),
        part(2).cast("bigint").alias("claim_count"),
        part(3).cast("bigint").alias("complaint_count"),
        part(4).alias("payment_state"))
