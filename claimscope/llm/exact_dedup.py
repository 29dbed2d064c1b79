"""Find documents with equal text, through an extendible-hash index.

Texts are equal when they are identical after each run of ASCII white space
became one space. The index is a table in the shared work folder with one row
per distinct text, in buckets of bounded size: a bucket holds a range of
64-bit keys, and one that is overfull is split by doubling the directory.
Texts whose keys collide form a chain in their bucket. Copies collapse before
any shuffle, so a text that makes up a third of all rows costs one row a task.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.stores import stored

BUCKET_ROWS = 1_000_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _hashed(docs: DataFrame, id_col: str, text_col: str, key_bits: int) -> DataFrame:
    text = F.regexp_replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), WHITE_SPACE, " ")
    return (docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
            .withColumn("key", F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits),
                                           64 - key_bits)))


def directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> tuple[int, dict[int, int]]:
    """Depth of the directory and the bucket of each of its slots, for the
    column ``key``. A slot is the leading ``depth`` bits of a key. A bucket
    starts as the whole key space; while one holds more than ``bucket_rows``
    rows it is split in two, and the directory doubles when a split needs a
    bit more than it has. Its size is in proportion to rows / ``bucket_rows``."""
    rows = keys.count()
    depth = 0
    while True:
        depth = min(62, max(depth + 3, (rows // bucket_rows).bit_length() + 2))
        slot = F.shiftrightunsigned("key", 64 - depth)
        counts = {r["slot"]: r["count"] for r in keys.groupBy(slot.alias("slot")).count().collect()}
        if depth == 62 or max(counts.values(), default=0) <= bucket_rows:
            break
    buckets, waiting = {}, [(0, 0, sorted(counts))]
    while waiting:
        first, bits, slots = waiting.pop()
        if bits < depth and sum(counts[s] for s in slots) > bucket_rows:
            half = first + (1 << (depth - bits - 1))
            waiting += [(first, bits + 1, [s for s in slots if s < half]),
                        (half, bits + 1, [s for s in slots if s >= half])]
        else:
            buckets.update(dict.fromkeys(slots, first))
    return depth, buckets


def build_index(entries: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The stored index of ``entries`` (id, row, key, text_sha256): one row per
    distinct text with bucket, key, place in the chain of its key, the row that
    stays and the number of copies. Tasks own ranges of buckets and keys."""
    spark = entries.sparkSession
    texts = stored(entries.groupBy("key", "text_sha256").agg(
        F.min(F.struct(F.col("id").isNull().alias("without"), "id", "row")).alias("least"),
        F.count("*").alias("group_size")), "dedup-texts")
    depth, buckets = directory(texts, bucket_rows)
    slots = spark.createDataFrame(sorted(buckets.items()), "slot long, bucket long")
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    return stored(
        texts.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(slots, "slot")
        .repartitionByRange("bucket", "key")
        .select("bucket", "key", F.row_number().over(chain).alias("place"), "text_sha256",
                F.col("least.id").alias("keep_id"), F.col("least.row").alias("keep_row"),
                "group_size"), "dedup-index")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_rows: int = BUCKET_ROWS, key_bits: int = 64) -> DataFrame:
    """(id_col, keep_id, group_size, kept, text_sha256) for every row of
    ``docs``: which row of its group of equal texts stays.

    The row with the smallest id stays; among repeated rows with that id, one
    of them. Null texts count as empty. Rows without an id stay only if no
    equal text has one. ``key_bits`` shortens the keys, which makes chains.
    Rows are grouped by key and SHA-256, and the bytes of all texts that share
    both are compared; should they ever differ, the job fails instead of
    merging them."""
    hashed = _hashed(docs, id_col, text_col, key_bits)
    entries = stored(hashed.select("id", F.monotonically_increasing_id().alias("row"), "key",
                                   F.sha2("text", 256).alias("text_sha256")), "dedup-entries")
    index = build_index(entries, bucket_rows)

    copied = index.where("group_size > 1").select("key", "text_sha256")
    compared = (hashed.join(copied.select("key").distinct(), "key", "left_semi")
                .select("key", F.sha2("text", 256).alias("text_sha256"), "text").distinct()
                .groupBy("key", "text_sha256").count().where("count > 1"))
    if not compared.isEmpty():
        raise ValueError("different texts share a key and a SHA-256 value")
    return (entries.join(index, ["key", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))
