"""Token statistics over text lines.

Lines are split at every single space (see ``functions.text``); the empty
token counts. Exact counts use Spark's partial + final hash aggregation, so a
very frequent token is combined map-side before the shuffle. The approximate
variants bound their error: HyperLogLog++ for the number of distinct tokens,
and a mergeable Misra-Gries summary for heavy hitters, which ships at most
``capacity`` counters per input partition instead of its whole vocabulary
(computed with Arrow kernels inside ``mapInArrow``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.text import split_tokens


def tokenize(lines: DataFrame, column: str = "value", id_column: str = "line_id") -> DataFrame:
    """One row per token: line id, 0-based position and the token."""
    return lines.select(F.col(id_column).alias("line_id"),
                        F.posexplode(split_tokens(column)).alias("position", "word"))


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    return lines.select(F.explode(split_tokens(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per distinct token with its number of occurrences."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_index(lines: DataFrame, column: str = "value", file_column: str = "file_name") -> DataFrame:
    """One row per token and file that holds it: how often it occurs there, how
    many files hold it, and its weight, which is 0 for a token of every file.

    Tokens are counted per file first, so the most frequent one brings no more
    than a row a file to the join."""
    counts = (lines.select(F.col(file_column).alias("file_name"), F.explode(split_tokens(column)).alias("word"))
              .groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.agg(F.count_distinct(file_column).alias("total"))
    return (counts.join(spread, "word").join(F.broadcast(total))
            .select("word", "file_name", "count", "files",
                    (F.col("count") * F.ln(F.col("total") / F.col("files"))).alias("weight")))


def distinct_word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row: the exact number of distinct tokens."""
    return tokens(lines, column).agg(F.count_distinct("word").alias("distinct_words"))


def top_words(lines: DataFrame, k: int = 100, column: str = "value") -> DataFrame:
    """The ``k`` most frequent tokens, ties by ascending code point, ranked 1..k.

    The ordering with a limit plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition.
    """
    ordered = word_count(lines, column).orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return ordered.select(rank.cast("int").alias("rank"), "word", "count")


def approx_distinct_words(lines: DataFrame, column: str = "value",
                          relative_sd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct token count."""
    return tokens(lines, column).agg(
        F.approx_count_distinct("word", rsd=relative_sd).cast("bigint")
        .alias("distinct_words_estimate"))


def _partition_summary(capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches of lines.

    Splitting, counting and merging run in Arrow's vectorized kernels. The
    function is self-contained (no module-level helpers), so it ships to the
    Python workers by value and needs only pyarrow there.
    """
    def compress(counts: pa.Table) -> pa.Table:
        # Merge step: subtract the (capacity+1)-th largest count, keep positives.
        if counts.num_rows <= capacity:
            return counts
        top = pc.select_k_unstable(counts, k=capacity + 1,
                                   sort_keys=[("count", "descending")])
        cut = pc.min(pc.take(counts.column("count"), top))
        kept = counts.filter(pc.greater(counts.column("count"), cut))
        return kept.set_column(1, "count", pc.subtract(kept.column("count"), cut))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.table({"word": pa.array([], pa.string()), "count": pa.array([], pa.int64())})
        total = 0
        for batch in batches:
            lines = pc.drop_null(batch.column(0))
            words = pc.list_flatten(pc.split_pattern(lines, " "))
            total += len(words)
            found = pc.value_counts(words)
            batch_counts = pa.table({"word": found.field("values"),
                                     "count": found.field("counts").cast(pa.int64())})
            merged = pa.concat_tables([counts, batch_counts]).group_by("word").aggregate(
                [("count", "sum")])
            counts = pa.table({"word": merged.column("word"),
                               "count": merged.column("count_sum")})
            if counts.num_rows > 8 * capacity:
                counts = compress(counts)
        counts = compress(counts)
        marker = pa.table({"word": pa.array([None], pa.string()),
                           "count": pa.array([total], pa.int64())})
        yield from pa.concat_tables([counts, marker]).to_batches()
    return summarize


def approx_top_words(lines: DataFrame, column: str = "value", support: float = 0.01,
                     capacity: int = 2000) -> DataFrame:
    """Tokens whose share of all tokens may exceed ``support``, with estimates.

    Each partition keeps a Misra-Gries summary of ``capacity`` counters; the
    summaries are summed per token. Every estimate is at most the true count
    and at least the true count minus ``N / (capacity + 1)`` (N = all tokens),
    so reporting estimates >= ``N * support - N / (capacity + 1)`` returns
    every token above the support and nothing far below it.
    """
    summaries = lines.select(F.col(column).alias("value")).mapInArrow(
        _partition_summary(capacity), "word string, count long")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count_estimate"))
    n = merged.where(F.col("word").isNull()).select(F.sum("count_estimate")).scalar()
    cut = n * F.lit(support) - n / F.lit(capacity + 1)
    return (merged.where(F.col("word").isNotNull() & (F.col("count_estimate") >= cut))
            .select("word", F.col("count_estimate").cast("bigint").alias("count_estimate")))


def phrase_index(lines: DataFrame) -> DataFrame:
    """(first_word, second_word, count, strength) for neighbouring words of a line
    (column ``value``) that come together more often than by chance.

    Words are parted by spaces. With N pairs in all, a pair is expected f * s / N
    times, where f pairs start with its first word and s end with its second.
    ``strength`` is the pair's log-likelihood gain, count * ln(count * N / (f * s)).
    Totals are taken from the counted pairs, so a frequent word costs its
    neighbours, not its occurrences."""
    words = lines.select(F.array_remove(F.split("value", " "), "").alias("words")).where("size(words) > 1")
    pairs = words.select(F.expr("inline(arrays_zip(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1)))"))
    counts = (pairs.toDF("first_word", "second_word").groupBy("first_word", "second_word")
              .agg(F.count("*").alias("count")))
    total = counts.agg(F.sum("count").cast("decimal(19,0)").alias("total"))
    summed = counts.withColumns({name: F.sum("count").over(Window.partitionBy(word)).cast("decimal(19,0)")
                                 for name, word in (("starts", "first_word"), ("ends", "second_word"))})
    together = F.col("count").cast("decimal(19,0)") * F.col("total")
    by_chance = F.col("starts") * F.col("ends")
    return summed.crossJoin(F.broadcast(total)).where(together > by_chance).select(
        "first_word", "second_word", "count",
        (F.col("count") * F.log(together.cast("double") / by_chance.cast("double"))).alias("strength"))
