"""Streaming jobs over a live feed of text lines.

The feed has ``event_id, client, sent_at, received_at, value``; rows arrive
in ``received_at`` order. A socket source delivers only the text, stamped
with its arrival time; a folder of Parquet or text files is the replayable
stand-in used for tests and backfills.

Batches are the 2-second slices of arrival time (``received_at``), aligned to
whole seconds since the epoch, so a batch's tokens are counted on their own
and the result does not depend on how micro-batches happened to be cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

from claimscope.functions.text import split_tokens
from claimscope.streaming.batch_tables import MERGE_EVERY, BatchTable

LINE_STREAM_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("client", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])

BATCH = "2 seconds"
RESEND_WINDOW = "4 minutes"
RESEND_SLIDE = "2 minutes"
RESEND_WATERMARK = "5 minutes"
LATE_AFTER_SECONDS = 300


def stream_lines(spark: SparkSession, source: str = "parquet", path: str | None = None,
                 host: str | None = None, port: int | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The line feed as an unbounded DataFrame.

    ``source='socket'`` reads ``host:port`` as a TCP client; each line gets
    ``received_at`` from the source and the other fields are null.
    ``source='parquet'`` reads files with the feed's schema under ``path``
    (a folder or glob), oldest first.
    """
    if source == "socket":
        raw = (spark.readStream.format("socket").option("host", host).option("port", port)
               .option("includeTimestamp", True).load())
        return raw.select(F.lit(None).cast("bigint").alias("event_id"),
                          F.lit(None).cast("string").alias("client"),
                          F.lit(None).cast("timestamp").alias("sent_at"),
                          F.col("timestamp").alias("received_at"), "value")
    reader = spark.readStream.schema(LINE_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_start(received_at: Column | str = "received_at") -> Column:
    return F.window(received_at, BATCH).start


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """Token counts per 2-second arrival batch: (batch_start, word, count)."""
    tokens = lines.select("received_at", F.explode(split_tokens("value")).alias("word"))
    return (tokens.groupBy(F.window("received_at", BATCH).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("batch_start"), "word", "count"))


def running_word_totals(lines: DataFrame) -> DataFrame:
    """Token totals across all batches so far: (word, count)."""
    tokens = lines.select(F.explode(split_tokens("value")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def resend_groups(lines: DataFrame) -> DataFrame:
    """Per event id and overlapping arrival window: first arrival, its value
    and the copies seen. Resends come within 120 seconds of the first copy, so
    some window of 4 minutes sliding by 2 holds every copy of an event; the
    watermark lets old windows leave the state."""
    windows = F.window("received_at", RESEND_WINDOW, RESEND_SLIDE)
    return (lines.withWatermark("received_at", RESEND_WATERMARK)
            .groupBy("event_id", windows.alias("w"))
            .agg(F.min("received_at").alias("received_at"),
                 F.min_by("value", "received_at").alias("value"),
                 F.count(F.lit(1)).alias("copies"))
            .select("event_id", F.col("w.start").alias("window_start"), "received_at",
                    "value", "copies"))


def late_line_stats(lines: DataFrame) -> DataFrame:
    """Per client with dated lines: dated, late (> 5 minutes in transit) and
    the largest delay in whole seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("sent_at")
    dated = lines.where(F.col("sent_at").isNotNull()).select("client", delay_us.alias("d"))
    return dated.groupBy("client").agg(
        F.count(F.lit(1)).alias("dated"),
        F.count_if(F.col("d") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        F.max(F.floor(F.col("d") / 1_000_000)).cast("bigint").alias("max_delay_seconds"))


def event_time_word_windows(lines: DataFrame, window: str = "1 minute",
                            watermark: str = "10 minutes") -> DataFrame:
    """Token counts per window of *sent* time; lines arriving after the
    watermark has passed their window are dropped."""
    tokens = (lines.where(F.col("sent_at").isNotNull())
              .withWatermark("sent_at", watermark)
              .select("sent_at", F.explode(split_tokens("value")).alias("word")))
    return (tokens.groupBy(F.window("sent_at", window).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_start", "word").agg(F.sum("count").alias("count"), F.max("batch_id").alias("batch_id"))


def _newest(rows: DataFrame) -> DataFrame:
    last = F.max("batch_id").over(Window.partitionBy("batch_start"))
    return rows.withColumn("last", last).where("batch_id = last").drop("last")


def batch_count_table(sink_dir: str, merge_every: int = MERGE_EVERY) -> BatchTable:
    return BatchTable(f"{sink_dir.rstrip('/')}/counts", "batch_start timestamp, word string, count long",
                      "batch_start", _summed, merge_every)


def batch_preview_table(sink_dir: str, merge_every: int = MERGE_EVERY) -> BatchTable:
    return BatchTable(f"{sink_dir.rstrip('/')}/previews", "batch_start timestamp, rank int, word string, count long",
                      "batch_start", _newest, merge_every)


def _start(lines: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str,
           available_now: bool, processing_time: str) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_word_count(lines: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = False,
                      processing_time: str = BATCH, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the per-batch token count of a live feed: counts restart in every
    2-second arrival batch. Every micro-batch is counted on its own and added to
    the table under ``sink_dir`` that :func:`read_batch_word_counts` reads. So no
    state is kept, and a line counts however late it is delivered."""
    table = batch_count_table(sink_dir, merge_every)
    return _start(lines, lambda batch, batch_id: table.add(batch_word_counts(batch), batch_id),
                  checkpoint_dir, available_now, processing_time)


def read_batch_word_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current (batch_start, word, count) rows of :func:`stream_word_count`."""
    return batch_count_table(sink_dir).read(spark).drop("batch_id")


def start_batch_preview(lines: DataFrame, sink_dir: str, checkpoint_dir: str, n: int = 10,
                        show: bool = True, available_now: bool = False, processing_time: str = BATCH,
                        merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Live preview: count tokens as :func:`stream_word_count` does, and print
    and store the ``n`` most frequent ones of every 2-second batch that got lines.

    When a line is delivered late, the preview of its batch is made again from
    all lines delivered so far. :func:`read_batch_preview` gives the newest
    preview of each batch."""
    counts, previews = batch_count_table(sink_dir, merge_every), batch_preview_table(sink_dir, merge_every)

    def preview(batch: DataFrame, batch_id: int) -> None:
        counts.add(batch_word_counts(batch), batch_id)
        touched = batch.select(batch_start().alias("batch_start")).distinct()
        days = [row[0] for row in touched.select(F.to_date("batch_start")).distinct().collect()]
        now = counts.read(batch.sparkSession, days).join(touched, "batch_start", "left_semi")
        top = top_per_batch(now, n)
        previews.add(top, batch_id)
        if show:
            top.orderBy("batch_start", "rank").show(truncate=False)

    return _start(lines, preview, checkpoint_dir, available_now, processing_time)


def read_batch_preview(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest (batch_start, rank, word, count) rows of :func:`start_batch_preview`."""
    return batch_preview_table(sink_dir).read(spark).drop("batch_id")


def stream_preview(counts: DataFrame, n: int = 10, show: bool = False) -> DataFrame:
    """The ``n`` most frequent tokens per batch (see :func:`top_per_batch`);
    with ``show`` the preview is also printed, batch by batch."""
    top = top_per_batch(counts, n)
    if show:
        top.orderBy("batch_start", "rank").show(truncate=False)
    return top


def top_per_batch(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent tokens of each batch, ties by ascending code
    point, ranked 1..n."""
    order = Window.partitionBy("batch_start").orderBy(F.desc("count"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n).select("batch_start", "rank", "word", "count"))

