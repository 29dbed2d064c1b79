"""Round trips through the library's sinks and sources.

Each query writes data derived from the tables to a fresh folder under the
session's work root, reads it back with the matching source and returns what
was read, so the result shows exactly what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators.words import word_count
from claimscope.plans.handoff import pack_transactions
from claimscope.queries.insurance import _summary
from claimscope.schemas import RAW_COLUMNS
from claimscope.session import fresh_dir
from claimscope.sources.csv import csv_scan_text, csv_sink
from claimscope.sources.sequencefile import sequencefile_scan, sequencefile_sink
from claimscope.sources.tables import load_clean, read_table
from claimscope.sources.text import text_scan, text_sink


def csv_sink_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers written as header CSV without quoting, then read back."""
    folder = fresh_dir(spark, "csv_sink")
    csv_sink(load_clean(spark, data_dir, "customers"), folder)
    return csv_scan_text(spark, folder, RAW_COLUMNS["customers"])


def text_sink_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus token counts written as ``word count`` lines, read back as lines."""
    folder = fresh_dir(spark, "text_sink")
    text_sink(word_count(read_table(spark, data_dir, "corpus_lines")), folder)
    return text_scan(spark, folder).withColumnRenamed("value", "line")


def sequencefile_sink_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed summary records written as a SequenceFile, read back by glob."""
    folder = fresh_dir(spark, "sequencefile")
    glob = sequencefile_sink(pack_transactions(_summary(spark, data_dir)), folder)
    return sequencefile_scan(spark, glob)
