"""Plain-text lines in, ``word count`` lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row (``value``) per line of the text files under ``path`` (a file,
    folder or glob). Lines are kept exactly: spaces, tabs, empty lines and
    Unicode form survive; only the line separator is removed."""
    return spark.read.option("lineSep", line_sep).text(path).select("value")


def text_sink(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(word, count)`` rows as text part files, one ``word count`` line
    each. A token never holds a space, so every line splits back at its last
    space."""
    line = F.concat_ws(" ", F.col("word"), F.col("count").cast("string"))
    counts.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_word_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word count`` lines back into ``(word, count)``."""
    lines = text_scan(spark, path)
    cut = F.length("value") - F.locate(" ", F.reverse(F.col("value"))) + 1
    return lines.select(F.substring("value", F.lit(1), cut - 1).alias("word"),
                        F.substring("value", cut + 1, F.lit(1 << 30)).cast("bigint").alias("count"))
