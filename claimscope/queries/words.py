"""Queries over a text corpus table (``corpus_lines``: line_id, file_name,
value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import words
from claimscope.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each corpus line, with its 0-based position."""
    return words.tokenize(_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over the whole corpus."""
    return words.word_count(_lines(spark, data_dir))


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact number of distinct tokens of the corpus."""
    return words.distinct_word_count(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent tokens, ties by ascending code point."""
    return words.top_words(_lines(spark, data_dir), k=100)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens."""
    return words.approx_distinct_words(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens above 1% of all tokens, with Misra-Gries count estimates."""
    return words.approx_top_words(_lines(spark, data_dir))
