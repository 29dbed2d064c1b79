"""Word statistics batch job: count every token of a text corpus, write the
counts as ``word count`` text lines and report the distinct token count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators.words import word_count, word_index
from claimscope.sources.text import read_word_count_lines, text_scan, text_sink


@dataclass(frozen=True)
class WordStatistics:
    counts_path: str
    distinct_words: int


def word_statistics_job(spark: SparkSession, corpus_path: str, out_dir: str,
                        mode: str = "overwrite") -> WordStatistics:
    """Count tokens of the text files at ``corpus_path`` into ``<out_dir>/counts``.

    The distinct token count is the number of written lines, taken from the
    written output rather than by recounting the corpus.
    """
    path = f"{out_dir.rstrip('/')}/counts"
    text_sink(word_count(text_scan(spark, corpus_path)), path, mode=mode)
    distinct = text_scan(spark, path).count()
    return WordStatistics(path, distinct)


def read_counts(spark: SparkSession, stats: WordStatistics) -> DataFrame:
    return read_word_count_lines(spark, stats.counts_path)


def word_index_job(lines: DataFrame, out_dir: str, mode: str = "overwrite") -> str:
    """Write the index of ``lines`` by word and file to ``<out_dir>/index``;
    return that path."""
    path = f"{out_dir.rstrip('/')}/index"
    word_index(lines).write.mode(mode).parquet(path)
    return path
