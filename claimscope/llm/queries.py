"""The text operators applied to whole tables of a folder.

Each function takes a SparkSession and the folder holding
``<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import (exact_dedup, hidden_markov, jaccard, line_quality, mixing, packing,
                            source_divergence, substrings, top_k, toxicity, warc)
from claimscope.llm.words import id_and_bytes


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.equal_texts(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of
    each piece's token ids."""
    pieces = packing.packed_pieces(_table(spark, folder, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is read when no source may repeat more than
    twice and sources are otherwise as equal as possible."""
    return mixing.mixture(_table(spark, folder, "documents"), max_repeats=2.0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard.similar_groups(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one already holds in passages
    of 13 words or more, and the SHA-256 value of what is left."""
    kept = substrings.without_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all other vectors, for every fiftieth vector."""
    vectors = top_k.scaled(_table(spark, folder, "embeddings"))
    return top_k.nearest(vectors, vectors.where("id % 50 = 0"), k=5)


def _held_out(parts: int, part: int):
    """Whether a document is kept from training, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(id, text, label) of at most ``rows`` documents that ``labels`` marks 0
    or 1. As their number is bounded, the labels travel and the texts do not."""
    chosen = (labels.select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
              .where("label in (0, 1)").orderBy(F.xxhash64("id", F.lit(1))).limit(rows))
    return id_and_bytes(docs, "doc_id", "text").join(F.broadcast(chosen), "id")


def _labelled(spark: SparkSession, folder: str, label: str, held_out, rows: int) -> DataFrame:
    return labelled_texts(_table(spark, folder, "documents"),
                          _table(spark, folder, "labels").where(~held_out), label, rows)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter is held out from training."""
    held_out = _held_out(4, 2)
    scores = toxicity.toxicity(_table(spark, folder, "documents"),
                               _labelled(spark, folder, "toxic", held_out, toxicity.TRAINING_ROWS))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good the lines of each document are; a third is held out from training."""
    held_out = _held_out(3, 1)
    scores = line_quality.quality(_table(spark, folder, "documents").select("doc_id", "text"),
                                  _labelled(spark, folder, "quality", held_out,
                                            line_quality.TRAINING_ROWS))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document under a hidden Markov model; a fifth is
    held out from training."""
    held_out = _held_out(5, 1)
    scores = hidden_markov.text_scores(_table(spark, folder, "documents"), learn=~held_out)
    return scores.withColumn("held_out", held_out)


def source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their terms, and the
    terms that tell each source from its language."""
    return source_divergence.divergence(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold: the payload of each page, in full or
    by reference to an equal one."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    index = warc.capture_index(warc.read_archives(spark, *archives))
    return index.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
