"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns a DataFrame,
which is written to Parquet and read again before the next one starts. Columns
of any name are carried along. ``doc_id`` names a document: rows that share one
are kept or dropped together, and rows without one are judged by their quality
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import exact_dedup, jaccard, line_quality, mixing, packing, queries
from claimscope.llm.stores import stored


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose id is not among ``ids``, joined the same way at every size."""
    return docs.join(ids.select("doc_id").hint("merge"), "doc_id", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad, judged line by line. The
    labels of documents still present train the classifier."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labelled = queries.labelled_texts(docs, labels, "quality", line_quality.TRAINING_ROWS)
    goodness = unused(docs, "goodness")
    judged = line_quality.quality(docs, labelled, score_col=goodness)
    return judged.where(F.col(goodness) >= 0.5).select(docs.columns)


def keep_first_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one of repeated rows."""
    gone = stored(exact_dedup.equal_texts(docs).where("not kept").select("doc_id", "keep_id"),
                  "copied-documents")
    again = gone.where("doc_id = keep_id").select("doc_id").distinct()
    docs = without(docs, gone.where("doc_id <> keep_id"))
    if again.isEmpty():
        return docs
    return without(docs, again).unionByName(
        docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar shingles."""
    gone = jaccard.similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return without(docs, stored(gone, "similar-documents"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources reads them: at most twice,
    with sources otherwise as equal as possible."""
    times, turn = unused(docs, "times"), unused(docs, "turn")
    copies = mixing.mixture(docs, max_repeats=2.0).where("copies <> 1")
    copies = copies.groupBy("doc_id").agg(F.max("copies").alias(times))
    dealt = docs.join(stored(copies, "mixed-documents").hint("merge"), "doc_id", "left")
    turns = F.sequence(F.lit(1), F.coalesce(times, F.lit(1)))
    return (dealt.where(F.coalesce(times, F.lit(1)) > 0)
            .select(*docs.columns, F.explode(turns).alias(turn)).drop(turn))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens, with token ids."""
    return packing.packed_pieces(docs, queries.word_tokenizer())


STAGES = [
    ("keep good documents", keep_good),
    ("keep one of equal texts", keep_first_of_equal),
    ("keep one of similar texts", keep_first_of_similar),
    ("mix sources", mix_sources),
    ("pack into sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
