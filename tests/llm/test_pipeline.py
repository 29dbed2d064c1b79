"""The stages from raw documents to packed sequences, on a small corpus with odd rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import scale_dir


def test_stages_on_odd_rows_and_clashing_columns(spark):
    folder = tempfile.mkdtemp(prefix="claimscope-corpus-")
    docs = spark.read.parquet(f"{scale_dir('sf0.001')}/documents.parquet")
    # Made-up odd rows: repeated ones, one with a null id, and one with nulls everywhere.
    good = spark.read.parquet(f"{scale_dir('sf0.001')}/labels.parquet").where("quality = 1")
    some = docs.join(good, "doc_id", "left_semi").orderBy("doc_id").limit(3)
    odd = some.unionByName(some.limit(1).withColumn("doc_id", F.lit(None).cast("long"))).unionByName(
        spark.createDataFrame([(None,) * len(docs.columns)], docs.schema))
    clashes = {name: F.lit(7) for name in ("copies", "pass", "goodness", "times", "turn", "id", "tokens")}
    docs.unionByName(odd).withColumns(clashes).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{scale_dir('sf0.001')}/labels.parquet").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if number < 4:
            assert docs.columns == columns
            assert docs.where("copies = 7 and pass = 7 and goodness = 7").count() == docs.count() > 0
        if number in (1, 2):
            ids = [r["doc_id"] for r in docs.where("doc_id is not null").select("doc_id").collect()]
            assert len(ids) == len(set(ids)) < before
            assert {r["doc_id"] for r in some.collect()} & set(ids)
    assert docs.count() > 0


def test_stages_without_documents(spark):
    folder = scale_dir("sf0.001")
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, folder).count() == 0
