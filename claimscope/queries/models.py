"""Learned views: complaint topics and payment-default predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import models
from claimscope.sources.tables import load_clean

DEFAULT_CUTOFF = "2024-01-01"


def complaint_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.complaint_topics(load_clean(spark, data_dir, "complaints"))


def payment_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy with its predicted default probability, its label and
    whether it was held out; the held-out AUC is attached as a column."""
    from pyspark.sql import functions as F
    predictions, auc = models.payment_default_model(
        load_clean(spark, data_dir, "policies"), load_clean(spark, data_dir, "payments"),
        load_clean(spark, data_dir, "claims"), load_clean(spark, data_dir, "complaints"),
        DEFAULT_CUTOFF)
    return predictions.withColumn("held_out_auc", F.lit(float(auc)))


def claim_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming claims (dated from the cut-off on) scored against the profile
    of earlier claims; higher scores are more unusual."""
    features = models.claim_features(load_clean(spark, data_dir, "claims"),
                                     load_clean(spark, data_dir, "policies"),
                                     load_clean(spark, data_dir, "complaints"),
                                     load_clean(spark, data_dir, "payments"))
    return models.claim_anomaly_scores(features, DEFAULT_CUTOFF)
