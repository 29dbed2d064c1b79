"""Learned views of the insurance tables, built with Spark ML.

* Complaint topics: descriptions are tokenized, all their words hashed to
  features and grouped by k-means, so complaints can be routed without labels.
* Payment default: per policy, features from its history before a cut-off
  date predict whether it has an invalid payment on or after the cut-off.
  Policies are split into training and held-out sets by a hash of the id, so
  the split is repeatable and independent of partitioning.

All stages are distributed estimators and transformers; nothing is collected
beyond the fitted model parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import (HashingTF, Normalizer, RegexTokenizer, StopWordsRemover,
                                VectorAssembler)
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.parse import parse_date, parse_int, parse_long
from claimscope.functions.payments import is_invalid_payment
from claimscope.session import stored

TOPICS = 8
TEXT_FEATURES = 1 << 16


def complaint_topics(complaints: DataFrame, k: int = TOPICS, seed: int = 7,
                     max_iter: int = 30, restarts: int = 5) -> DataFrame:
    """compliantid, policyid, topic (0..k-1; null for a description without
    words other than stop words).

    Every word counts, and all count alike: with more weight on rare words, those
    in free-text tails would dominate the distances between complaints about the
    same subject. k-means is fitted from ``restarts`` seeds and the fit with the
    lowest cost is kept.
    """
    docs = complaints.select("compliantid", "policyid",
                             F.coalesce(F.col("description"), F.lit("")).alias("text"))
    featurized = PipelineModel([
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True, minTokenLength=2),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", binary=True, numFeatures=TEXT_FEATURES),
        Normalizer(inputCol="tf", outputCol="features"),
    ]).transform(docs).withColumn("has_words", F.size("terms") > 0)
    features = featurized.where("has_words").select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = [KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed + i,
                       maxIter=max_iter).fit(features) for i in range(restarts)]
    finally:
        features.unpersist()
    best = min(fits, key=lambda m: m.summary.trainingCost)
    return best.transform(featurized).select(
        "compliantid", "policyid", F.when(F.col("has_words"), F.col("topic")).cast("int").alias("topic"))


def payment_history_features(policies: DataFrame, payments: DataFrame, claims: DataFrame,
                             complaints: DataFrame, cutoff: str) -> DataFrame:
    """One row per policyid of ``policies`` with payment history before
    ``cutoff`` and the label: any invalid payment on or after it, null for a
    policy without later payments."""
    cut = F.to_date(F.lit(cutoff))
    pay = payments.select("policyid", parse_date("datetime").alias("d"),
                          is_invalid_payment("status").alias("bad")).where(F.col("d").isNotNull())
    before, after = F.col("d") < cut, F.col("d") >= cut
    history = pay.groupBy("policyid").agg(
        F.count_if(before).alias("payments"),
        F.count_if(before & F.col("bad")).alias("invalid"),
        F.max(F.when(before & F.col("bad"), F.col("d"))).alias("last_invalid"),
        F.max(F.when(after, F.col("bad").cast("int"))).alias("label"))
    claims_before = (claims.where(parse_date("datetime") < cut)
                     .groupBy("policyid").agg(F.count(F.lit(1)).alias("claims")))
    complaints_before = (complaints.where(parse_date("datetime") < cut)
                         .groupBy("policyid").agg(F.count(F.lit(1)).alias("complaints")))
    terms = (policies.select("policyid", parse_long("avgclaimamount").alias("amount"),
                             parse_long("premium").alias("premium"),
                             parse_int("tenure").alias("tenure"))
             .groupBy("policyid").agg(F.max("amount").alias("amount"),
                                      F.max("premium").alias("premium"),
                                      F.max("tenure").alias("tenure")))
    rows = (terms.where(F.col("policyid").isNotNull())
            .join(history, "policyid", "left")
            .join(claims_before, "policyid", "left")
            .join(complaints_before, "policyid", "left"))
    return rows.select(
        "policyid", F.col("label").cast("double").alias("label"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("double").alias("payments"),
        F.coalesce(F.col("invalid"), F.lit(0)).cast("double").alias("invalid"),
        F.coalesce(F.try_divide("invalid", "payments"), F.lit(0.0)).alias("invalid_share"),
        F.coalesce(F.datediff(cut, F.col("last_invalid")), F.lit(10000)).cast("double")
        .alias("days_since_invalid"),
        F.coalesce(F.col("claims"), F.lit(0)).cast("double").alias("claims"),
        F.coalesce(F.col("complaints"), F.lit(0)).cast("double").alias("complaints"),
        F.coalesce(F.log1p(F.greatest(F.col("amount"), F.lit(0))), F.lit(0.0)).alias("log_amount"),
        F.coalesce(F.log1p(F.greatest(F.col("premium"), F.lit(0))), F.lit(0.0)).alias("log_premium"),
        F.coalesce(F.col("tenure"), F.lit(0)).cast("double").alias("tenure"))


FEATURES = ["payments", "invalid", "invalid_share", "days_since_invalid", "claims", "complaints",
            "log_amount", "log_premium", "tenure"]


def held_out(policyid, share: float = 0.2, seed: int = 11):
    h = F.pmod(F.xxhash64(F.lit(seed), policyid), F.lit(1000))
    return h < F.lit(int(share * 1000))


def payment_default_model(policies: DataFrame, payments: DataFrame, claims: DataFrame,
                          complaints: DataFrame, cutoff: str = "2024-01-01",
                          reg_param: float = 0.01) -> tuple[DataFrame, float]:
    """Fit on the training policies; return a prediction for every policy
    (policyid, label, held_out, default_probability, predicted) and the AUC on
    the held-out ones. Policies without later payments have a null label and
    are neither trained on nor judged."""
    rows = payment_history_features(policies, payments, claims, complaints, cutoff) \
        .withColumn("held_out", held_out(F.col("policyid")))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(regParam=reg_param, maxIter=50)]) \
        .fit(rows.where("not held_out and label is not null"))
    scored = model.transform(rows)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        scored.where("held_out and label is not null"))
    out = scored.select("policyid", F.col("label").cast("int").alias("label"), "held_out",
                        F.get(vector_to_array("probability"), 1)
                        .alias("default_probability"),
                        F.col("prediction").cast("int").alias("predicted"))
    return out, auc


SCORE_STEPS = 1000
CLAIM_FEATURES = ["days_from_start", "days_to_report", "no_police_report", "policy_claims",
                  "policy_complaints", "policy_rejected", "invalid_share", "log_amount"]


def policy_history(claims: DataFrame, complaints: DataFrame, payments: DataFrame) -> DataFrame:
    """Per policyid and day with an event: how many claims, complaints, rejected
    complaints, payments and invalid payments came on earlier days.

    Events are counted per day before they are ordered, so a policy with very
    many events costs one row a day. Undated events count towards no day; they
    share one row with an empty history."""
    counts = ("policy_claims", "policy_complaints", "policy_rejected", "payments", "invalid")

    def events(table: DataFrame, **found) -> DataFrame:
        return table.select("policyid", parse_date("datetime").alias("day"),
                            *(F.coalesce(found.get(c, F.lit(False)), F.lit(False)).alias(c) for c in counts))

    every = (events(claims, policy_claims=F.lit(True))
             .unionByName(events(complaints, policy_complaints=F.lit(True),
                                 policy_rejected=F.lower(F.trim("status")) == "rejected"))
             .unionByName(events(payments, payments=F.lit(True), invalid=is_invalid_payment("status"))))
    daily = every.groupBy("policyid", "day").agg(
        *(F.count_if(F.col(c) & F.col("day").isNotNull()).alias(c) for c in counts))
    earlier = (Window.partitionBy("policyid").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    return daily.where("policyid is not null").select(
        "policyid", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in counts))


def claim_features(claims: DataFrame, policies: DataFrame, complaints: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """Per claim row: red-flag features from the claim, its policy and what was
    known of the policy before the claim's date.

    Terms and history are merged per policy and day first, so claims are joined
    once, on a key that spreads the claims of one policy over its days.
    """
    from claimscope.operators.reports import file_date
    terms = (policies.select("policyid", parse_date("date").alias("start"),
                             parse_long("avgclaimamount").alias("amount"))
             .groupBy("policyid").agg(F.min("start").alias("start"), F.max("amount").alias("amount")))
    known = (policy_history(claims, complaints, payments).join(terms, "policyid", "left")
             .withColumnsRenamed({"policyid": "_policyid", "day": "_day"}))
    base = claims.select("claimid", "policyid", parse_date("datetime").alias("claim_date"),
                         file_date(F.col("source_file")).alias("reported"),
                         F.lower(F.trim("policyFIR")).alias("fir"))
    rows = base.join(known, (F.col("policyid") == F.col("_policyid"))
                     & F.col("claim_date").eqNullSafe(F.col("_day")), "left")
    return rows.select(
        "claimid", "policyid", "claim_date",
        F.coalesce(F.datediff("claim_date", "start"), F.lit(0)).cast("double").alias("days_from_start"),
        F.coalesce(F.datediff("reported", "claim_date"), F.lit(0)).cast("double").alias("days_to_report"),
        F.coalesce((F.col("fir") == "no").cast("double"), F.lit(0.0)).alias("no_police_report"),
        F.coalesce("policy_claims", F.lit(0)).cast("double").alias("policy_claims"),
        F.coalesce("policy_complaints", F.lit(0)).cast("double").alias("policy_complaints"),
        F.coalesce("policy_rejected", F.lit(0)).cast("double").alias("policy_rejected"),
        F.coalesce(F.try_divide("invalid", "payments"), F.lit(0.0)).alias("invalid_share"),
        F.coalesce(F.log1p(F.greatest(F.col("amount"), F.lit(0))), F.lit(0.0)).alias("log_amount"))


def standardiser(history: DataFrame, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Adds ``features``: ``columns`` less their mean in ``history``, in standard
    deviations. A column that never varied there counts in its own units, so a
    first departure from it still shows."""
    found = history.agg(*(F.avg(c).alias(f"mean_{c}") for c in columns),
                        *(F.stddev(c).alias(f"spread_{c}") for c in columns)).first()

    def scaled(c: str):
        spread = found[f"spread_{c}"] or 0.0
        return (F.col(c) - F.lit(found[f"mean_{c}"] or 0.0)) / F.lit(spread if spread > 1e-9 else 1.0)

    assembler = VectorAssembler(inputCols=[f"_{c}" for c in columns], outputCol="features")
    return lambda rows: assembler.transform(rows.withColumns({f"_{c}": scaled(c) for c in columns}))


def claim_anomaly_scores(features: DataFrame, cutoff: str, k: int = 8, seed: int = 7
                         ) -> DataFrame:
    """Fit on claims dated before ``cutoff`` and score the later ones.

    Features are standardised; k-means learns the usual claim profiles; a
    claim's score is the share of training claims lying closer to their
    centre than it lies to its own (0 = typical, near 1 = unusual). The score
    is a ranking for review, not a probability of fraud: the tables record
    no fraud outcomes to calibrate against.

    Features are stored first: fitting, its distances and the scores all read
    them, and each would work out the history of every policy again.
    """
    features = stored(features, "claim-features")
    cut = F.to_date(F.lit(cutoff))
    history = features.where(F.col("claim_date") < cut)
    incoming = features.where((F.col("claim_date") >= cut) | F.col("claim_date").isNull())
    prepared = standardiser(history, CLAIM_FEATURES)
    train = prepared(history)
    model = KMeans(featuresCol="features", predictionCol="profile", k=k, seed=seed,
                   maxIter=30).fit(train)
    centers = [c.tolist() for c in model.clusterCenters()]

    def distance(df: DataFrame) -> DataFrame:
        vec = vector_to_array("features")
        center = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
        chosen = F.get(center, F.col("profile"))
        sq = F.aggregate(F.zip_with(vec, chosen, lambda a, b: (a - b) * (a - b)),
                         F.lit(0.0), lambda acc, x: acc + x)
        return model.transform(df).withColumn("distance", F.sqrt(sq))

    trained = distance(train)
    cuts = trained.approxQuantile("distance", [i / SCORE_STEPS for i in range(1, SCORE_STEPS)],
                                  0.5 / SCORE_STEPS)
    edges = F.array(*[F.lit(float(c)) for c in cuts])
    scored = distance(prepared(incoming))
    # Wrapped in an array, the distance is computed once a row, not once an edge.
    below = F.transform(F.array("distance"), lambda d: F.size(F.filter(edges, lambda e: e < d)))[0]
    return scored.select("claimid", "policyid", "claim_date", *CLAIM_FEATURES,
                         (below.cast("double") / F.lit(float(SCORE_STEPS))).alias("fraud_score"),
                         F.col("profile").cast("int").alias("profile"))
