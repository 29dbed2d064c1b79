"""Learned views judged on held-out data: complaint topics against the
subject line they were written with, payment default against a majority
guess."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimscope.operators import models
from claimscope.queries import models as model_queries
from claimscope.schemas import RAW_COLUMNS
from claimscope.sources.tables import load_clean
from tests.helpers import scale_dir


def test_topics_recover_subjects(spark):
    folder = scale_dir("sf0.01")
    complaints = load_clean(spark, folder, "complaints")
    topics = models.complaint_topics(complaints)
    subject = complaints.select("compliantid",
                                F.split_part("description", F.lit("."), F.lit(1)).alias("s"))
    joined = topics.join(subject, "compliantid").where(F.col("topic").isNotNull())
    per_topic = joined.groupBy("topic", "s").count().groupBy("topic").agg(
        F.max("count").alias("top"), F.sum("count").alias("n"))
    top, n = per_topic.agg(F.sum("top"), F.sum("n")).first()
    assert top / n >= 0.9
    empty = topics.join(complaints.where(F.trim(F.coalesce("description", F.lit(""))) == ""),
                        "compliantid", "left_semi")
    assert all(r.topic is None for r in empty.collect())


def test_topics_tell_rare_subjects_apart(spark):
    # Made-up complaints: two common subjects, two that 1% have each, and two without a subject.
    subjects = {"refund missing": 200, "agent never called": 200, "windscreen cracked": 4,
                "brochure misprinted": 4, "to be": 1, "?!": 1}
    rows = [(f"{text}-{i}", "P1", text) for text, n in subjects.items() for i in range(n)]
    complaints = spark.createDataFrame(rows, "compliantid string, policyid string, description string")
    found = {}
    for row in models.complaint_topics(complaints, k=4).collect():
        found.setdefault(row.compliantid.rpartition("-")[0], set()).add(row.topic)
    assert found.pop("to be") == found.pop("?!") == {None}
    assert sorted(map(tuple, found.values())) == [(0,), (1,), (2,), (3,)]


def test_payment_default_held_out(spark):
    folder = scale_dir("sf0.01")
    scored = model_queries.payment_default_model(spark, folder).persist()
    assert scored.count() == load_clean(spark, folder, "policies").select("policyid").distinct().count()
    out = scored.where("held_out and label is not null")
    stats = out.agg(F.avg("label").alias("rate"),
                    F.avg((F.col("label") == F.col("predicted")).cast("int")).alias("acc"),
                    F.min("default_probability").alias("lo"),
                    F.max("default_probability").alias("hi")).first()
    majority = max(stats.rate, 1 - stats.rate)
    assert stats.acc >= majority - 0.02
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    assert 0.0 <= out.first().held_out_auc <= 1.0


def test_payment_default_finds_a_planted_pattern(spark):
    # Made-up policies: every third one misses payments, before the cut-off and after it.
    policies = [(f"POL-{i}", "1", "100", "300000", "5", "2020-01-01") for i in range(600)]
    payments = [(f"PM-{i}-{year}", f"POL-{i}", "t", "notreceived" if i % 3 == 0 else "received",
                 f"{year}-05-01", "payments_x.csv")
                for i in range(599) for year in (2022, 2023, 2024)]

    def frame(rows, table):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS[table]))

    out, auc = models.payment_default_model(frame(policies, "policies"), frame(payments, "payments"),
                                            frame([], "claims"), frame([], "complaints"))
    rows = {r.policyid: r for r in out.collect()}
    assert len(rows) == 600 and auc > 0.99
    assert rows["POL-599"].label is None and rows["POL-599"].default_probability is not None
    judged = [r for r in rows.values() if r.held_out and r.label is not None]
    assert len(judged) > 60 and all(r.predicted == r.label for r in judged)


def test_claim_scores_rank_planted_anomalies_first(spark):
    # Made-up claims: ordinary ones, and three with classic red flags.
    import datetime as dt
    policies, claims, complaints, payments = [], [], [], []
    start = dt.date(2020, 1, 1)
    for i in range(260):
        pid = f"POL-{i}"
        began = start if i < 200 else dt.date(2023, 6, 1)
        policies.append((pid, "1", "100", "300000", "5", began.isoformat()))
        day = began + dt.timedelta(days=300 + (i * 37) % 400)
        claims.append((f"CL-{i}", pid, "t", day.isoformat(), "THEFT", "Yes",
                       f"claims_{(day + dt.timedelta(days=i % 3)).strftime('%Y%m%d')}.csv"))
        payments.append((f"PM-{i}", pid, "t", "received", day.isoformat(), "payments_x.csv"))
    policies.append(("POL-X", "1", "100", "300000", "5", "2024-06-01"))
    odd = [("CL-A", "POL-X", "2024-05-28", "claims_20240529.csv"),
           ("CL-B", "POL-1", "2024-02-01", "claims_20261001.csv")]
    for cid, pid, day, src in odd:
        claims.append((cid, pid, "t", day, "THEFT", "No", src))
    for j in range(30):
        day = (dt.date(2024, 3, 31) - dt.timedelta(days=j)).isoformat()
        claims.append((f"CL-C{j}", "POL-2", "t", day, "FIRE", "No", "claims_20240401.csv"))
        complaints.append((f"CM-{j}", "POL-2", "t", "d", "rejected", day, "c.csv"))
        payments.append((f"PX-{j}", "POL-2", "t", "notreceived", day, "p.csv"))
    claims.append(("CL-U", "POL-2", "t", "no date", "FIRE", "No", "claims_20240401.csv"))

    def frame(rows, table):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS[table]))

    features = models.claim_features(frame(claims, "claims"), frame(policies, "policies"),
                                     frame(complaints, "complaints"), frame(payments, "payments"))
    known = {r.claimid: (r.policy_claims, r.policy_complaints, r.invalid_share)
             for r in features.where("policyid = 'POL-2'").collect()}
    assert known["CL-2"] == known["CL-U"] == (0, 0, 0)
    assert known["CL-C29"] == (1, 0, 0) and known["CL-C28"] == (2, 1, 0.5)
    assert known["CL-C0"] == (30, 29, 29 / 30)
    scores = {r.claimid: r.fraud_score
              for r in models.claim_anomaly_scores(features, "2024-01-01").collect()}
    assert "CL-0" not in scores
    normal = sorted(v for k, v in scores.items() if k.startswith("CL-2") and k[3:].isdigit())
    median = normal[len(normal) // 2]
    for planted in ("CL-A", "CL-B", "CL-C0"):
        assert scores[planted] >= 0.9 and scores[planted] > median


def test_claim_scores_read_stored_features(spark):
    # Made-up claims, before and after the cut-off.
    features = spark.range(100).selectExpr(
        "cast(id as string) as claimid", "'P' as policyid", "date_add(date'2023-11-01', cast(id as int)) as claim_date",
        *(f"cast(id % {i + 2} as double) as {c}" for i, c in enumerate(models.CLAIM_FEATURES)))
    scores = models.claim_anomaly_scores(features, "2024-01-01")
    assert scores.count() == 39
    assert scores.inputFiles() and all("claim-features" in f for f in scores.inputFiles())
