"""How well the risk report would have spotted fraud: ratings from before each claim.

A claim is rated with what was known the day before it: the payments dated up to
then and the payoff of its own year. Payments are added up by policy and day
first, so even a policy that holds a third of all payments or claims brings no
more rows to the running totals than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.parse import parse_date
from claimscope.functions.payments import is_invalid_payment
from claimscope.operators.risk import (TERM_COLUMNS, flag_known_customers, risk_class, with_payoff_values,
                                       with_terms)
from claimscope.operators.skew import skew_join
from claimscope.operators.transactions import DEFAULT_THRESHOLD, UNFAIR

CONFIRMED = "confirmed"
FINDINGS = (CONFIRMED, "cleared")


def last_findings(reviews: DataFrame) -> DataFrame:
    """(claimid, outcome): the latest review of each claim that confirmed or
    cleared it; of several on one day, the one with the highest id."""
    outcome = F.lower(F.trim("outcome"))
    last = F.max(F.struct("decided_on", "review_id", outcome.alias("outcome")))
    return (reviews.where(outcome.isin(*FINDINGS) & F.col("claimid").isNotNull())
            .groupBy("claimid").agg(last.alias("last")).select("claimid", "last.outcome"))


def unfair_before(payments: DataFrame, days: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``days`` (distinct policyid, day) with ``unfair``: whether the policy's
    payments dated before that day were. Payments without a real date are left out."""
    daily = payments.select("policyid", parse_date("datetime").alias("day"), F.lit(1).alias("total"),
                            is_invalid_payment("status").cast("int").alias("invalid"), F.lit(False).alias("asked"))
    asked = days.select("policyid", "day", F.lit(0).alias("total"), F.lit(0).alias("invalid"),
                        F.lit(True).alias("asked"))
    by_day = (daily.where("policyid is not null and day is not null").unionByName(asked)
              .groupBy("policyid", "day")
              .agg(F.sum("total").alias("total"), F.sum("invalid").alias("invalid"), F.max("asked").alias("asked")))
    before = Window.partitionBy("policyid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    total, invalid = F.sum("total").over(before), F.sum("invalid").over(before)
    unfair = (invalid > 0) & (total >= invalid * threshold)
    return (by_day.select("policyid", "day", "asked", F.coalesce(unfair, F.lit(False)).alias("unfair"))
            .where("asked").drop("asked"))


def claim_ratings(customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame,
                  reviews: DataFrame) -> DataFrame:
    """(claimid, policyid, day, outcome, rating) for each distinct claim row with
    a real date and a finding.

    ``rating`` is ``high`` when any row of the policy had a high risk in the
    claim's year, else ``low`` when any had a low one, else ``unrated``: the
    policy is unknown or its terms are incomplete."""
    dated = (claims.distinct().select("claimid", "policyid", parse_date("datetime").alias("day"))
             .where("day is not null"))
    found = skew_join(dated, last_findings(reviews), "claimid")
    days = found.select("policyid", "day").where("policyid is not null").distinct()
    terms = (with_terms(flag_known_customers(customers, policies))
             .select("policyid", "known", *TERM_COLUMNS).distinct())
    rows = unfair_before(payments, days).join(terms, "policyid")
    rows = rows.withColumn("payment_state", F.when(F.col("known") & F.col("unfair"), UNFAIR))
    worst = (risk_class(with_payoff_values(rows, F.year("day"))).groupBy("policyid", "day")
             .agg(F.min("risk").alias("risk")))
    rating = F.when(F.col("risk") == -1, "high").when(F.col("risk") == 1, "low").otherwise("unrated")
    return (found.join(worst, ["policyid", "day"], "left")
            .select("claimid", "policyid", "day", "outcome", rating.alias("rating")))


def rating_hits(ratings: DataFrame) -> DataFrame:
    """Per claim year and rating: rated claims, those confirmed as fraud and their share."""
    return (ratings.groupBy(F.year("day").alias("year"), "rating")
            .agg(F.count("*").alias("claims"), F.count_if(F.col("outcome") == CONFIRMED).alias("confirmed"))
            .withColumn("confirmed_share", F.col("confirmed") / F.col("claims")))
