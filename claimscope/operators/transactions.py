"""Per-policy transaction summary.

The summary has one row per *policy pair*: a distinct ``(policyid,
customerid)`` of a policy row whose customer exists. Keys match as exact text
(case, spaces and leading zeros count). For each pair it carries

* ``claim_count`` -- claim rows on the policy, repeats counted; a policy with no
  claim counts 1 by default (the historical left-join-then-count rule),
* ``complaint_count`` -- complaint rows on the policy of any status; null when
  there are none,
* ``payment_state`` -- ``'unfair'`` when the policy's payments include ``k >= 1``
  invalid ones and ``floor(total / k) >= threshold``; otherwise null.

Plan shape: every activity table is aggregated to one row per policy *before*
it meets the pairs (partial aggregation collapses hot policies map-side), the
payments are scanned once for both tallies, and the pairs are joined to the
three per-policy aggregates on the same key, so Catalyst shuffles each input
once on ``policyid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.payments import is_invalid_payment
from claimscope.operators.skew import skew_join

# Unfair when floor(total payments / invalid payments) reaches this threshold.
DEFAULT_THRESHOLD = 2
# The payment state written for such a policy.
UNFAIR = "unfair"


def customer_keys(customers: DataFrame) -> DataFrame:
    """Distinct non-null customer ids (pre-aggregated before any join)."""
    return customers.select("customerid").where(F.col("customerid").isNotNull()).distinct()


def customer_policies(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Distinct (policyid, customerid) of policy rows whose customer exists.

    The customer join salts customers holding many policies (``skew_join``);
    the result is then hash-partitioned by policyid, the key of every later
    join, and de-duplicated there without another shuffle.
    """
    return (skew_join(policies.select("policyid", "customerid"), customer_keys(customers),
                      "customerid", "left_semi")
            .repartition("policyid")
            .distinct()
            .select("policyid", "customerid"))


def policies_without_customer(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Distinct (policyid, customerid) of policy rows whose customer is unknown."""
    return (skew_join(policies.select("policyid", "customerid"), customer_keys(customers),
                      "customerid", "left_anti")
            .distinct()
            .select("policyid", "customerid"))


def rows_per_policy(activity: DataFrame, name: str) -> DataFrame:
    """Number of activity rows per policyid (null policyid is its own group)."""
    return activity.groupBy("policyid").agg(F.count(F.lit(1)).alias(name))


def policy_complaints(pairs: DataFrame, complaints: DataFrame) -> DataFrame:
    """One row per complaint on a paired policy, with the pair's customer and
    the raw complaint status."""
    return (skew_join(complaints.select("policyid", "status"), pairs, "policyid", "inner")
            .select("policyid", "customerid", "status"))


def policy_claims(pairs: DataFrame, claims: DataFrame) -> DataFrame:
    """Each claim on a paired policy, plus one row with null claimid for each
    pair without claims.

    Written as an inner join plus an anti join rather than a left join, so
    that a policy with very many claims can be salted on the claims side of
    the inner join (see ``skew_join``).
    """
    claim_rows = claims.select("policyid", "claimid")
    matched = skew_join(claim_rows, pairs, "policyid", "inner")
    claimed = claim_rows.select("policyid").distinct()
    unmatched = (pairs.join(claimed, "policyid", "left_anti")
                 .withColumn("claimid", F.lit(None).cast("string")))
    return (matched.select("policyid", "customerid", "claimid")
            .unionByName(unmatched.select("policyid", "customerid", "claimid")))


def claim_counts(pairs: DataFrame, claims: DataFrame, floor_at_one: bool = True) -> DataFrame:
    """Claim rows per pair; a pair without claims gets 1 (or 0 when
    ``floor_at_one`` is False)."""
    floor = 1 if floor_at_one else 0
    return (pairs.join(rows_per_policy(claims, "n"), "policyid", "left")
            .select("policyid", "customerid",
                    F.coalesce(F.col("n"), F.lit(floor).cast("bigint")).alias("claim_count")))


def complaint_counts(pairs: DataFrame, complaints: DataFrame) -> DataFrame:
    """Complaint rows per pair; pairs without complaints are absent."""
    return (pairs.join(rows_per_policy(complaints, "complaint_count"), "policyid", "inner")
            .select("policyid", "customerid", "complaint_count"))


def activity_counts(pairs: DataFrame, claims: DataFrame, complaints: DataFrame,
                    floor_at_one: bool = True) -> DataFrame:
    """Claim and complaint counts side by side for every pair."""
    floor = 1 if floor_at_one else 0
    return (pairs
            .join(rows_per_policy(claims, "n_claims"), "policyid", "left")
            .join(rows_per_policy(complaints, "complaint_count"), "policyid", "left")
            .select("policyid", "customerid",
                    F.coalesce(F.col("n_claims"), F.lit(floor).cast("bigint")).alias("claim_count"),
                    "complaint_count"))


def invalid_payments(payments: DataFrame) -> DataFrame:
    """Payment rows whose status does not count as received, unchanged."""
    return payments.where(is_invalid_payment("status"))


def payment_totals(payments: DataFrame) -> DataFrame:
    return rows_per_policy(payments, "payments")


def invalid_payment_counts(payments: DataFrame) -> DataFrame:
    return rows_per_policy(invalid_payments(payments), "invalid")


def payment_tallies(payments: DataFrame) -> DataFrame:
    """Total and invalid payments per policyid from a single scan; invalid is
    null when zero."""
    invalid = F.count_if(is_invalid_payment("status"))
    return payments.groupBy("policyid").agg(
        F.count(F.lit(1)).alias("total"),
        F.nullif(invalid, F.lit(0).cast("bigint")).alias("invalid"))


def unfair_payments(payments: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Policy ids (payment rows' ids, known policy or not) whose payments are
    unfair; one row each with ``payment_state = 'unfair'``.

    ``floor(total / k) >= threshold`` is tested as ``total >= threshold * k``,
    which is the same for whole numbers and needs no division.
    """
    total, invalid = F.col("total"), F.col("invalid")
    return (payment_tallies(payments)
            .where(F.col("policyid").isNotNull() & invalid.isNotNull()
                   & (total >= invalid * F.lit(int(threshold))))
            .select("policyid", F.lit(UNFAIR).alias("payment_state")))


def policy_payment_state(pairs: DataFrame, payments: DataFrame,
                         threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Every pair with its payment state, ``'unfair'`` or null."""
    return (pairs.join(unfair_payments(payments, threshold), "policyid", "left")
            .select("policyid", "customerid", "payment_state"))


def transaction_summary(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                        complaints: DataFrame, payments: DataFrame,
                        threshold: int = DEFAULT_THRESHOLD,
                        floor_at_one: bool = True) -> DataFrame:
    """One row per policy pair: claim_count, complaint_count, payment_state.

    Columns: policyid, customerid, claim_count bigint, complaint_count bigint,
    payment_state string.
    """
    pairs = customer_policies(customers, policies)
    floor = 1 if floor_at_one else 0
    return (pairs
            .join(rows_per_policy(claims, "n_claims"), "policyid", "left")
            .join(rows_per_policy(complaints, "complaint_count"), "policyid", "left")
            .join(unfair_payments(payments, threshold), "policyid", "left")
            .select("policyid", "customerid",
                    F.coalesce(F.col("n_claims"), F.lit(floor).cast("bigint")).alias("claim_count"),
                    "complaint_count", "payment_state"))
