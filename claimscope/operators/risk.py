"""Claim risk: payoff projection and risk classification per policy.

Terms come from each distinct policy row: ``amount`` (avgclaimamount),
``tenure`` and ``start_year`` (the integer before the first '-' of the date),
each parsed strictly; a bad value is null. The payoff schedule compounds the
amount by 25% a year, truncating each year (see ``functions.payoff``).

``current`` is the schedule amount of the as-of year (0 outside the schedule),
``matured`` the last amount (0 for an empty schedule). A policy is low risk
(1) when ``matured - current > current * rate``, else high risk (-1), where the
rate is ``unfair_rate`` for a policy whose payments are unfair and
``default_rate`` otherwise. Null terms give null values and a null risk.

The as-of year is always a parameter, never read from the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions.parse import parse_int, parse_long, start_year
from claimscope.functions.payoff import (DEFAULT_RATE, folded_years, payoff_amounts,
                                         payoff_current_and_matured)
from claimscope.operators.skew import skew_join
from claimscope.operators.transactions import (DEFAULT_THRESHOLD, UNFAIR, customer_keys,
                                               rows_per_policy, unfair_payments)

# Business defaults: the as-of year, and the share of the current payoff the
# remaining growth must exceed for low risk (normal and unfair payers).
DEFAULT_AS_OF_YEAR = 2024
DEFAULT_RISK_RATE = 0.10
UNFAIR_RISK_RATE = 2.0

TERM_COLUMNS = ("amount", "tenure", "start_year")


def policy_start_year(policies: DataFrame) -> DataFrame:
    """Distinct (policyid, date) with the start year parsed from the date."""
    return (policies.select("policyid", "date").distinct()
            .withColumn("start_year", start_year("date")))


def distinct_policy_rows(policies: DataFrame) -> DataFrame:
    return policies.distinct()


def with_terms(policy_rows: DataFrame) -> DataFrame:
    """Add parsed ``amount``, ``tenure`` and ``start_year`` columns."""
    return (policy_rows
            .withColumn("amount", parse_long("avgclaimamount"))
            .withColumn("tenure", parse_int("tenure"))
            .withColumn("start_year", start_year("date")))


def policy_terms(policies: DataFrame) -> DataFrame:
    """One row per distinct policy row: policyid, amount, tenure, start_year."""
    return with_terms(distinct_policy_rows(policies)).select("policyid", *TERM_COLUMNS)


def _terms_complete() -> Column:
    return F.col("amount").isNotNull() & F.col("tenure").isNotNull() & \
        F.col("start_year").isNotNull()


SCHEDULE_CHUNK = 4096
_SEGMENTS = "array<struct<first:bigint,last:bigint,payoff:bigint>>"


def payoff_schedule(terms: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """One row per distinct (policyid, terms) and policy year:
    year = start_year + k, payoff = a(k), for k = 1..tenure.

    Each term row becomes a list of year ranges: one per folded year, then,
    for a tenure beyond ``folded_years``, ranges of at most ``SCHEDULE_CHUNK``
    years that repeat the last folded value. Exploding the ranges gives the
    rows in one pass, and no single array grows with the tenure.
    """
    tenure = F.col("tenure").cast("bigint")
    folded = folded_years(rate)
    amounts = payoff_amounts(F.col("amount"), F.col("tenure"), rate)
    head = F.transform(amounts, lambda v, i: F.struct(
        (i + 1).cast("bigint").alias("first"), (i + 1).cast("bigint").alias("last"),
        v.alias("payoff")))
    tail_years = tenure - F.lit(folded)
    chunks = F.floor((tail_years - 1) / F.lit(SCHEDULE_CHUNK)).cast("bigint") + 1
    tail = F.when(tail_years > 0, F.transform(
        F.sequence(F.lit(0).cast("bigint"), chunks - 1),
        lambda c: F.struct(
            (F.lit(folded + 1) + c * SCHEDULE_CHUNK).alias("first"),
            F.least(F.lit(folded) + (c + 1) * SCHEDULE_CHUNK, tenure).alias("last"),
            F.element_at(amounts, -1).alias("payoff")))).otherwise(F.array().cast(_SEGMENTS))
    segments = (terms.select("policyid", *TERM_COLUMNS)
                .where(_terms_complete() & (F.col("tenure") > 0))
                .distinct()
                .select("policyid", *TERM_COLUMNS,
                        F.explode(F.concat(head, tail)).alias("seg")))
    rows = segments.select("policyid", *TERM_COLUMNS, F.col("seg.payoff").alias("payoff"),
                           F.explode(F.sequence("seg.first", "seg.last")).alias("k"))
    year = (F.col("start_year").cast("bigint") + F.col("k")).try_cast("int")
    return rows.select("policyid", *TERM_COLUMNS, year.alias("year"), "payoff")


def with_payoff_values(rows: DataFrame, as_of_year: int | Column = DEFAULT_AS_OF_YEAR,
                       rate: float = DEFAULT_RATE) -> DataFrame:
    """Add ``current`` and ``matured`` to rows carrying the three terms; the
    as-of year may differ from row to row."""
    values = payoff_current_and_matured(F.col("amount"), F.col("tenure"),
                                        F.col("start_year"), as_of_year, rate)
    complete = _terms_complete()
    return (rows.withColumn("_pv", values)
            .withColumn("current", F.when(complete, F.col("_pv.current")))
            .withColumn("matured", F.when(complete, F.col("_pv.matured")))
            .drop("_pv"))


def payoff_values(terms: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR,
                  rate: float = DEFAULT_RATE) -> DataFrame:
    """One row per distinct (policyid, amount, tenure, start_year) with the
    as-of year's payoff (``current``) and the final one (``matured``)."""
    distinct_terms = terms.select("policyid", *TERM_COLUMNS).distinct()
    return with_payoff_values(distinct_terms, as_of_year, rate).select(
        "policyid", *TERM_COLUMNS, "current", "matured")


def payoff_with_transactions(policies: DataFrame, summary: DataFrame,
                             as_of_year: int = DEFAULT_AS_OF_YEAR,
                             rate: float = DEFAULT_RATE) -> DataFrame:
    """Each distinct policy row's payoff values with its summary row attached.

    The summary row is the one with the same policyid and the row's own
    customerid; policies without one (unknown customer) keep null summary
    fields rather than being dropped.
    """
    rows = with_payoff_values(with_terms(distinct_policy_rows(policies)), as_of_year, rate)
    s = summary.select(F.col("policyid").alias("s_policyid"),
                       F.col("customerid").alias("s_customerid"),
                       "claim_count", "complaint_count", "payment_state")
    joined = rows.join(s, (rows["policyid"] == s["s_policyid"])
                       & (rows["customerid"] == s["s_customerid"]), "left")
    return joined.select("policyid", F.col("s_customerid").alias("customerid"),
                         "claim_count", "complaint_count", "payment_state",
                         "current", "matured", "start_year")


def flag_known_customers(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Distinct policy rows with ``known``: whether the customer exists.

    The rows meet the distinct customer ids on customerid (salted when one
    customer holds many policies, see ``skew_join``), then move to policyid
    partitioning -- which the per-policy joins downstream need anyway -- and
    are de-duplicated there without another shuffle.
    """
    keys = customer_keys(customers).withColumn("known", F.lit(True))
    return (skew_join(policies, keys, "customerid", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
            .repartition("policyid")
            .distinct())


def payoff_with_activity(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                         complaints: DataFrame, payments: DataFrame,
                         as_of_year: int = DEFAULT_AS_OF_YEAR, rate: float = DEFAULT_RATE,
                         threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Same rows as :func:`payoff_with_transactions` over the summary of the
    five tables, computed in one pass, with ``policy_row``, a hash of the
    whole policy row.

    A policy row's summary fields depend only on its policyid and on whether
    its customer exists, so the rows are joined directly to the per-policy
    claim, complaint and unfair aggregates: policy rows are shuffled once by
    customerid and once by policyid, and no summary table is built.
    """
    policy_row = F.xxhash64(*[F.coalesce(c, F.lit("")) for c in policies.columns])
    rows = flag_known_customers(customers, policies).withColumn("policy_row", policy_row)
    rows = with_payoff_values(with_terms(rows), as_of_year, rate)
    joined = (rows
              .join(rows_per_policy(claims, "_claims"), "policyid", "left")
              .join(rows_per_policy(complaints, "_complaints"), "policyid", "left")
              .join(unfair_payments(payments, threshold).withColumnRenamed(
                    "payment_state", "_state"), "policyid", "left"))
    known = F.col("known")
    return joined.select(
        "policyid", F.when(known, F.col("customerid")).alias("customerid"),
        F.when(known, F.coalesce(F.col("_claims"), F.lit(1).cast("bigint"))).alias("claim_count"),
        F.when(known, F.col("_complaints")).alias("complaint_count"),
        F.when(known, F.col("_state")).alias("payment_state"),
        "current", "matured", "start_year", "policy_row")


def risk_rate(payment_state: Column, default_rate: float = DEFAULT_RISK_RATE,
              unfair_rate: float = UNFAIR_RISK_RATE) -> Column:
    return F.when(payment_state == F.lit(UNFAIR), F.lit(float(unfair_rate))) \
        .otherwise(F.lit(float(default_rate)))


def risk_value(current: Column, matured: Column, rate: Column) -> Column:
    """1 (low) when ``matured - current > current * rate``, else -1 (high);
    null when either payoff is null."""
    # The difference is taken exactly in decimal, so extreme values cannot overflow.
    gap = matured.cast("decimal(20,0)") - current.cast("decimal(20,0)")
    low = gap.cast("double") > current.cast("double") * rate
    return F.when(current.isNull() | matured.isNull(), F.lit(None).cast("int")) \
        .when(low, F.lit(1)).otherwise(F.lit(-1))


def risk_class(rows: DataFrame, default_rate: float = DEFAULT_RISK_RATE,
               unfair_rate: float = UNFAIR_RISK_RATE) -> DataFrame:
    """Add ``rate`` and ``risk`` to rows with current, matured, payment_state."""
    rate = risk_rate(F.col("payment_state"), default_rate, unfair_rate)
    return (rows.withColumn("rate", rate)
            .withColumn("risk", risk_value(F.col("current"), F.col("matured"), F.col("rate"))))


def claim_risk_report(policies: DataFrame, summary: DataFrame,
                      as_of_year: int = DEFAULT_AS_OF_YEAR, rate: float = DEFAULT_RATE,
                      default_rate: float = DEFAULT_RISK_RATE,
                      unfair_rate: float = UNFAIR_RISK_RATE,
                      keep_start_year: bool = False) -> DataFrame:
    """One row per distinct policy row: policyid, customerid, claim_count,
    complaint_count, payment_state, risk."""
    scored = risk_class(payoff_with_transactions(policies, summary, as_of_year, rate),
                        default_rate, unfair_rate)
    cols = ["policyid", "customerid", "claim_count", "complaint_count", "payment_state", "risk"]
    if keep_start_year:
        cols.append("start_year")
    return scored.select(*cols)


def claim_risk_report_from_tables(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                                  complaints: DataFrame, payments: DataFrame,
                                  as_of_year: int = DEFAULT_AS_OF_YEAR,
                                  rate: float = DEFAULT_RATE,
                                  default_rate: float = DEFAULT_RISK_RATE,
                                  unfair_rate: float = UNFAIR_RISK_RATE,
                                  threshold: int = DEFAULT_THRESHOLD,
                                  keep_start_year: bool = False) -> DataFrame:
    """The claim risk report straight from the five cleaned tables (see
    :func:`payoff_with_activity`); equal to :func:`claim_risk_report` over
    their transaction summary. ``keep_start_year`` also keeps ``policy_row``, a
    hash that tells policy rows apart."""
    scored = risk_class(payoff_with_activity(customers, policies, claims, complaints, payments,
                                             as_of_year, rate, threshold),
                        default_rate, unfair_rate)
    cols = ["policyid", "customerid", "claim_count", "complaint_count", "payment_state", "risk"]
    if keep_start_year:
        cols += ["start_year", "policy_row"]
    return scored.select(*cols)
