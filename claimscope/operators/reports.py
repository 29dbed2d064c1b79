"""Business reports built on the claim risk report and the activity tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.parse import parse_date
from claimscope.functions.payments import is_invalid_payment
from claimscope.operators.risk import with_terms
from claimscope.operators.skew import skew_join
from claimscope.operators.transactions import UNFAIR, customer_keys

HIGH_RISK = -1
LAST_YEAR = 2**31 - 1
YEARS_AT_ONCE = 4096


def risk_by_start_year(report: DataFrame) -> DataFrame:
    """Report rows per (start_year, payment_state, risk); report must carry
    ``start_year``."""
    return report.groupBy("start_year", "payment_state", "risk").agg(
        F.count(F.lit(1)).alias("policies"))


def customer_risk_rollup(report: DataFrame) -> DataFrame:
    """Per known customer: policies, high-risk policies, unfair policies and
    the total claim count over its report rows."""
    return (report.where(F.col("customerid").isNotNull())
            .groupBy("customerid")
            .agg(F.count(F.lit(1)).alias("policies"),
                 F.count_if(F.col("risk") == HIGH_RISK).alias("high_risk"),
                 F.count_if(F.col("payment_state") == UNFAIR).alias("unfair"),
                 F.sum("claim_count").cast("bigint").alias("claims")))


def high_risk_policies(report: DataFrame) -> DataFrame:
    return report.where(F.col("risk") == HIGH_RISK).select("policyid").distinct()


def early_intervention_claims(claims: DataFrame, report: DataFrame) -> DataFrame:
    """Distinct claim rows on high-risk policies: claimid, policyid, type,
    datetime as raw text.

    The semi join salts policies with very many claims (see ``skew_join``);
    de-duplicating afterwards hashes whole rows, which spreads them again.
    """
    return (skew_join(claims, high_risk_policies(report), "policyid", "left_semi")
            .distinct()
            .select("claimid", "policyid", "type", "datetime"))


def claims_by_type_year(claims: DataFrame) -> DataFrame:
    """Claims per normalised type (trimmed, upper-cased) and claim year."""
    return (claims.select(F.upper(F.trim("type")).alias("claim_type"),
                          F.year(parse_date("datetime")).alias("year"))
            .groupBy("claim_type", "year").agg(F.count(F.lit(1)).alias("claims")))


def complaint_status_by_year(complaints: DataFrame) -> DataFrame:
    """Complaints per year and normalised status (trimmed, lower-cased)."""
    return (complaints.select(F.year(parse_date("datetime")).alias("year"),
                              F.lower(F.trim("status")).alias("status"))
            .groupBy("year", "status").agg(F.count(F.lit(1)).alias("complaints")))


def monthly_payment_activity(payments: DataFrame) -> DataFrame:
    """Payments and invalid payments per month of a valid payment date (one
    row with a null month for the rest)."""
    month = F.trunc(parse_date("datetime"), "month").alias("month")
    return (payments.select(month, is_invalid_payment("status").alias("bad"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("payments"), F.count_if("bad").alias("invalid"))
            .withColumn("invalid_share", F.col("invalid") / F.col("payments")))


def insured_value_projection(schedule: DataFrame) -> DataFrame:
    """Per calendar year: schedule rows and the exact sum of their payoff."""
    return schedule.groupBy("year").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum(F.col("payoff").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_payoff"))


def file_date(source_file: Column) -> Column:
    """The date named by the eight digits ``YYYYMMDD`` of a daily file name."""
    digits = F.regexp_extract(source_file, r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def late_arrivals(rows: DataFrame, table_name: str, late_after_days: int = 30) -> DataFrame:
    """Rows with a valid date and file date, how many arrived more than
    ``late_after_days`` after their date, and the largest lag in days."""
    lag = F.datediff(file_date(F.col("source_file")), parse_date("datetime"))
    return (rows.select(lag.alias("lag")).where(F.col("lag").isNotNull())
            .agg(F.lit(table_name).alias("table_name"),
                 F.count(F.lit(1)).alias("dated"),
                 F.count_if(F.col("lag") > late_after_days).alias("late"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def late_arrivals_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [late_arrivals(tables[n], n) for n in ("claims", "complaints", "payments")])


def customer_retention_cohorts(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Per cohort (customers by the first year in which they hold a policy) and
    year: how many of them hold one, and their share of the cohort.

    A policy is held in the ``tenure`` years after its start year. Only the years
    in which a customer starts or stops holding policies are counted; the years
    between follow from the cohort's running total, so long tenures cost nothing
    before the output. Policies without a known customer or without both terms
    are left out, and so are years that no integer can hold."""
    start = F.col("start_year").cast("long")
    held = (with_terms(policies).where("tenure > 0 and start_year is not null")
            .select("customerid", (start + 1).alias("first"),
                    F.least(start + F.col("tenure"), F.lit(LAST_YEAR)).alias("last"))
            .where("first <= last").distinct()
            .join(customer_keys(customers), "customerid", "left_semi"))
    customer = Window.partitionBy("customerid")
    earlier = customer.orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    new = (held.select(F.min("first").over(customer).alias("cohort_year"), "last",
                       F.greatest("first", F.max("last").over(earlier) + 1).alias("first"))
           .where("first <= last"))
    change = F.explode(F.array(F.struct(F.col("first").alias("year"), F.lit(1).alias("by")),
                               F.struct((F.col("last") + 1).alias("year"), F.lit(-1).alias("by"))))
    changes = (new.select("cohort_year", change.alias("change")).groupBy("cohort_year", "change.year")
               .agg(F.sum("change.by").alias("by")))
    years = Window.partitionBy("cohort_year").orderBy("year")
    spans = (changes.select("cohort_year", "year", F.sum("by").over(years).alias("customers"),
                            F.first("by").over(years).alias("size"), (F.lead("year").over(years) - 1).alias("end"))
             .where("customers > 0"))
    chunk = F.explode(F.sequence("year", "end", F.lit(YEARS_AT_ONCE)))
    year = F.explode(F.sequence("chunk", F.least(F.col("chunk") + (YEARS_AT_ONCE - 1), F.col("end"))))
    return (spans.withColumn("chunk", chunk)
            .select("cohort_year", year.alias("year"), "customers", "size")
            .select(F.col("cohort_year").cast("int"), F.col("year").cast("int"), "customers",
                    (F.col("customers") / F.col("size")).alias("retained")))


def customer_360_view(customers: DataFrame, report: DataFrame) -> DataFrame:
    """One row per customer id: distinct profile versions, the ascending
    distinct policy ids of its report rows, high-risk rows and summed claim
    and complaint counts (0 when it has no report rows)."""
    profiles = (customers.groupBy(*customers.columns).agg(F.lit(1).alias("_one"))
                .groupBy("customerid").agg(F.count(F.lit(1)).alias("profile_versions")))
    activity = (report.where(F.col("customerid").isNotNull())
                .groupBy("customerid")
                .agg(F.array_sort(F.collect_set("policyid")).alias("policy_ids"),
                     F.count_if(F.col("risk") == HIGH_RISK).alias("high_risk"),
                     F.sum(F.coalesce("claim_count", F.lit(0))).cast("bigint").alias("claims"),
                     F.sum(F.coalesce("complaint_count", F.lit(0))).cast("bigint")
                     .alias("complaints")))
    zero = F.lit(0).cast("bigint")
    return (profiles.join(activity, "customerid", "left")
            .select("customerid", "profile_versions",
                    F.coalesce("policy_ids", F.array().cast("array<string>")).alias("policy_ids"),
                    F.coalesce("high_risk", zero).alias("high_risk"),
                    F.coalesce("claims", zero).alias("claims"),
                    F.coalesce("complaints", zero).alias("complaints")))


def bernoulli_sample(rows: DataFrame, fraction: float, seed: int, columns: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's columns, so the same seed
    selects the same rows whatever the partitioning or the retry history.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return rows.where(u < F.lit(float(fraction)))


def audit_sample_high_risk(report: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of high-risk report rows (with start year).

    The report's ``policy_row`` tells policy rows apart, so each is drawn on its own."""
    high = report.where(F.col("risk") == HIGH_RISK)
    return bernoulli_sample(high, fraction, seed, ["policy_row"]).select(
        "policyid", "customerid", "start_year", "payment_state", "risk")


def approx_payoff_quantiles(values: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Quantiles of ``matured`` over rows with complete terms; rank error is
    at most ``1 / accuracy`` of the row count."""
    qs = [float(q) for q in quantiles]
    est = F.percentile_approx("matured", qs, accuracy)
    return (values.where(F.col("matured").isNotNull())
            .agg(est.alias("est"))
            .select(F.posexplode("est").alias("i", "matured_estimate"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("matured_estimate").cast("bigint").alias("matured_estimate")))
