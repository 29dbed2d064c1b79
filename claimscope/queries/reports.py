"""Reports and data-quality queries over the insurance tables.

Report-based queries use the claim risk report with the business defaults
(as-of year 2024, threshold 2, growth 0.25, risk rates 0.10 and 2.0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import identity, quality, reports, risk
from claimscope.queries import insurance
from claimscope.sources.tables import load_clean, load_insurance_tables


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurance.claim_risk_report(spark, data_dir, keep_start_year=True)


def risk_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows per start year, payment state and risk class."""
    return reports.risk_by_start_year(_report(spark, data_dir))


def customer_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer: policies, high-risk and unfair policies, total claims."""
    return reports.customer_risk_rollup(_report(spark, data_dir))


def early_intervention_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claims filed against policies rated high risk."""
    return reports.early_intervention_claims(load_clean(spark, data_dir, "claims"),
                                             _report(spark, data_dir))


def customer_360_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer id: profile versions, policy ids, risk and activity."""
    return reports.customer_360_view(load_clean(spark, data_dir, "customers"),
                                     _report(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each year's new customers still hold a policy in later years."""
    return reports.customer_retention_cohorts(load_clean(spark, data_dir, "customers"),
                                              load_clean(spark, data_dir, "policies"))


def audit_sample_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample of high-risk report rows, with start year."""
    return reports.audit_sample_high_risk(_report(spark, data_dir), fraction=0.01, seed=7)


def approx_payoff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the matured payoff."""
    terms = risk.policy_terms(load_clean(spark, data_dir, "policies"))
    return reports.approx_payoff_quantiles(risk.payoff_values(terms, insurance.AS_OF_YEAR))


def insured_value_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and exact total projected value per calendar year."""
    return reports.insured_value_projection(insurance.payoff_schedule(spark, data_dir))


def claims_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per normalised claim type and claim year."""
    return reports.claims_by_type_year(load_clean(spark, data_dir, "claims"))


def complaint_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per year and normalised status."""
    return reports.complaint_status_by_year(load_clean(spark, data_dir, "complaints"))


def monthly_payment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, invalid payments and their share per month."""
    return reports.monthly_payment_activity(load_clean(spark, data_dir, "payments"))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity table: dated rows, rows filed over 30 days late, largest lag."""
    return reports.late_arrivals_report(
        load_insurance_tables(spark, data_dir, ("claims", "complaints", "payments")))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, missing references and references to unknown keys."""
    return quality.orphan_references(load_insurance_tables(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on two or more rows per table, with their distinct row versions."""
    return quality.duplicate_key_report(load_insurance_tables(spark, data_dir))


def payment_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw payment status with its count and whether it is invalid."""
    return quality.payment_status_profile(load_clean(spark, data_dir, "payments"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through a shared usable email or phone."""
    return identity.customer_identity_clusters(load_clean(spark, data_dir, "customers"))
