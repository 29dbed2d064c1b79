"""Queries over the five raw insurance tables: the transaction summary and
its parts, and the claim risk report and its parts.

Every query first drops header rows and blank rows. Thresholds and rates are
the business defaults: threshold 2, growth rate 0.25, risk rates 0.10 and 2.0,
as-of year 2024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import risk, transactions as tx
from claimscope.plans import handoff
from claimscope.sources.tables import drop_header_rows as drop_headers
from claimscope.sources.tables import load_clean, load_insurance_tables, read_raw_table

AS_OF_YEAR = 2024


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.customer_policies(load_clean(spark, data_dir, "customers"),
                                load_clean(spark, data_dir, "policies"))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_insurance_tables(spark, data_dir)
    return tx.transaction_summary(t["customers"], t["policies"], t["claims"],
                                  t["complaints"], t["payments"])


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows without header rows and fully blank rows, all fields unchanged."""
    return drop_headers(read_raw_table(spark, data_dir, "payments"))


def customer_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (policyid, customerid) pairs whose customer exists."""
    return _pairs(spark, data_dir)


def policies_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (policyid, customerid) pairs whose customer id matches no customer."""
    return tx.policies_without_customer(load_clean(spark, data_dir, "customers"),
                                        load_clean(spark, data_dir, "policies"))


def policy_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complaint on a customer-matched policy, with the pair's customer and the raw status."""
    return tx.policy_complaints(_pairs(spark, data_dir), load_clean(spark, data_dir, "complaints"))


def policy_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim on a customer-matched policy; one null-claim row per pair without claims."""
    return tx.policy_claims(_pairs(spark, data_dir), load_clean(spark, data_dir, "claims"))


def claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows per customer-matched pair, 1 when it has none."""
    return tx.claim_counts(_pairs(spark, data_dir), load_clean(spark, data_dir, "claims"))


def complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint rows per customer-matched pair that has any."""
    return tx.complaint_counts(_pairs(spark, data_dir), load_clean(spark, data_dir, "complaints"))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim and complaint counts side by side per customer-matched pair."""
    return tx.activity_counts(_pairs(spark, data_dir), load_clean(spark, data_dir, "claims"),
                              load_clean(spark, data_dir, "complaints"))


def invalid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows whose status does not count as received."""
    return tx.invalid_payments(load_clean(spark, data_dir, "payments"))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows per policy id (null ids form one group)."""
    return tx.payment_totals(load_clean(spark, data_dir, "payments"))


def invalid_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid payment rows per policy id that has any."""
    return tx.invalid_payment_counts(load_clean(spark, data_dir, "payments"))


def payment_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and invalid payments per policy id; invalid is null when zero."""
    return tx.payment_tallies(load_clean(spark, data_dir, "payments"))


def unfair_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy ids whose payment history is unfair (threshold 2)."""
    return tx.unfair_payments(load_clean(spark, data_dir, "payments"))


def policy_payment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer-matched pair with its payment state, 'unfair' or null."""
    return tx.policy_payment_state(_pairs(spark, data_dir), load_clean(spark, data_dir, "payments"))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-policy transaction summary over the five raw tables."""
    return _summary(spark, data_dir)


def policy_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start year parsed from each distinct (policyid, date)."""
    return risk.policy_start_year(load_clean(spark, data_dir, "policies"))


def policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, tenure and start year of each distinct policy row."""
    return risk.policy_terms(load_clean(spark, data_dir, "policies"))


def payoff_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected value of each policy for every year of its tenure."""
    return risk.payoff_schedule(policy_terms(spark, data_dir))


def payoff_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of-year (2024) and matured payoff of each distinct policy's terms."""
    return risk.payoff_values(policy_terms(spark, data_dir), AS_OF_YEAR)


def _payoff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_insurance_tables(spark, data_dir)
    return risk.payoff_with_activity(t["customers"], t["policies"], t["claims"],
                                     t["complaints"], t["payments"], AS_OF_YEAR)


def payoff_with_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payoff values of each distinct policy row with its summary row attached."""
    return _payoff_rows(spark, data_dir).drop("start_year", "policy_row")


def risk_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate used and risk class (1 low, -1 high) of each distinct policy row."""
    return risk.risk_class(_payoff_rows(spark, data_dir)).select(
        "policyid", "payment_state", "current", "matured", "rate", "risk")


def claim_risk_report(spark: SparkSession, data_dir: str, keep_start_year: bool = False
                      ) -> DataFrame:
    """Flagship: one row per distinct policy row with its customer, claim and
    complaint counts, payment state and claim risk."""
    t = load_insurance_tables(spark, data_dir)
    return risk.claim_risk_report_from_tables(t["customers"], t["policies"], t["claims"],
                                              t["complaints"], t["payments"], AS_OF_YEAR,
                                              keep_start_year=keep_start_year)


def pack_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows packed as semicolon-separated records with value 1."""
    return handoff.pack_transactions(_summary(spark, data_dir))


def unpack_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed summary records decoded back into summary rows."""
    return handoff.unpack_transactions(handoff.pack_transactions(_summary(spark, data_dir)))
