"""Reports without a fixed output (the audit sample, payoff quantiles), and
retention worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimscope.operators import reports
from claimscope.operators.risk import claim_risk_report_from_tables
from claimscope.queries import insurance
from claimscope.queries import reports as report_queries
from claimscope.schemas import RAW_COLUMNS
from tests.helpers import scale_dir


def test_audit_sample_is_repeatable_subset(spark):
    folder = scale_dir("sf0.01")
    report = insurance.claim_risk_report(spark, folder, keep_start_year=True)
    high = report.where(F.col("risk") == -1)
    first = reports.audit_sample_high_risk(report, fraction=0.2, seed=11)
    again = reports.audit_sample_high_risk(report.repartition(13), fraction=0.2, seed=11)
    rows = sorted(map(tuple, first.collect()), key=str)
    assert rows == sorted(map(tuple, again.collect()), key=str)
    population = {tuple(r) for r in high.select(*first.columns).collect()}
    assert set(rows) <= population
    n = high.count()
    assert abs(len(rows) - 0.2 * n) < 5 * (0.2 * 0.8 * n) ** 0.5
    other = reports.audit_sample_high_risk(report, fraction=0.2, seed=12).collect()
    assert sorted(map(tuple, other), key=str) != rows


def test_policy_rows_are_drawn_one_by_one(spark):
    # Made-up policies that differ in their premium only; without a tenure their risk is high.
    raw = {n: spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS[n])) for n in RAW_COLUMNS}
    raw["policies"] = spark.range(2000).selectExpr("'P' policyid", "'1' customerid", "string(id) premium",
                                                   "'100' avgclaimamount", "'0' tenure", "'2020-01-01' date")
    report = claim_risk_report_from_tables(**raw, keep_start_year=True)
    drawn = reports.audit_sample_high_risk(report, fraction=0.5, seed=3).count()
    assert 850 < drawn < 1150


def test_sample_rate_holds_per_group(spark):
    rows = spark.range(200000).select(F.col("id").cast("string").alias("policyid"),
                                      (F.col("id") % 4).alias("g"))
    sample = reports.bernoulli_sample(rows, 0.01, 3, ["policyid"])
    for r in sample.groupBy("g").count().collect():
        assert abs(r["count"] - 500) < 5 * (500 * 0.99) ** 0.5


def test_payoff_quantiles_rank_error(spark):
    folder = scale_dir("sf0.01")
    values = sorted(r.matured for r in insurance.payoff_values(spark, folder).collect()
                    if r.matured is not None)
    n = len(values)
    for row in report_queries.approx_payoff_quantiles(spark, folder).collect():
        lo = sum(v < row.matured_estimate for v in values)
        hi = sum(v <= row.matured_estimate for v in values)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_retention_of_cohorts(spark):
    # Made-up policies: customer, tenure, start date.
    held = [("1", "2", "2019-05-01"), ("1", "1", "2022-01-01"), ("1", "1", "2022-01-01"),
            ("2", "3", "2019-01-01"), ("3", "1", "2020-01-01"), ("3", "0", "2010-01-01"),
            ("4", "x", "2020-01-01"), ("4", "2", None), ("5", "-1", "2020-01-01"),
            ("unknown", "5", "2020-01-01"), (None, "5", "2020-01-01"),
            ("6", "2147483647", "2147483637-01-01"), ("6", "3", "2147483645-01-01"), ("7", "1", "2147483647-01-01")]
    policies = spark.createDataFrame(
        [(f"POL-{i}", customer, "100", "300000", tenure, date)
         for i, (customer, tenure, date) in enumerate(held)],
        ", ".join(f"{c} string" for c in RAW_COLUMNS["policies"]))
    customers = spark.createDataFrame([(str(i),) for i in (1, 1, 2, 3, 4, 5, 6, 7)], "customerid string")
    found = reports.customer_retention_cohorts(customers, policies)
    assert sorted(map(tuple, found.collect())) == [
        (2020, 2020, 2, 1.0), (2020, 2021, 2, 1.0), (2020, 2022, 1, 0.5), (2020, 2023, 1, 0.5),
        (2021, 2021, 1, 1.0)] + [(2147483638, y, 1, 1.0) for y in range(2147483638, 2147483648)]
