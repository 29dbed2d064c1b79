"""Physical plan properties of the main queries, as Catalyst plans them for
large inputs (broadcast joins disabled, so sort-merge joins are chosen)."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from claimscope.queries import insurance, reports
from tests.helpers import scale_dir


@pytest.fixture()
def large_input_planning(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def scans_of(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines()
            if "FileScan parquet" in line and f"/{table}.parquet" in line]


def test_flagship_plan(spark, large_input_planning):
    plan = plan_text(insurance.claim_risk_report(spark, scale_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert shuffles(plan) <= 6
    payments = scans_of(plan, "payments")
    assert len(payments) == 1
    read = re.search(r"ReadSchema: struct<([^>]*)>", payments[0]).group(1)
    assert set(re.findall(r"(\w+):", read)) == {"paymentid", "policyid", "status"}
    assert "PushedFilters: [" in payments[0] and "paymentid" in payments[0]


def test_summary_plan(spark, large_input_planning):
    plan = plan_text(insurance.transaction_summary(spark, scale_dir("sf0.01")))
    assert shuffles(plan) <= 6
    for table in ("customers", "policies", "claims", "complaints", "payments"):
        assert len(scans_of(plan, table)) == 1, table


def test_claims_on_high_risk_policies_plan(spark, large_input_planning):
    plan = plan_text(reports.early_intervention_claims(spark, scale_dir("sf0.01")))
    assert shuffles(plan) <= 6
