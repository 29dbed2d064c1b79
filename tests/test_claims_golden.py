"""Hand-worked insurance fixture covering the summary and risk rules.

Customers 1, 2 and 3; every policy insures 250000 from 1 March of its start
year; the as-of year is 2019. Activity on the unknown policy PLY-99 must never
reach the summary. Header and blank rows are mixed in and must be ignored.
"""

from __future__ import annotations

import pytest

from claimscope.operators import risk
from claimscope.operators import transactions as tx
from claimscope.plans.handoff import pack_transactions, unpack_transactions
from claimscope.schemas import RAW_COLUMNS
from claimscope.sources.tables import clean_rows


def table(spark, name, rows):
    cols = RAW_COLUMNS[name]
    header = tuple(cols)
    blank = ("",) + (None,) * (len(cols) - 1)
    padded = [tuple(r) + (None,) * (len(cols) - len(r)) for r in rows]
    data = [header] + padded[:1] + [blank] + padded[1:] + [header]
    schema = ", ".join(f"{c} string" for c in cols)
    return clean_rows(spark.createDataFrame(data, schema))


@pytest.fixture(scope="module")
def fixture_tables(spark):
    customers = table(spark, "customers", [("1",), ("2",), ("3",)])
    terms = [("PLY-1", "1", "5", "2015"), ("PLY-2", "1", "5", "2015"), ("PLY-3", "2", "5", "2014"),
             ("PLY-4", "2", "5", "2019"), ("PLY-5", "2", "5", "2010"), ("PLY-6", "1", "0", "2015"),
             ("PLY-7", "1", "6", "2018"), ("PLY-8", "9", "5", "2015")]
    policies = table(spark, "policies", [(p, c, "3000", "250000", t, f"{y}-03-01")
                                         for p, c, t, y in terms])
    claims = table(spark, "claims", [("C1", "PLY-2"), ("C2", "PLY-2"), ("C3", "PLY-3"),
                                     ("C9", "PLY-99")])
    complaints = table(spark, "complaints", [("M1", "PLY-2", "t", "d", "resolved"),
                                             ("M2", "PLY-2", "t", "d", "rejected"),
                                             ("M3", "PLY-2", "t", "d", "resolved"),
                                             ("M4", "PLY-3", "t", "d", "resolved"),
                                             ("M9", "PLY-99", "t", "d", "resolved")])
    statuses = {"PLY-1": "RRR", "PLY-2": "NRR", "PLY-3": "NNR", "PLY-4": "NR", "PLY-6": "N",
                "PLY-7": "NRR", "PLY-99": "N"}
    pay_rows = []
    for policy, marks in statuses.items():
        for i, m in enumerate(marks):
            pay_rows.append((f"P-{policy}-{i}", policy, "tx",
                             "received" if m == "R" else "notreceived"))
    payments = table(spark, "payments", pay_rows)
    return customers, policies, claims, complaints, payments


EXPECTED_REPORT = {
    ("PLY-1", "1", 1, None, None, 1),
    ("PLY-2", "1", 2, 3, "unfair", -1),
    ("PLY-3", "2", 1, 1, None, -1),
    ("PLY-4", "2", 1, None, "unfair", 1),
    ("PLY-5", "2", 1, None, None, 1),
    ("PLY-6", "1", 1, None, None, -1),
    ("PLY-7", "1", 1, None, "unfair", 1),
    ("PLY-8", None, None, None, None, 1),
}


def test_summary(fixture_tables):
    summary = tx.transaction_summary(*fixture_tables)
    got = {tuple(r) for r in summary.collect()}
    assert got == {r[:5] for r in EXPECTED_REPORT if r[1] is not None}


def test_report(fixture_tables):
    summary = tx.transaction_summary(*fixture_tables)
    report = risk.claim_risk_report(fixture_tables[1], summary, as_of_year=2019)
    assert {tuple(r) for r in report.collect()} == EXPECTED_REPORT


def test_true_zero_claims(fixture_tables):
    summary = tx.transaction_summary(*fixture_tables, floor_at_one=False)
    counts = {r.policyid: r.claim_count for r in summary.collect()}
    assert counts["PLY-1"] == 0 and counts["PLY-2"] == 2


def test_payoff_values(spark, fixture_tables):
    terms = risk.policy_terms(fixture_tables[1])
    values = {r.policyid: (r.current, r.matured)
              for r in risk.payoff_values(terms, as_of_year=2019).collect()}
    assert values["PLY-1"] == (610351, 762938)
    assert values["PLY-3"] == (762938, 762938)
    assert values["PLY-4"] == (0, 762938)
    assert values["PLY-5"] == (0, 762938)
    assert values["PLY-6"] == (0, 0)
    assert values["PLY-7"] == (312500, 953672)


def test_schedule_truncates_each_year(spark):
    terms = spark.createDataFrame([("A", 250000, 6, 2015), ("B", -7, 2, 2000), ("C", 5, 0, 2000)],
                                  "policyid string, amount long, tenure int, start_year int")
    rows = {(r.policyid, r.year): r.payoff for r in risk.payoff_schedule(terms).collect()}
    assert [rows[("A", y)] for y in range(2016, 2022)] == [312500, 390625, 488281, 610351,
                                                         762938, 953672]
    assert [rows[("B", 2001)], rows[("B", 2002)]] == [-8, -10]
    assert not any(k[0] == "C" for k in rows)


def test_null_terms_give_null_risk(spark):
    policies = table(spark, "policies", [("X1", "1", "1", "n/a", "5", "2015-01-01"),
                                         ("X2", "1", "1", "1000", "", "2015-01-01"),
                                         ("X3", "1", "1", "1000", "5", None),
                                         ("X4", "1", "1", " 1000", "5", "2015/01/01")])
    summary = spark.createDataFrame([], "policyid string, customerid string, claim_count long, "
                                        "complaint_count long, payment_state string")
    report = risk.claim_risk_report(policies, summary, as_of_year=2019)
    assert {r.policyid: r.risk for r in report.collect()} == {"X1": None, "X2": None,
                                                               "X3": None, "X4": None}


def test_start_year_rules(spark):
    policies = table(spark, "policies", [("A", "1", "", "", "", "2019-04-02"),
                                         ("B", "1", "", "", "", "04-02-2019"),
                                         ("C", "1", "", "", "", "2019/04/02"),
                                         ("D", "1", "", "", "", None)])
    got = {r.policyid: r.start_year for r in risk.policy_start_year(policies).collect()}
    assert got == {"A": 2019, "B": 4, "C": None, "D": None}


def test_payment_validity(spark):
    statuses = ["received", '"received"', "rec", "", None, "notreceived", "Received",
                " received", "received "]
    payments = spark.createDataFrame([(f"P{i}", "POL-1", "t", s) for i, s in enumerate(statuses)],
                                     "paymentid string, policyid string, transactionref string, "
                                     "status string")
    invalid = {r.status for r in tx.invalid_payments(payments).collect()}
    assert invalid == {"notreceived", "Received", " received", "received "}


def test_unfair_rule(spark):
    rows = []
    for policy, n_invalid, n_total in [("A", 1, 3), ("B", 2, 3), ("C", 3, 3), ("D", 0, 4)]:
        for i in range(n_total):
            rows.append((f"{policy}{i}", policy, "t", "notreceived" if i < n_invalid else "received"))
    payments = spark.createDataFrame(rows, "paymentid string, policyid string, "
                                           "transactionref string, status string")
    assert {r.policyid for r in tx.unfair_payments(payments).collect()} == {"A"}


def test_pack_round_trip(fixture_tables):
    summary = tx.transaction_summary(*fixture_tables)
    packed = {r.key for r in pack_transactions(summary).collect()}
    assert "PLY-1;1;1;None;None" in packed and "PLY-2;1;2;3;unfair" in packed
    back = unpack_transactions(pack_transactions(summary))
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in summary.collect()}


def test_one_pass_report_equals_summary_report(fixture_tables):
    one_pass = risk.claim_risk_report_from_tables(*fixture_tables, as_of_year=2019)
    assert {tuple(r) for r in one_pass.collect()} == EXPECTED_REPORT


def test_long_tenures_are_exact_and_bounded(spark):
    # Tenures far past the folded years: values settle (|amount| <= 3) or overflow.
    terms = spark.createDataFrame(
        [("S", 3, 300, 2000), ("G", 250000, 300, 2000), ("H", 5, 10000, 2000),
         ("Y", 100, 5, 2147483646)],
        "policyid string, amount long, tenure int, start_year int")
    rows = risk.payoff_schedule(terms)
    counts = {r.policyid: r["count"] for r in rows.groupBy("policyid").count().collect()}
    assert counts == {"S": 300, "G": 300, "H": 10000, "Y": 5}
    last = {r.policyid: r.payoff for r in rows.where(
        "policyid <> 'Y' AND year = start_year + tenure").collect()}
    assert last["S"] == 3 and last["G"] is None and last["H"] is None
    values = {r.policyid: (r.current, r.matured)
              for r in risk.payoff_values(terms, as_of_year=2290).collect()}
    assert values["S"] == (3, 3) and values["G"] == (None, None)
    years = [r.year for r in rows.where("policyid = 'Y'").orderBy("payoff").collect()]
    assert years[0] == 2147483647 and years[1:] == [None] * 4
    empty = spark.createDataFrame([], "policyid string, payment_state string, current long, "
                                      "matured long")
    assert risk.risk_class(empty).count() == 0


def test_payoff_of_a_long_term_at_a_low_rate(spark):
    from claimscope.functions.payoff import payoff_current_and_matured
    from pyspark.sql import functions as F
    amount = 150
    for _ in range(400):
        amount = int(amount * 0.01 + amount)
    row = spark.sql("select 150L as a, 400 as t, 1700 as y").select(
        payoff_current_and_matured(F.col("a"), F.col("t"), F.col("y"), 2100, 0.01).alias("v")).first()
    assert amount == 5043 and tuple(row.v) == (amount, amount)
