"""Cover checks, journeys, arrears, exposure and phrases on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from claimscope.operators import cover, premiums, words
from claimscope.operators.backtest import rating_hits
from claimscope.operators.journeys import customer_journeys
from claimscope.plans.portfolio_jobs import claim_cover_check_job, claim_risk_backtest_job
from claimscope.schemas import RAW_COLUMNS


def raw(spark, name, rows):
    cols = RAW_COLUMNS[name]
    return spark.createDataFrame([tuple(r) + (None,) * (len(cols) - len(r)) for r in rows],
                                 ", ".join(f"{c} string" for c in cols))


def claim(claimid, policyid, day, kind="FIRE", file=None):
    return claimid, policyid, None, day, kind, None, file


POLICIES = [("P1", "1", "9", "100", "1", "2016-02-29"), ("P1", "1", "9", "100", "1", "2018-01-01"),
            ("P2", "1", "9", "100", "99999999999", "2020-01-01"), ("P3", "2", "9", "100", "0", "2020-01-01"),
            ("P4", "2", "9", "100", "5", "2020-02-30"), ("P4", "2", "9", "100", "1", "2020-01-01"),
            ("P5", "3", "9", "100", "x", "2020-01-01")]


def test_claims_against_cover(spark):
    claims = [claim("a", "P1", "2017-02-27"), claim("b", "P1", "2017-02-28"), claim("c", "P1", " 2018-12-31 "),
              claim("d", "P2", "9999-12-31"), claim("e", "P3", "2020-01-01"), claim("f", "P4", "2021-06-01"),
              claim("g", "P4", "2020-06-01"), claim("h", "P5", "2020-06-01"), claim("i", "p1", "2020-06-01"),
              claim("j", None, "2020-06-01"), claim("k", "P1", "soon"), claim("l", "P2", "2021-01-01", " fire"),
              claim("m", "P2", "2021-01-01", "Fire "), claim("m", "P2", "2021-01-01", "FIRE", "again.csv"),
              claim("n", "P2", "2021-01-01", None)]
    found = {"a": "covered", "b": "not_covered", "c": "covered", "d": "covered", "e": "not_covered",
             "f": "cover_unknown", "g": "covered", "h": "cover_unknown", "i": "unknown_policy", "j": "unknown_policy",
             "k": "undated", "l": "covered", "m": "covered", "n": "covered"}
    policies, claims = raw(spark, "policies", POLICIES), raw(spark, "claims", claims)
    got = cover.claim_cover_check(policies, claims).collect()
    assert len(got) == 15 and {(r.claimid, r.finding) for r in got} == set(found.items())
    assert {r.claimid: r.repeats for r in got if r.repeats} == {"l": 1, "m": 1}

    out = tempfile.mkdtemp(prefix="claimscope-out-")
    for _ in range(2):  # a rerun replaces both tables
        paths = claim_cover_check_job(policies, claims, out)
        payable = {r.claimid for r in spark.read.parquet(paths.payable_path).collect()}
        assert payable == {"a", "c", "d", "g", "n"} and spark.read.parquet(paths.held_path).count() == 10


def test_time_at_risk(spark):
    policies = [("P1", "1", "9", "100", "2", "2023-12-31"), ("P1", "1", "8", "50", "1", "2024-01-01"),
                ("P2", "1", "9", "x", "1", "2024-01-01")]
    claims = [claim("a", "P1", "2023-12-31"), claim("b", "P1", "2024-12-31"), claim("c", "P1", "2025-01-01"),
              claim("d", "P2", "2024-01-01"), claim("e", "P1", "2023-12-30")]
    got = cover.exposure_analysis(raw(spark, "policies", policies), raw(spark, "claims", claims), 2024).collect()
    rows = {(r.year, r.policy_year): (r.exposure_years, r.claims, int(r.claim_cost)) for r in got}
    assert rows == {(2023, 1): (pytest.approx(1 / 365), 1, 100), (2024, 1): (pytest.approx((365 + 366) / 366), 1, 50),
                    (2024, 2): (pytest.approx(1 / 366), 1, 100)}


def test_journey_counts_days_over_all_policies(spark):
    policies = [("P1", "1", None, None, None, "2020-01-01"), ("P2", "1", None, None, None, "2020-01-05"),
                ("P2", "2", None, None, None, "no"), ("P3", "9", None, None, None, "2020-01-01")]
    got = customer_journeys(
        raw(spark, "customers", [("1",), ("2",), ("1",)]), raw(spark, "policies", policies),
        raw(spark, "claims", [claim("a", "P1", "2020-01-05"), claim("a", "P1", "2020-01-05"), claim("b", "P3", "2020-01-05")]),
        raw(spark, "complaints", [("m", "P2", None, None, None, "2020-01-15"), ("n", "P2", None, None, None, None)]),
        raw(spark, "payments", [("x", "P2", None, None, "2020-01-05")])).collect()
    assert sorted((r.customerid, r.policyid, r.kind, r.event_id, r.event_date.day, r.days_since_previous) for r in got) == [
        ("1", "P1", "claim", "a", 5, 4), ("1", "P1", "policy", "P1", 1, None), ("1", "P2", "complaint", "m", 15, 10),
        ("1", "P2", "payment", "x", 5, 4), ("1", "P2", "policy", "P2", 5, 4), ("2", "P2", "complaint", "m", 15, 10),
        ("2", "P2", "payment", "x", 5, None)]


def test_runs_of_missed_dues_go_on_over_months(spark):
    marks = {"behind": "rmmrmmmm", "paid": "mmmr", "never": "mmm", "later": "r", "broken": "mmmmmrm"}
    rows = [(100 * k + i, policy, dt.date(2020, 1, 1) + dt.timedelta(days=20 * i), "received" if m == "r" else "notreceived")
            for k, (policy, own) in enumerate(marks.items()) for i, m in enumerate(own)]
    rows += [(900, "later", dt.date(2021, 1, 1), "no"), (901, "later", None, "no"), (902, "behind", dt.date(2020, 5, 20), None),
             (903, "behind", dt.date(2020, 5, 20), "Received")]
    dues = spark.createDataFrame(rows, "due_id long, policyid string, due_on date, status string")
    got = {r.policyid: tuple(r)[1:] for r in premiums.premium_arrears(dues, "2020-12-31").collect()}
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=20 * n)
    assert got == {"behind": (1, dt.date(2020, 5, 20), 4, 7, 10), "never": (3, day(0), 3, 3, 3), "broken": (1, day(6), 5, 6, 7)}


def test_arrears_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(premiums, "TASK_ROWS", 100)
    dues = spark.range(3000).selectExpr("id as due_id", "concat('P', id % 1000) as policyid",
                                        "date_add(date'2020-01-01', cast(id div 1000 as int)) as due_on", "'late' as status")
    found = premiums.premium_arrears(dues, "2020-12-31")
    assert found.rdd.getNumPartitions() == 30
    assert found.where("missed_in_a_row = 3 and dues = 3").count() == 1000


def test_phrases(spark):
    lines = spark.createDataFrame([("a a  a",), ("b c ",), ("b c",), ("b\tc d",), ("",), ("a b",), ("b a",), ("c",)], "value string")
    got = {(r.first_word, r.second_word): r["count"] for r in words.phrase_index(lines).collect()}
    # (b, a) is as frequent as (a, b), but less than its words let expect.
    assert got == {("a", "a"): 2, ("b", "c"): 2, ("b\tc", "d"): 1, ("a", "b"): 1}


def test_claims_are_rated_by_what_was_known(spark):
    customers = raw(spark, "customers", [("1",)])
    policies = raw(spark, "policies", [("P1", "1", "9", "1000", "5", "2020-01-01"), ("P2", "9", "9", "1000", "5", "2020-01-01"),
                                       ("P3", "1", "9", "x", "5", "2020-01-01"), ("P4", "1", "9", "1000", "0", "2020-01-01"),
                                       ("P4", "1", "9", "1000", "5", "2020-01-01")])
    payments = raw(spark, "payments", [(str(i), p, None, status, day) for i, (p, status, day) in enumerate([
        ("P1", "received", "2021-01-01"), ("P1", "notreceived", "2021-06-01"), ("P1", "late", "soon"),
        ("P2", "received", "2021-01-01"), ("P2", "notreceived", "2021-01-01")])])
    claims = raw(spark, "claims", [claim("a", "P1", "2021-06-01"), claim("b", "P1", "2021-06-02"), claim("c", "P2", "2022-01-01"),
                                   claim("d", "P3", "2022-01-01"), claim("e", "P4", "2022-01-01"), claim("f", None, "2022-01-01"),
                                   claim("g", "P1", "2025-01-01"), claim("h", "P1", "never"), claim("i", "P1", "2022-01-01"),
                                   claim("a", "P1", "2021-06-01")])
    day = dt.date(2023, 1, 1)
    reviews = [(1, c, " Cleared ", day) for c in "abcdefgh"] + [
        (2, "a", "CONFIRMED", day), (3, "a", "open", day), (4, "i", "open", day), (0, "b", "confirmed", dt.date(2022, 1, 1))]
    reviews = spark.createDataFrame(reviews, "review_id long, claimid string, outcome string, decided_on date")
    # Payoffs of 1000 over five years: 1250, 1562, 1952, 2440, 3050.
    out = tempfile.mkdtemp(prefix="claimscope-out-")
    for _ in range(2):  # a rerun replaces the ratings
        path = claim_risk_backtest_job(customers, policies, claims, payments, reviews, out)
    got = {r.claimid: (r.rating, r.outcome) for r in spark.read.parquet(path).collect()}
    assert got == {"a": ("low", "confirmed"), "b": ("high", "cleared"), "c": ("low", "cleared"), "d": ("unrated", "cleared"),
                   "e": ("high", "cleared"), "f": ("unrated", "cleared"), "g": ("high", "cleared")}
    assert {tuple(r) for r in rating_hits(spark.read.parquet(path)).where("year = 2021").collect()} == {
        (2021, "low", 1, 1, 1.0), (2021, "high", 1, 0, 0.0)}
