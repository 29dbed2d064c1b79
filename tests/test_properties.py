"""Operators checked against plain-Python versions of the same rules on
random inputs (many cases per Spark job)."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from claimscope.operators import risk, words
from claimscope.operators import transactions as tx

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Letters, punctuation, spaces, a tab, a composed e-acute and a combining accent.
line_text = st.text(alphabet=st.sampled_from(list("ab A,.\t \u00e9\u0301")), max_size=30)


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=60))
def test_word_count_matches_python_split(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    expected = Counter(tok for v in lines for tok in v.split(" "))
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert got == dict(expected)
    assert words.distinct_word_count(df).first()[0] == len(expected)


def python_payoff(amount, tenure, start, as_of, rate=0.25):
    """The yearly compounding rule, written directly."""
    value, current, matured = amount, 0, 0
    for k in range(1, max(tenure, 0) + 1):
        value = int(value * rate + value)
        if start + k == as_of:
            current = value
        matured = value
    return current, matured


terms = st.tuples(st.integers(-10**6, 10**7), st.integers(-2, 40), st.integers(1990, 2030))


@SETTINGS
@given(st.lists(terms, min_size=1, max_size=80), st.integers(1995, 2035))
def test_payoff_values_match_python(spark, cases, as_of):
    rows = [(f"P{i}", a, t, y) for i, (a, t, y) in enumerate(cases)]
    df = spark.createDataFrame(rows, "policyid string, amount long, tenure int, start_year int")
    got = {r.policyid: (r.current, r.matured)
           for r in risk.payoff_values(df, as_of_year=as_of).collect()}
    for pid, a, t, y in rows:
        assert got[pid] == python_payoff(a, t, y, as_of), (a, t, y, as_of)
    scored = risk.risk_class(risk.payoff_values(df, as_of_year=as_of)
                             .withColumn("payment_state", F.lit(None).cast("string")))
    for r in scored.collect():
        low = (r.matured - r.current) > r.current * 0.10
        assert r.risk == (1 if low else -1)


statuses = st.sampled_from(["received", "notreceived", '"received"', "rec", "", None,
                            "Received", " received"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), statuses), min_size=1, max_size=120))
def test_unfair_rule_matches_python(spark, payments):
    rows = [(f"M{i}", f"POL-{p}", "t", s) for i, (p, s) in enumerate(payments)]
    df = spark.createDataFrame(rows, "paymentid string, policyid string, transactionref string, "
                                     "status string")
    totals, invalid = Counter(), Counter()
    for _, pid, _, s in rows:
        totals[pid] += 1
        if (s or "") not in '"received"':
            invalid[pid] += 1
    expected = {pid for pid in totals if invalid[pid] >= 1
                and math.floor(totals[pid] / invalid[pid]) >= 2}
    assert {r.policyid for r in tx.unfair_payments(df).collect()} == expected


def python_clusters(rows):
    """Union-find over customer ids sharing a usable email or phone."""
    import re
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email, phone in rows:
        contacts = []
        e = (email or "").strip(" ").lower()
        if re.fullmatch(r".+@.+", e):
            contacts.append("e:" + e)
        p = (phone or "").strip(" ")
        if re.fullmatch(r"[0-9]{3}-[0-9]{3}-[0-9]{4}", p) and p != "000-000-0000":
            contacts.append("p:" + p)
        for c in contacts:
            find(cid)
            if c in owner:
                a, b = find(owner[c]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[c] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), set()).add(cid)
    return {cid: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for cid in g}


# Made-up contact data drawn from small pools so that links are frequent.
contact_rows = st.lists(st.tuples(
    st.integers(1, 40).map(str),
    st.sampled_from(["a@x.example", "B@x.example ", "b@x.example", "nope", None, "@x"]),
    st.sampled_from(["111-222-3333", "000-000-0000", "111-222-3334", "12-3", None])),
    min_size=1, max_size=60)


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(contact_rows)
def test_identity_clusters_match_union_find(spark, rows):
    from claimscope.operators.identity import customer_identity_clusters
    df = spark.createDataFrame(rows, "customerid string, emailid string, phonenos string")
    got = {r.customerid: (r.cluster_id, r.cluster_size)
           for r in customer_identity_clusters(df).collect()}
    assert got == python_clusters(rows)


@SETTINGS
@given(st.integers(1, 6), st.integers(1, 50), st.integers(1, 500))
def test_foreign_key_rounding_matches_python(spark, fanout, parents, children):
    from claimscope.operators.synth import gen_foreign_key
    df = spark.range(1, children + 1).withColumnRenamed("id", "seq")
    got = [r[0] for r in df.orderBy("seq").select(
        gen_foreign_key(F.col("seq"), fanout, parents)).collect()]
    expected = [min(max(r if fanout == 1 else round(r / fanout), 1), parents)
                for r in range(1, children + 1)]
    assert got == expected


field = st.sampled_from(["paymentid", "policyid", "", None, "P1", " P1", "received"])


@SETTINGS
@given(st.lists(st.tuples(field, field, field), min_size=1, max_size=80))
def test_header_and_blank_rules_match_python(spark, rows):
    from claimscope.sources.tables import clean_rows, drop_header_rows
    cols = ("paymentid", "policyid", "status")
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))

    def header(r):
        return r[0] == cols[0]

    def empty(v):
        return v is None or v == ""

    expected_clean = [r for r in rows if not header(r) and not empty(r[0])]
    expected_drop = [r for r in rows if not header(r) and not all(empty(v) for v in r)]
    assert sorted(map(tuple, clean_rows(df).collect()), key=str) == sorted(expected_clean, key=str)
    assert sorted(map(tuple, drop_header_rows(df).collect()), key=str) == sorted(
        expected_drop, key=str)
