"""Generated fields obey their rules, repeat under the same seed at any
parallelism, and an invalid spec is rejected before anything is written."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimscope.operators import synth
from claimscope.plans.synthetic import synthetic_dataset_job
from claimscope.queries import generation as g
from claimscope.sources.tables import read_table
from tests.helpers import scale_dir


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def names(spark, folder):
    rows = read_table(spark, folder, "person_names").orderBy("name_id").collect()
    return [r.name for r in rows]


def spec_fields(spark, folder):
    spec = synth.load_spec(read_table(spark, folder, "field_specs"), "insurance")
    return {(f.table, f.name): f for t in spec.tables for f in t.fields}


def test_numbers_in_half_open_range(spark, folder):
    fields = spec_fields(spark, folder)
    for r in g.gen_number(spark, folder).groupBy("table_name", "field_name").agg(
            F.min("value").alias("lo"), F.max("value").alias("hi")).collect():
        lo, hi = map(int, fields[(r.table_name, r.field_name)].value_range.split("-"))
        assert lo <= r.lo and r.hi < hi


def test_choices_follow_weights(spark, folder):
    rows = g.gen_choice(spark, folder).where(
        (F.col("table_name") == "payments") & (F.col("field_name") == "status")).collect()
    counts = Counter(r.value for r in rows)
    assert set(counts) == {"notreceived", "received"}
    share = counts["notreceived"] / len(rows)
    assert abs(share - 1 / 6) < 0.03


def test_phone_shape(spark, folder):
    for r in g.gen_phone(spark, folder).collect():
        a, b, c = r.value.split("-")
        assert re.fullmatch(r"\d{3}-\d{3}-\d{4}", r.value)
        assert 100 <= int(a) <= 999 and 1 <= int(b) <= 888 and 1 <= int(c) <= 9998


def test_dates_in_year_range(spark, folder):
    fields = spec_fields(spark, folder)
    for r in g.gen_date(spark, folder).collect():
        lo, hi = fields[(r.table_name, r.field_name)].value_range.split("-")
        hi = g.AS_OF_YEAR if hi == "NOW" else int(hi)
        assert int(lo) <= r.value.year <= hi


def test_names_and_emails(spark, folder, names):
    n = len(names)
    rows = {r.seq: r for r in g.gen_name(spark, folder).collect()}
    for seq, r in rows.items():
        parts = r.full_name.split(" ")
        if seq < n:
            assert parts == [names[seq]] * 3
        else:
            i = names.index(parts[0])
            assert 2 <= i <= n - 1 and parts == [names[i], names[i - 1], names[i - 2]]
        assert r.value == r.full_name[:15]
    domains = {r.domain for r in read_table(spark, folder, "mail_domains")
               .where(F.col("rank") <= 5).collect()}
    for r in g.gen_email(spark, folder).collect():
        local, domain = r.value.rsplit("@", 1)
        assert domain in domains
        assert local == rows[r.seq].full_name.replace(" ", "")


def test_same_seed_same_table_at_any_parallelism(spark, folder):
    specs = read_table(spark, folder, "field_specs")
    lookups = synth.make_lookups(read_table(spark, folder, "person_names"),
                                 read_table(spark, folder, "mail_domains"))
    spec = synth.load_spec(specs, "insurance")
    one = synth.gen_table(spark, spec, "customers", 5, lookups, 2026, num_partitions=1)
    many = synth.gen_table(spark, spec, "customers", 5, lookups, 2026, num_partitions=9)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    other = synth.gen_table(spark, spec, "customers", 6, lookups, 2026)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, one.collect()))


def test_scaled_dataset_keys_resolve(spark, folder):
    specs = read_table(spark, folder, "field_specs")
    lookups = synth.make_lookups(read_table(spark, folder, "person_names"),
                                 read_table(spark, folder, "mail_domains"))
    tables = synth.gen_dataset(spark, specs, "insurance", 3, lookups, 2026, scale=3)
    spec = synth.load_spec(specs, "insurance")
    coverage = {r.table_name: r for r in synth.key_coverage(spec, tables).collect()}
    assert coverage["payments"].child_rows == 9000
    assert all(r.unresolved == 0 for r in coverage.values())
    assert tables["customers"].select("customerid").distinct().count() == 3000


def test_broken_spec_fails_before_writing(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="claimscope-test-"), "generated")
    with pytest.raises(ValueError, match="unknown_type"):
        synthetic_dataset_job(spark, folder, out, "broken", seed=1, as_of_year=2026)
    assert not os.path.exists(out)


@pytest.mark.parametrize("query", [g.gen_identity, g.gen_number, g.gen_choice, g.gen_phone])
def test_fields_without_names_need_no_join(spark, folder, query):
    assert "Join" not in query(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_empty_rules_count_as_missing(spark, folder):
    specs = read_table(spark, folder, "field_specs").where("spec_name = 'insurance'")
    emptied = specs.withColumns({c: F.coalesce(c, F.lit("")) for c in ("ref", "value_range")})
    assert synth.spec_problems(emptied).count() == 0
    assert synth.load_spec(emptied, "insurance") == synth.load_spec(specs, "insurance")
    undated = emptied.withColumn("value_range", F.lit(""))
    problems = {(r.field_name, r.problem) for r in synth.spec_problems(undated).collect()}
    assert problems == {(r.field_name, "bad_range") for r in specs.where("field_type = 'date'").collect()}


def test_names_are_numbered_across_ranges(spark):
    ids = [1, 2, 5, 9, 10, 11, 40, 41, 1000]
    names = spark.createDataFrame([(i, f"n{i}") for i in reversed(ids)], "name_id long, name string")
    numbered, n = synth.indexed_names(names, range_ids=10)
    assert n == len(ids) and {tuple(r) for r in numbered.collect()} == {(k, f"n{i}") for k, i in enumerate(ids)}
