"""The two claims jobs end to end on hand-built raw tables: Parquet summary,
SequenceFile hand-off, CSV report with a header of named columns."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from claimscope.plans.claims_jobs import claim_risk_report_job, transaction_summary_job
from claimscope.schemas import RAW_COLUMNS


def write_raw(folder, table, rows):
    cols = RAW_COLUMNS[table]
    data = [dict(zip(cols, tuple(r) + (None,) * (len(cols) - len(r)))) for r in
            [tuple(cols)] + list(rows)]
    path = os.path.join(folder, f"{table}.parquet")
    pq.write_table(pa.Table.from_pylist(data, schema=pa.schema([(c, pa.string()) for c in cols])),
                   path)
    return path


def test_summary_then_risk_job(spark):
    folder = tempfile.mkdtemp(prefix="claimscope-jobs-")
    inputs = {
        "customers": write_raw(folder, "customers", [("1",), ("2",)]),
        "policies": write_raw(folder, "policies", [
            ("P1", "1", "1", "250000", "5", "2015-03-01"),
            ("P2", "2", "1", "250000", "5", "2015-03-01"),
            ("P3", "9", "1", "250000", "5", "2015-03-01")]),
        "claims": write_raw(folder, "claims", [("C1", "P1"), ("C2", "P1")]),
        "complaints": write_raw(folder, "complaints", [("M1", "P2", "t", 'said "hi"', " ")]),
        "payments": write_raw(folder, "payments", [
            ("A1", "P2", "t", "notreceived"), ("A2", "P2", "t", "received"),
            ("A3", "P2", "t", '"received"')]),
    }
    out = os.path.join(tempfile.mkdtemp(prefix="claimscope-out-"), "claims")
    handoff = transaction_summary_job(spark, inputs, out)
    summary = {tuple(r) for r in spark.read.parquet(handoff.summary_path).collect()}
    assert summary == {("P1", "1", 2, None, None), ("P2", "2", 1, 1, "unfair")}
    report = claim_risk_report_job(spark, inputs["policies"], handoff.handoff_glob, out,
                                   as_of_year=2019)
    assert {tuple(r) for r in report.collect()} == {
        ("P1", "1", 2, None, None, 1), ("P2", "2", 1, 1, "unfair", -1),
        ("P3", None, None, None, None, 1)}
    first_lines = {open(f, encoding="utf-8").readline().rstrip("\n")
                   for f in glob.glob(os.path.join(out, "report", "part-*"))}
    assert first_lines == {"policyid,customerid,claim_count,complaint_count,payment_state,risk"}
    # A rerun replaces the outputs instead of adding to them.
    again = transaction_summary_job(spark, inputs, out)
    assert spark.read.parquet(again.summary_path).count() == 2
    report_again = claim_risk_report_job(spark, inputs["policies"], again.handoff_glob, out,
                                         as_of_year=2019)
    assert report_again.count() == 3


def test_word_statistics_job(spark):
    from claimscope.plans.word_stats import read_counts, word_statistics_job
    folder = tempfile.mkdtemp(prefix="claimscope-corpus-")
    for name, lines in {"one.txt": ["a  b ", "", "A a,"], "two.txt": ["a\tb b"]}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    out = os.path.join(tempfile.mkdtemp(prefix="claimscope-out-"), "words")
    stats = word_statistics_job(spark, folder, out)
    expected = {"": 3, "a": 1, "b": 2, "A": 1, "a,": 1, "a\tb": 1}
    assert stats.distinct_words == len(expected)
    assert {r.word: r["count"] for r in read_counts(spark, stats).collect()} == expected
    lines = sorted(line.rstrip("\n") for f in glob.glob(os.path.join(out, "counts", "part-*"))
                   for line in open(f, encoding="utf-8"))
    assert lines == sorted(f"{w} {n}" for w, n in expected.items())
