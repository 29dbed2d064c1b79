"""Raw ingest keeps parsable rows typed and quarantines the rest with their
raw text and the first failing column."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from claimscope.plans.ingest import raw_table_ingest, read_quarantine, read_typed
from claimscope.schemas import RAW_COLUMNS


def test_ingest_classes_types_and_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="claimscope-ingest-")
    cols = RAW_COLUMNS["policies"]
    rows = [cols,
            ["P1", "1", " 42", "250000", "5", "2019-04-02"],
            ["P2", "1", "", None, "five", "2019-04-02"],
            ["P3", "1", "10", "3.5e5", "5", "2020-02-30"],
            ["", None, None, None, None, None],
            ["P4", "1", "-3", "+7", "0", " 2020-02-29 "]]
    table = pa.Table.from_pylist([dict(zip(cols, r)) for r in rows],
                                 schema=pa.schema([(c, pa.string()) for c in cols]))
    pq.write_table(table, os.path.join(folder, "policies.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="claimscope-out-"), "ingest")
    counts = raw_table_ingest(spark, folder, out, tables=("policies",)).collect()
    assert [tuple(r) for r in counts] == [("policies", 6, 1, 1, 2, 2)]
    typed = {r.policyid: r for r in read_typed(spark, out, "policies").collect()}
    assert typed["P1"].premium == 42 and typed["P4"].avgclaimamount == 7
    assert str(typed["P4"].date) == "2020-02-29" and typed["P4"].tenure == 0
    quarantine = {r.raw_fields["policyid"]: r for r in read_quarantine(
        spark, out, ("policies",)).collect()}
    assert quarantine["P2"].failing_column == "tenure"
    assert quarantine["P3"].failing_column == "avgclaimamount"
    assert quarantine["P3"].raw_fields["date"] == "2020-02-30"


def test_ingest_rerun_replaces_outputs(spark):
    folder = tempfile.mkdtemp(prefix="claimscope-ingest-")
    cols = RAW_COLUMNS["payments"]
    rows = [cols, ["M1", "P1", "t", "received", "2020-01-01", "f"],
            ["M2", "P1", "t", "received", "2020-13-01", "f"]]
    table = pa.Table.from_pylist([dict(zip(cols, r)) for r in rows],
                                 schema=pa.schema([(c, pa.string()) for c in cols]))
    pq.write_table(table, os.path.join(folder, "payments.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="claimscope-out-"), "ingest")
    first = [tuple(r) for r in raw_table_ingest(spark, folder, out, tables=("payments",)).collect()]
    second = [tuple(r) for r in raw_table_ingest(spark, folder, out, tables=("payments",)).collect()]
    assert first == second == [("payments", 3, 1, 0, 1, 1)]
    assert read_typed(spark, out, "payments").count() == 1
    assert read_quarantine(spark, out, ("payments",)).count() == 1
