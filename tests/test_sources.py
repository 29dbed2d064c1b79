"""Round trips and edge cases of the text, CSV and SequenceFile sources."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import LongType, StringType, StructField, StructType
from claimscope.sources.sequencefile import sequencefile_scan, sequencefile_sink
from claimscope.sources.text import read_word_count_lines, text_scan, text_sink


def scratch() -> str:
    return tempfile.mkdtemp(prefix="claimscope-test-")


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def test_text_round_trip(spark):
    folder = scratch()
    lines = ["a  b ", "", "\ttab", "x"]
    write_lines(folder, "c.txt", lines)
    assert sorted(r.value for r in text_scan(spark, folder).collect()) == sorted(lines)
    counts = spark.createDataFrame([("a\tb", 2), ("", 5), ("é", 1)], "word string, count long")
    out = os.path.join(scratch(), "counts")
    text_sink(counts, out)
    assert sorted(r.value for r in text_scan(spark, out).collect()) == sorted(
        ["a\tb 2", " 5", "é 1"])
    back = {(r.word, r["count"]) for r in read_word_count_lines(spark, out).collect()}
    assert back == {("a\tb", 2), ("", 5), ("é", 1)}


def test_sequencefile_round_trip_and_overwrite(spark):
    schema = StructType([StructField("key", StringType()), StructField("value", LongType())])
    records = spark.createDataFrame([("PLY-1;1;1;None;None", 1), ("PLY-2;1;2;3;unfair", 1)], schema)
    folder = os.path.join(scratch(), "transactions")
    glob = sequencefile_sink(records, folder)
    assert {tuple(r) for r in sequencefile_scan(spark, glob).collect()} == {
        ("PLY-1;1;1;None;None", 1), ("PLY-2;1;2;3;unfair", 1)}
    sequencefile_sink(records.limit(1), folder, mode="overwrite")
    assert sequencefile_scan(spark, glob).count() == 1


def test_header_and_blank_rules(spark):
    from claimscope.sources.tables import clean_rows, drop_header_rows
    cols = "paymentid string, policyid string, status string"
    rows = [("paymentid", "policyid", "status"), ("", None, None), ("", "POL-1", ""),
            (None, None, None), ("P1", "POL-1", "received"), ("P1", "POL-1", "received"),
            ("paymentid", "x", "y")]
    df = spark.createDataFrame(rows, cols)
    # A row with an empty key but other values is not blank for drop_header_rows,
    # but every job drops rows whose key is empty.
    assert sorted(map(tuple, drop_header_rows(df).collect()), key=str) == sorted(
        [("", "POL-1", ""), ("P1", "POL-1", "received"), ("P1", "POL-1", "received")], key=str)
    kept = sorted(map(tuple, clean_rows(df).collect()), key=str)
    assert kept == [("P1", "POL-1", "received"), ("P1", "POL-1", "received")]


def test_socket_feed_is_configured_not_started(spark):
    from claimscope.streaming.lines import stream_lines
    lines = stream_lines(spark, "socket", host="feed.example", port=9999)
    assert lines.isStreaming
    assert lines.columns == ["event_id", "client", "sent_at", "received_at", "value"]
