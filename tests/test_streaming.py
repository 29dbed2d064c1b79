"""Streaming jobs: per-batch restarts, restarts from a checkpoint, and
results that do not depend on how the input was cut into micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from claimscope.streaming import lines as stream_text

T0 = dt.datetime(2026, 11, 2, 9, 0, 0, tzinfo=dt.timezone.utc)


def feed_rows(spec):
    """spec: list of (event_id, client, sent offset s or None, received offset s, text)."""
    return [{"event_id": e, "client": c,
             "sent_at": None if s is None else T0 + dt.timedelta(seconds=s),
             "received_at": T0 + dt.timedelta(seconds=r), "value": v}
            for e, c, s, r, v in spec]


FEED_SCHEMA = pa.schema([("event_id", pa.int64()), ("client", pa.string()),
                         ("sent_at", pa.timestamp("us", tz="UTC")),
                         ("received_at", pa.timestamp("us", tz="UTC")),
                         ("value", pa.string())])


def write_files(folder, chunks, schema=FEED_SCHEMA, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(chunks, start):
        table = pa.Table.from_pylist(rows, schema=schema)
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def count_table(path, **options):
    return stream_text.batch_count_table(path, **options)


def one_batch(spark, word, n):
    return spark.createDataFrame([(T0, word, n)], "batch_start timestamp, word string, count long")


def test_reads_touch_the_merged_table_and_later_batches_only(spark):
    path = tempfile.mkdtemp(prefix="claimscope-run-")
    table = count_table(path, merge_every=4)
    for batch_id in range(10):
        table.add(one_batch(spark, f"w{batch_id % 2}", 1), batch_id)
    current = table.read(spark)
    assert {(r.word, r["count"]) for r in current.collect()} == {("w0", 5), ("w1", 5)}
    folders = {os.path.dirname(f).split("/counts/")[1] for f in current.inputFiles()}
    assert {f for f in folders if f.startswith("batches")} == {f"batches/since=8/batch_id={i}" for i in (8, 9)}
    assert len([f for f in folders if f.startswith("tables")]) == 1


def test_a_restart_during_a_merge_neither_loses_nor_repeats(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="claimscope-run-")
    table = count_table(path, merge_every=2)
    table.add(one_batch(spark, "a", 1), 0)
    table.add(one_batch(spark, "a", 2), 1)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        # Dies before the line that names the merged rows.
        patched.setattr(type(table.read(spark)), "coalesce", lambda *_: 1 / 0)
        table.merge(spark, 1)
    assert len(os.listdir(f"{path}/counts/tables")) == 1
    totals = lambda: {(r.word, r["count"]) for r in count_table(path).read(spark).collect()}
    assert totals() == {("a", 3)}
    for _ in range(2):  # the second time as a replay after another restart
        restarted = count_table(path, merge_every=2)
        restarted.add(one_batch(spark, "a", 4), 2)
        assert totals() == {("a", 7)}
