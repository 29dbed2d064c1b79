"""Store captured pages in WARC archives, and index them by address and time.

Every capture becomes a record of the WARC 1.1 format. Of captures with equal
payloads one is stored in full; the others only refer to it. Archives are written
by Spark's text writer, so a lost task leaves no half archive, and each is
compressed as a whole: unpacked, it is an ordinary WARC file.

The index orders all captures by the key of their address and by time. Reading
the archives gives runs of entries, each sorted where it was read. Ranges of keys
then collect their parts of all runs and merge them with a tree of losers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.shipping import ship_package
from claimscope.llm.stores import stored
from claimscope.operators.skew import skew_join
from claimscope.session import fresh_dir

RANGE_ENTRIES = 500_000
GAP = "\r\n\r\n"
INDEX = ("url_key string, captured_at timestamp, id long, url string, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, archive string")


def base32_sha1(payload: str) -> Column:
    """SHA-1 of a column in upper-case base 32. Five hexadecimal digits make four
    of base 32, whose digits ``conv`` writes as 0-9 and A-V."""
    code = F.sha1(payload)
    fours = [F.lpad(F.conv(F.substring(code, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str) -> Column:
    """Address with its host turned around, so that neighbours in the order of
    keys belong to one site: ``org,example)/page?x=1``. Scheme, user, port,
    ``www`` and fragment are left out."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?(?:[wW]{3}\d*\.)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[^:/?#]+://[^/?#]*)?([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def _record(run: str, kind: Column, record_id: Column, date: Column, more: Column, block: Column) -> Column:
    """One record without the gap that ends it. The identity of the archives'
    own description comes first, which marks where records of this run start."""
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{run}>\r\nWARC-Type: "), kind,
                    F.lit("\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\nWARC-Date: "),
                    F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"), more,
                    F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(GAP), block)


def revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """(id, payload_digest, refers_to) of the ``captures`` (id, payload_bytes,
    payload_digest) that repeat the payload of a capture with a larger id."""
    large = captures.where((F.col("payload_bytes") >= min_bytes) & F.col("id").isNotNull())
    repeated = (large.groupBy("payload_digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least"))
                .where("least < refers_to").drop("least"))
    return skew_join(large.select("id", "payload_digest"), repeated, "payload_digest").where("id < refers_to").distinct()


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date_col: str | None = None, min_bytes: int = 0) -> tuple[str, str]:
    """Write ``pages`` as archives; returns their folder and the identity that
    marks their records.

    Captures with equal payloads of at least ``min_bytes`` bytes are stored once,
    under the largest id; the others become ``revisit`` records that refer to it.
    Null payloads count as empty. Captures without an id are stored in full, as
    are rows that repeat the largest id. Without ``date_col``, or where it is
    null, a capture is dated 1970-01-01. Line breaks in an address are
    percent-encoded; a missing address is left out. Further columns are ignored."""
    spark = pages.sparkSession
    date = F.coalesce(F.col(f"`{date_col}`").cast("timestamp") if date_col else F.lit(None), F.timestamp_seconds(F.lit(0)))
    url = F.replace(F.replace(F.col(f"`{url_col}`"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    pages = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), url.alias("url"), date.alias("date"),
                         F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit("")).alias("payload"))
    pages = pages.withColumn("payload_digest", base32_sha1("payload"))
    captures = stored(pages.select("id", F.octet_length("payload").alias("payload_bytes"), "payload_digest"),
                      "capture-payloads")
    again = stored(revisits(captures, min_bytes), "capture-revisits")

    run = str(uuid.uuid4())
    name = lambda column: F.coalesce(F.concat(F.lit("urn:capture:"), F.col(column).cast("string")),
                                     F.concat(F.lit("urn:uuid:"), F.uuid()))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(GAP))
    repeats = F.col("refers_to").isNotNull()
    about = F.concat(
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("url")), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:"), "payload_digest",
        F.when(repeats, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <"), name("refers_to"), F.lit(">"))).otherwise(""))
    records = pages.join(again, ["id", "payload_digest"], "left").select(_record(
        run, F.when(repeats, "revisit").otherwise("response"), name("id"), F.col("date"), about,
        F.when(repeats, http).otherwise(F.concat(http, "payload"))).alias("value"))
    described = spark.range(1).select(_record(
        run, F.lit("warcinfo"), F.lit(f"urn:uuid:{run}"), F.current_timestamp(),
        F.lit("\r\nContent-Type: application/warc-fields"),
        F.lit("software: claimscope\r\nformat: WARC File Format 1.1\r\n")).alias("value"))
    folder = fresh_dir(spark, "archives")
    described.union(records).write.option("lineSep", GAP).option("compression", "gzip").text(folder)
    return folder, run


def read_archives(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """(url_key, captured_at, id, url, record_type, refers_to, payload_bytes,
    payload_digest, archive, payload) of the captures in archives of
    :func:`write_archives`. Length and digest are computed from the payload;
    revisits have none and tell those of the capture they refer to. A record
    whose payload does not match its digest or length stops the job."""
    start = f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{run}>\r\n"
    lines = spark.read.option("lineSep", GAP + start).text(folder)
    parts = F.split("value", GAP, 3)
    field = lambda column, name, before="": F.regexp_extract(column, rf"(?dm)^{name}: {before}([^\r\n>]*)", 1)
    read = lines.select(parts[0].alias("head"), parts[1].alias("http"), parts[2].cast("binary").alias("rest"),
                        F.col("_metadata.file_name").alias("archive"))
    read = read.withColumns({"record_type": field("head", "WARC-Type"), "told": field("head", "WARC-Payload-Digest", "sha1:"),
                             "size": field("http", "Content-Length").try_cast("long")})
    read = read.where("record_type <> 'warcinfo'").withColumn(
        "payload", F.when(F.col("record_type") == "response", F.expr("substring(rest, 1, int(size))")))
    found = F.when(F.col("payload").isNull(), F.col("told")).otherwise(base32_sha1("payload"))
    broken = F.raise_error(F.concat(F.lit("damaged record in "), "archive"))
    checked = F.when((found == F.col("told")) & (F.coalesce(F.octet_length("payload"), "size") == F.col("size")), found)
    url = F.nullif(F.regexp_extract("head", r"(?dm)^WARC-Target-URI: ([^\r\n]*)", 1), F.lit(""))
    return read.select(
        url.alias("url"), F.to_timestamp(field("head", "WARC-Date")).alias("captured_at"),
        field("head", "WARC-Record-ID", "<urn:capture:").try_cast("long").alias("id"), "record_type",
        field("head", "WARC-Refers-To", "<urn:capture:").try_cast("long").alias("refers_to"), F.col("size").alias("payload_bytes"),
        F.coalesce(checked, broken.cast("string")).alias("payload_digest"), "archive", "payload"
    ).withColumn("url_key", url_key("url"))


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The entries of sorted ``runs`` in order. Each inner node of the tree holds
    the run that lost there, so the next entry costs one match a level."""
    k = len(runs)
    rest = [iter(run) for run in runs]
    heads = [(0, next(run)) for run in rest] + [(-1,)]
    losers = [k] * max(k, 1)

    def play(run: int) -> None:
        node = (run + k) // 2
        while node:
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in reversed(range(k)):
        play(run)
    while k and heads[losers[0]] != (1,):
        run = losers[0]
        yield heads[run][1]
        following = next(rest[run], None)
        heads[run] = (1,) if following is None else (0, following)
        play(run)


def capture_index(captures: DataFrame) -> DataFrame:
    """The index of ``captures`` (columns of INDEX), stored in order of address
    key, time and id: its files, by name, follow one another. Equal captures keep
    any order; those without an id come last among equal times."""
    spark = captures.sparkSession
    ship_package(spark)
    order = [F.col("url_key"), F.col("captured_at"), F.asc_nulls_last("id")]
    names = [field.split()[0] for field in INDEX.split(", ")]
    runs = stored(captures.select(names).sortWithinPartitions(*order), "capture-runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, sorted_runs, last, at = [], [], None, 0
        for batch in batches:
            parts.append(batch)
            for key, time, id_ in zip(*(batch.column(c).to_pylist() for c in ("url_key", "captured_at", "id"))):
                entry = key.encode(), time, id_ is None, id_ or 0
                if last is None or entry < last:
                    sorted_runs.append([])
                sorted_runs[-1].append((*entry, at))
                last, at = entry, at + 1
        if parts:
            table = pa.Table.from_batches(parts)
            places = pa.array([entry[-1] for entry in merged(sorted_runs)], pa.int64())
            yield from table.take(places).combine_chunks().to_batches(max_chunksize=10_000)

    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(runs.count() / RANGE_ENTRIES))
    return stored(runs.repartitionByRange(ranges, *order)
                  .mapInArrow(merge, INDEX), "capture-index")
