"""Raw table ingest: typed tables plus a quarantine of unparsable rows.

Each raw insurance table is classified row by row into ``header`` (first
field equals its column name), ``blank`` (first field empty), ``quarantined``
(a declared non-text field holds a value that does not parse) or ``kept``.
A null or empty typed field is simply null and does not quarantine its row.

One pass per table parses every typed field once and writes all rows to
``<out>/tables/<table>``, partitioned by ``row_class``:

* ``row_class=kept`` is the typed table (declared types),
* ``row_class=quarantined`` rows also carry ``raw_fields`` (column -> raw
  text) and ``failing_column`` (the first field that did not parse),
* header and blank rows are kept for audit.

Counts per class come from that output; the raw table is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.parse import is_unparsable, parse_typed
from claimscope.schemas import RAW_COLUMNS, TYPED_FIELDS
from claimscope.session import run_together
from claimscope.sources.tables import read_raw_table

HEADER, BLANK, QUARANTINED, KEPT = "header", "blank", "quarantined", "kept"
ROW_CLASSES = (HEADER, BLANK, QUARANTINED, KEPT)


def classify_rows(raw: DataFrame, table: str) -> DataFrame:
    """Declared typed columns (each field parsed once), ``row_class``,
    and, for quarantined rows, ``table_name``, ``failing_column`` and ``raw_fields``."""
    typed = TYPED_FIELDS[table]
    cols = RAW_COLUMNS[table]
    parsed = raw.select(*[F.col(c).alias(f"_raw_{c}") for c in cols],
                        *[parse_typed(c, t).alias(f"_typed_{c}") for c, t in typed.items()])
    failing = F.coalesce(*[F.when(is_unparsable(f"_raw_{c}", t, F.col(f"_typed_{c}")), F.lit(c))
                           for c, t in typed.items()], F.lit(None).cast("string"))
    first = F.col(f"_raw_{cols[0]}")
    row_class = (F.when(first.eqNullSafe(F.lit(cols[0])), F.lit(HEADER))
                 .when(F.coalesce(first, F.lit("")) == F.lit(""), F.lit(BLANK))
                 .when(failing.isNotNull(), F.lit(QUARANTINED))
                 .otherwise(F.lit(KEPT)))
    raw_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(f"_raw_{c}"))])
    quarantined = row_class == F.lit(QUARANTINED)
    out = [F.col(f"_typed_{c}" if c in typed else f"_raw_{c}").alias(c) for c in cols]
    return parsed.select(*out, F.when(quarantined, F.lit(table)).alias("table_name"),
                         F.when(quarantined, failing).alias("failing_column"),
                         F.when(quarantined, raw_map).alias("raw_fields"),
                         row_class.alias("row_class"))


def write_classified(classified: DataFrame, path: str, mode: str = "overwrite") -> None:
    classified.write.mode(mode).partitionBy("row_class").parquet(path)


def read_typed(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The kept rows of an ingested table, with their declared types."""
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/tables/{table}")
    return rows.where(F.col("row_class") == KEPT).select(*RAW_COLUMNS[table])


def read_quarantine(spark: SparkSession, out_dir: str,
                    tables: tuple[str, ...] = tuple(RAW_COLUMNS)) -> DataFrame:
    """Quarantined rows of all ingested tables: table_name, failing_column,
    raw_fields."""
    parts = [spark.read.parquet(f"{out_dir.rstrip('/')}/tables/{t}")
             .where(F.col("row_class") == QUARANTINED)
             .select("table_name", "failing_column", "raw_fields")
             for t in tables]
    return reduce(DataFrame.unionByName, parts)


def ingest_counts(spark: SparkSession, out_dir: str,
                  tables: tuple[str, ...] = tuple(RAW_COLUMNS)) -> DataFrame:
    """rows_read, header_rows, blank_rows, quarantined and kept per table,
    counted from the partitions of the written output."""
    def n(cls: str) -> Column:
        return F.count_if(F.col("row_class") == cls)

    parts = [spark.read.parquet(f"{out_dir.rstrip('/')}/tables/{t}").select("row_class")
             .agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
                  n(HEADER).alias("header_rows"), n(BLANK).alias("blank_rows"),
                  n(QUARANTINED).alias("quarantined"), n(KEPT).alias("kept"))
             for t in tables]
    return reduce(DataFrame.unionByName, parts)


def raw_table_ingest(spark: SparkSession, data_dir: str, out_dir: str,
                     tables: tuple[str, ...] = tuple(RAW_COLUMNS),
                     mode: str = "overwrite") -> DataFrame:
    """Classify and write every table (one pass each, run together); return
    the per-table counts, also written to ``<out_dir>/counts``."""
    out = out_dir.rstrip("/")
    run_together([
        lambda t=t: write_classified(classify_rows(read_raw_table(spark, data_dir, t), t),
                                     f"{out}/tables/{t}", mode)
        for t in tables])
    ingest_counts(spark, out, tables).coalesce(1).write.mode(mode).parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")
