"""The two claims batch jobs and the hand-off between them.

``transaction_summary_job`` reads the five raw tables, builds the per-policy
summary, writes it as Parquet and writes the packed hand-off as a SequenceFile.
``claim_risk_report_job`` reads the policies and that hand-off, scores each
policy's claim risk and writes the report as CSV with a header of named
columns. Both overwrite their outputs on a rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import risk, transactions as tx
from claimscope.plans.handoff import pack_transactions, unpack_transactions
from claimscope.schemas import RAW_COLUMNS, REPORT_SCHEMA, raw_schema
from claimscope.sources.csv import csv_scan, csv_scan_text, csv_sink
from claimscope.sources.sequencefile import sequencefile_scan, sequencefile_sink
from claimscope.sources.tables import clean_rows


@dataclass(frozen=True)
class SummaryOutputs:
    summary_path: str
    handoff_folder: str
    handoff_glob: str


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A raw table with its declared all-text schema, header and blank rows
    dropped. ``fmt`` is ``parquet`` or ``csv`` (header, no quoting)."""
    if fmt == "csv":
        return csv_scan_text(spark, path, RAW_COLUMNS[table])
    df = spark.read.schema(raw_schema(table)).parquet(path)
    return clean_rows(df.select(*RAW_COLUMNS[table]))


def transaction_summary_job(spark: SparkSession, inputs: dict[str, str], out_dir: str,
                            threshold: int = tx.DEFAULT_THRESHOLD, fmt: str = "parquet",
                            mode: str = "overwrite") -> SummaryOutputs:
    """Build the summary from ``inputs`` (table name -> path) into ``out_dir``.

    Writes ``<out_dir>/summary`` (Parquet) and the hand-off folder
    ``<out_dir>/transactions``. The hand-off is packed from the written
    summary, so the join work runs once.
    """
    t = {name: read_raw(spark, inputs[name], name, fmt) for name in RAW_COLUMNS}
    summary = tx.transaction_summary(t["customers"], t["policies"], t["claims"],
                                     t["complaints"], t["payments"], threshold=threshold)
    out = out_dir.rstrip("/")
    summary.write.mode(mode).parquet(f"{out}/summary")
    stored = spark.read.parquet(f"{out}/summary")
    glob = sequencefile_sink(pack_transactions(stored), f"{out}/transactions", mode=mode)
    return SummaryOutputs(f"{out}/summary", f"{out}/transactions", glob)


def read_handoff(spark: SparkSession, handoff_glob: str) -> DataFrame:
    """Summary rows decoded from the packed SequenceFile records."""
    return unpack_transactions(sequencefile_scan(spark, handoff_glob))


def claim_risk_report_job(spark: SparkSession, policies_path: str, handoff_glob: str,
                          out_dir: str, as_of_year: int, fmt: str = "parquet",
                          rate: float = 0.25, default_rate: float = risk.DEFAULT_RISK_RATE,
                          unfair_rate: float = risk.UNFAIR_RISK_RATE,
                          mode: str = "overwrite") -> DataFrame:
    """Score every distinct policy row and write ``<out_dir>/report`` as CSV.

    ``as_of_year`` is required: the projection never reads the clock.
    Returns the report as read back from the CSV files.
    """
    policies = read_raw(spark, policies_path, "policies", fmt)
    report = risk.claim_risk_report(policies, read_handoff(spark, handoff_glob), as_of_year,
                                    rate, default_rate, unfair_rate)
    path = f"{out_dir.rstrip('/')}/report"
    csv_sink(report, path, mode=mode)
    return csv_scan(spark, path, REPORT_SCHEMA)
