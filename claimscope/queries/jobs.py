"""Batch jobs run over a folder of tables, writing to fresh folders under the
session's work root and returning what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators.backtest import rating_hits
from claimscope.plans import portfolio_jobs
from claimscope.plans.claims_jobs import (claim_risk_report_job as risk_job,
                                          transaction_summary_job as summary_job)
from claimscope.plans.ingest import raw_table_ingest as ingest_job
from claimscope.plans.word_stats import word_index_job as index_job
from claimscope.schemas import RAW_COLUMNS
from claimscope.session import fresh_dir
from claimscope.sources.tables import load_clean, load_insurance_tables, read_table, table_path

AS_OF_YEAR = 2024


def _inputs(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in RAW_COLUMNS}


def transaction_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job; return the summary table it wrote."""
    outputs = summary_job(spark, _inputs(data_dir), fresh_dir(spark, "transaction_summary_job"))
    return spark.read.parquet(outputs.summary_path)


def claim_risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job, then the risk job on its SequenceFile hand-off;
    return the CSV report the risk job wrote."""
    out = fresh_dir(spark, "claim_risk_report_job")
    outputs = summary_job(spark, _inputs(data_dir), out)
    return risk_job(spark, table_path(data_dir, "policies"), outputs.handoff_glob, out,
                    as_of_year=AS_OF_YEAR)


def raw_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tables and quarantine written; per-table row counts returned."""
    return ingest_job(spark, data_dir, fresh_dir(spark, "raw_table_ingest"))


def word_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus by word and file; return the index it wrote."""
    return spark.read.parquet(index_job(read_table(spark, data_dir, "corpus_lines"),
                                        fresh_dir(spark, "word_index_job")))


def claim_cover_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all claims against cover and repeated filing; return payable and
    held ones together."""
    written = portfolio_jobs.claim_cover_check_job(
        load_clean(spark, data_dir, "policies"), load_clean(spark, data_dir, "claims"),
        fresh_dir(spark, "claim_cover_check_job"))
    return spark.read.parquet(written.payable_path).unionByName(spark.read.parquet(written.held_path))


def customer_journey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out each customer's events in time; return the journeys it wrote."""
    return spark.read.parquet(portfolio_jobs.customer_journey_job(
        load_insurance_tables(spark, data_dir), fresh_dir(spark, "customer_journey_job")))


def premium_arrears_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the policies behind on their premiums at the end of 2024."""
    return spark.read.parquet(portfolio_jobs.premium_arrears_job(
        read_table(spark, data_dir, "premium_dues"), fresh_dir(spark, "premium_arrears_job"), "2024-12-31"))


def exposure_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time at risk, claims and their cost by year and year of cover, up to 2024."""
    return spark.read.parquet(portfolio_jobs.exposure_analysis_job(
        load_clean(spark, data_dir, "policies"), load_clean(spark, data_dir, "claims"),
        fresh_dir(spark, "exposure_analysis_job"), AS_OF_YEAR))


def claim_risk_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all investigated claims as of the day before them; return how many
    of each rating were confirmed as fraud, by year."""
    tables = load_insurance_tables(spark, data_dir, ("customers", "policies", "claims", "payments"))
    return rating_hits(spark.read.parquet(portfolio_jobs.claim_risk_backtest_job(
        **tables, reviews=read_table(spark, data_dir, "claim_reviews"),
        out_dir=fresh_dir(spark, "claim_risk_backtest_job"))))


def phrase_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phrases of the corpus; return the index it wrote."""
    return spark.read.parquet(portfolio_jobs.phrase_index_job(
        read_table(spark, data_dir, "corpus_lines"), fresh_dir(spark, "phrase_index_job")))
