"""Batch jobs over policies, claims and premiums that write tables.

Each takes cleaned tables and an output folder, and returns the path of what it
wrote. A rerun replaces the tables of the run before."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators import backtest, cover, journeys, premiums, words


@dataclass(frozen=True)
class CheckedClaims:
    payable_path: str
    held_path: str


def _written(table: DataFrame, out_dir: str, name: str) -> str:
    path = f"{out_dir.rstrip('/')}/{name}"
    table.write.mode("overwrite").parquet(path)
    return path


def claim_cover_check_job(policies: DataFrame, claims: DataFrame, out_dir: str) -> CheckedClaims:
    """Check every claim; ``payable`` holds the covered ones filed once, ``held``
    all others."""
    checked = cover.claim_cover_check(policies, claims).persist(StorageLevel.MEMORY_AND_DISK)
    payable = (F.col("finding") == "covered") & (F.col("repeats") == 0)
    try:
        return CheckedClaims(_written(checked.where(payable), out_dir, "payable"),
                             _written(checked.where(~payable), out_dir, "held"))
    finally:
        checked.unpersist()


def customer_journey_job(tables: dict[str, DataFrame], out_dir: str) -> str:
    """Write the dated events of each customer to ``journeys``."""
    names = ("customers", "policies", "claims", "complaints", "payments")
    return _written(journeys.customer_journeys(*(tables[n] for n in names)), out_dir, "journeys")


def premium_arrears_job(dues: DataFrame, out_dir: str, as_of_date: str) -> str:
    """Write the policies behind on their premiums to ``arrears``."""
    return _written(premiums.premium_arrears(dues, as_of_date), out_dir, "arrears")


def exposure_analysis_job(policies: DataFrame, claims: DataFrame, out_dir: str, as_of_year: int) -> str:
    """Write time at risk and claims by year and year of cover to ``exposure``."""
    return _written(cover.exposure_analysis(policies, claims, as_of_year), out_dir, "exposure")


def claim_risk_backtest_job(customers: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame,
                            reviews: DataFrame, out_dir: str) -> str:
    """Write every investigated claim with its finding and the rating it would
    have had beforehand to ``ratings``."""
    return _written(backtest.claim_ratings(customers, policies, claims, payments, reviews), out_dir, "ratings")


def phrase_index_job(lines: DataFrame, out_dir: str) -> str:
    """Write the phrases of a corpus to ``phrases``."""
    return _written(words.phrase_index(lines), out_dir, "phrases")
