"""Synthetic dataset job: validate a spec, generate every table it describes
(related by keys) and write each one with an explicit mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import synth
from claimscope.session import run_together
from claimscope.sources.csv import csv_sink
from claimscope.sources.tables import read_table


def synthetic_dataset_job(spark: SparkSession, data_dir: str, out_dir: str, spec_name: str,
                          seed: int, as_of_year: int, scale: float = 1.0, fmt: str = "parquet",
                          mode: str = "overwrite") -> DataFrame:
    """Write ``<out_dir>/<table>`` for each spec table; return one row per
    table: table_name, row_count, column_names.

    An invalid spec raises ``ValueError`` before anything is written. The
    row counts are read back from the written tables.
    """
    specs = read_table(spark, data_dir, "field_specs")
    lookups = synth.make_lookups(read_table(spark, data_dir, "person_names"),
                                 read_table(spark, data_dir, "mail_domains"))
    tables = synth.gen_dataset(spark, specs, spec_name, seed, lookups, as_of_year, scale)
    out = out_dir.rstrip("/")

    def write(name: str, df: DataFrame) -> tuple[str, int, list[str]]:
        path = f"{out}/{name}"
        if fmt == "csv":
            csv_sink(df, path, mode=mode)
            count = spark.read.option("header", True).csv(path).count()
        else:
            df.write.mode(mode).parquet(path)
            count = spark.read.parquet(path).count()
        return name, count, list(df.columns)

    summary = run_together([lambda n=name, d=df: write(n, d) for name, df in tables.items()])
    return spark.createDataFrame(summary, "table_name string, row_count bigint, "
                                          "column_names array<string>")
