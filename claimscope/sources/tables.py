"""Reading the raw insurance tables and removing header and blank rows.

The raw tables come from comma-separated files whose header line was loaded
as data, sometimes more than once. A header row is one whose first field equals
that column's name; a blank row is one whose first field is empty. Both are
dropped before any business logic runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.schemas import RAW_COLUMNS, raw_schema


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw insurance table with its declared all-text schema.

    Columns beyond the declared ones (if any) are ignored; declared columns
    are selected in file order.
    """
    schema = raw_schema(name)
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*RAW_COLUMNS[name])


def is_header_row(df: DataFrame) -> Column:
    first = df.columns[0]
    return F.col(first).eqNullSafe(F.lit(first))


def is_blank_key(df: DataFrame) -> Column:
    first = df.columns[0]
    return F.coalesce(F.col(first), F.lit("")) == F.lit("")


def is_blank_row(df: DataFrame) -> Column:
    """First field empty and every other field null or empty."""
    empties = [F.coalesce(F.col(c), F.lit("")) == F.lit("") for c in df.columns]
    return reduce(lambda a, b: a & b, empties)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove header rows and fully blank rows wherever they occur.

    All other rows are kept unchanged, repeats included.
    """
    return df.where(~is_header_row(df) & ~is_blank_row(df))


def clean_rows(df: DataFrame) -> DataFrame:
    """Remove header rows and rows whose first (key) field is empty."""
    return df.where(~is_header_row(df) & ~is_blank_key(df))


def load_clean(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw table with declared text schema, header and blank rows dropped."""
    return clean_rows(read_raw_table(spark, data_dir, name))


def load_insurance_tables(spark: SparkSession, data_dir: str,
                          names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    names = names or tuple(RAW_COLUMNS)
    return {n: load_clean(spark, data_dir, n) for n in names}
