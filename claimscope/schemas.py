"""Column layouts of the raw insurance tables and their typed forms.

Raw tables are read with every field as text: the source files carry a header
that is never interpreted, and typing happens explicitly (see
``claimscope.functions.parse``) so that a bad value becomes null or is
quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType)

RAW_COLUMNS: dict[str, list[str]] = {
    "customers": ["customerid", "uniqueid", "name", "age", "gender", "emailid", "phonenos",
                  "sizeoffamily"],
    "policies": ["policyid", "customerid", "premium", "avgclaimamount", "tenure", "date"],
    "claims": ["claimid", "policyid", "transactionref", "datetime", "type", "policyFIR",
               "source_file"],
    "complaints": ["compliantid", "policyid", "transactionref", "description", "status",
                   "datetime", "source_file"],
    "payments": ["paymentid", "policyid", "transactionref", "status", "datetime", "source_file"],
}

INSURANCE_TABLES = tuple(RAW_COLUMNS)

# Fields that carry a declared non-text type; every other field stays text.
TYPED_FIELDS: dict[str, dict[str, DataType]] = {
    "customers": {"age": IntegerType(), "sizeoffamily": IntegerType()},
    "policies": {"premium": LongType(), "avgclaimamount": LongType(), "tenure": IntegerType(),
                 "date": DateType()},
    "claims": {"datetime": DateType()},
    "complaints": {"datetime": DateType()},
    "payments": {"datetime": DateType()},
}


def raw_schema(table: str, columns: list[str] | None = None) -> StructType:
    """All-text schema of a raw table."""
    cols = columns or RAW_COLUMNS[table]
    return StructType([StructField(c, StringType(), True) for c in cols])


def typed_schema(table: str) -> StructType:
    """Declared schema of a raw table once its typed fields are parsed."""
    typed = TYPED_FIELDS.get(table, {})
    return StructType([StructField(c, typed.get(c, StringType()), True)
                       for c in RAW_COLUMNS[table]])


SUMMARY_SCHEMA = StructType([
    StructField("policyid", StringType()),
    StructField("customerid", StringType()),
    StructField("claim_count", LongType()),
    StructField("complaint_count", LongType()),
    StructField("payment_state", StringType()),
])

REPORT_SCHEMA = StructType(SUMMARY_SCHEMA.fields + [StructField("risk", IntegerType())])
