"""Queries over the table-generation spec (``field_specs``), the name list
(``person_names``) and the mail domains (``mail_domains``).

Per-field queries return the long form ``(table_name, field_name, seq,
value)`` of the ``insurance`` spec's fields of one kind, seeded with
``SEED`` and with ``AS_OF_YEAR`` standing for ``NOW`` in date ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import synth
from claimscope.plans.synthetic import synthetic_dataset_job as dataset_job
from claimscope.session import fresh_dir
from claimscope.sources.tables import read_table

SPEC_NAME = "insurance"
SEED = 42
AS_OF_YEAR = 2026


def _inputs(spark: SparkSession, data_dir: str):
    specs = read_table(spark, data_dir, "field_specs")
    lookups = synth.make_lookups(read_table(spark, data_dir, "person_names"),
                                 read_table(spark, data_dir, "mail_domains"))
    return specs, synth.load_spec(specs, SPEC_NAME), lookups


def _fields(spark, data_dir, wanted, extra=()) -> DataFrame:
    _, spec, lookups = _inputs(spark, data_dir)
    out = synth.field_values(spark, spec, wanted, SEED, lookups, AS_OF_YEAR, extra)
    if out is None:
        raise ValueError("the spec has no field of this kind")
    return out


def gen_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated dense keys of the spec's identity fields."""
    return _fields(spark, data_dir, lambda f: f.kind == "key" and f.seq == 1)


def gen_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated child-to-parent keys with the parent row used."""
    return _fields(spark, data_dir, lambda f: f.kind == "foreign_key", ("parent",))


def gen_sequence_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated prefix-hyphen-row-number labels."""
    return _fields(spark, data_dir, lambda f: f.kind == "label")


def gen_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated integers in each number field's half-open range."""
    return _fields(spark, data_dir, lambda f: f.kind == "number")


def gen_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated picks from each option list, repeats weighing more."""
    return _fields(spark, data_dir, lambda f: f.kind == "choice")


def gen_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated three-part names, cut and uncut."""
    return _fields(spark, data_dir, lambda f: f.kind == "name", ("full",))


def gen_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated emails from the row's name and the first five domains."""
    return _fields(spark, data_dir, lambda f: f.kind == "email")


def gen_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated AAA-BBB-CCCC phone numbers."""
    return _fields(spark, data_dir, lambda f: f.kind == "phone")


def gen_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated valid dates within each date field's year range."""
    return _fields(spark, data_dir, lambda f: f.kind == "date")


def gen_table(spark: SparkSession, data_dir: str, table: str = "policies") -> DataFrame:
    """One generated table of the spec (policies by default), all fields as text."""
    _, spec, lookups = _inputs(spark, data_dir)
    return synth.gen_table(spark, spec, table, SEED, lookups, AS_OF_YEAR)


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem that would stop generation, for all specs."""
    return synth.spec_problems(read_table(spark, data_dir, "field_specs"))


def generated_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of each generated foreign key; unresolved is always 0."""
    specs, spec, lookups = _inputs(spark, data_dir)
    tables = synth.gen_dataset(spark, specs, SPEC_NAME, SEED, lookups, AS_OF_YEAR)
    return synth.key_coverage(spec, tables)


def synthetic_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the spec, generate and write every table, report row counts."""
    return dataset_job(spark, data_dir, fresh_dir(spark, "synthetic_dataset_job"),
                       SPEC_NAME, SEED, AS_OF_YEAR)
