"""Strict parsing of text fields into integers and dates.

Raw fields are text. A field is an integer when, after trimming spaces, it is
an optional sign followed by ASCII digits and fits the target type; a field is
a date when, after trimming, it is ``YYYY-MM-DD`` naming a real calendar day.
Anything else parses to null; :func:`is_unparsable` tells a failed parse apart
from a missing value so that ingest can quarantine the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, LongType

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, data_type: DataType = LongType()) -> Column:
    """Trimmed optional sign and digits, in range of ``data_type``; else null."""
    text = F.trim(_as_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_int(c: Column | str) -> Column:
    return parse_integer(c, IntegerType())


def parse_long(c: Column | str) -> Column:
    return parse_integer(c, LongType())


def parse_date(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD`` naming a real day; else null."""
    text = F.trim(_as_col(c))
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_typed(c: Column | str, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return parse_date(c)
    return parse_integer(c, data_type)


def is_unparsable(c: Column | str, data_type: DataType, parsed: Column | None = None) -> Column:
    """True when the field holds a non-empty value that does not parse.
    ``parsed`` may pass the already parsed value to avoid parsing twice."""
    raw = _as_col(c)
    value = parse_typed(raw, data_type) if parsed is None else parsed
    return (F.coalesce(raw, F.lit("")) != F.lit("")) & value.isNull()


def text_before_first_hyphen(c: Column | str) -> Column:
    """The text before the first '-', or the whole text when there is none."""
    return F.split_part(_as_col(c), F.lit("-"), F.lit(1))


def start_year(date_text: Column | str) -> Column:
    """Policy start year: the integer before the first '-' of the date text."""
    return parse_int(text_before_first_hyphen(date_text))
