"""Projected payoff of a policy.

Starting from the insured amount ``a0``, each policy year compounds by the
rate and truncates toward zero: ``a(k) = trunc(a(k-1) * rate + a(k-1))`` in
double precision, for ``k = 1..tenure``, year ``start_year + k``. Truncating
every year (a fold, never ``pow``) is what the business rule specifies: 250000
over 5 years ends at 762938, while the closed form would give 762939.

The fold runs inside the JVM with Spark's higher-order ``aggregate``; a value
that leaves the 64-bit range becomes null instead of failing the job.

Only the first ``folded_years(rate)`` years are folded. That is exact, not a
cap: an amount that truncation leaves unchanged once never changes again, and
any other has left the 64-bit range by then (null), or reached 0 at a negative
rate. Every later year has that same value.
"""

from __future__ import annotations

from math import ceil, log, log1p

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yearly growth of the insured value.
DEFAULT_RATE = 0.25


def folded_years(rate: float) -> int:
    """Years after which every 64-bit amount has settled at ``rate``.

    An amount that still grows gains at least 1, and so at least half of its
    untruncated growth, each year."""
    if rate <= -1:
        raise ValueError("the rate must be above -1")
    if rate == 0:
        return 1
    return 2 + ceil(63 * log(2) / abs(log1p(rate / 2 if rate > 0 else rate)))


def _step(value: Column, rate: float) -> Column:
    return (value * F.lit(float(rate)) + value).try_cast("bigint")


def _years(tenure: Column, rate: float) -> Column:
    # array_repeat gives an empty array for tenure <= 0, unlike sequence(1, 0).
    return F.array_repeat(F.lit(0), F.least(F.greatest(tenure, F.lit(0)), F.lit(folded_years(rate))))


def payoff_amounts(amount: Column, tenure: Column, rate: float = DEFAULT_RATE) -> Column:
    """Array ``[a(1), ..., a(min(tenure, folded_years))]``; empty when tenure <= 0.
    Later years all equal the array's last value."""
    seed = F.array(amount.cast("bigint"))
    schedule = F.aggregate(
        _years(tenure, rate), seed,
        lambda acc, _: F.array_append(acc, _step(F.element_at(acc, -1), rate)))
    return F.slice(schedule, 2, F.least(F.greatest(tenure, F.lit(0)), F.lit(folded_years(rate))))


def payoff_current_and_matured(amount: Column, tenure: Column, start_year: Column,
                               as_of_year: int | Column, rate: float = DEFAULT_RATE) -> Column:
    """Struct ``(current, matured)`` from one pass over the policy years.

    ``current`` is the amount of the year equal to ``as_of_year`` (0 when the
    as-of year is outside the schedule), ``matured`` the last amount (0 for an
    empty schedule). Only the running value is kept, so no array is built.
    """
    offset = F.lit(as_of_year).cast("bigint") - start_year.cast("bigint")
    init = F.struct(F.lit(0).cast("bigint").alias("k"), amount.cast("bigint").alias("value"),
                    F.lit(0).cast("bigint").alias("current"))

    def merge(acc: Column, _: Column) -> Column:
        k = acc["k"] + 1
        nxt = _step(acc["value"], rate)
        return F.struct(k.alias("k"), nxt.alias("value"),
                        F.when(k == offset, nxt).otherwise(acc["current"]).alias("current"))

    folded = F.aggregate(_years(tenure, rate), init, merge)
    last = folded["value"]
    beyond_fold = (offset > F.lit(folded_years(rate))) & (offset <= tenure.cast("bigint"))
    current = F.when(beyond_fold, last).otherwise(folded["current"])
    matured = F.when(tenure > 0, last).otherwise(F.lit(0).cast("bigint"))
    return F.struct(current.alias("current"), matured.alias("matured"))
