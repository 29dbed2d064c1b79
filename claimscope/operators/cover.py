"""What policies cover, day by day: checks of claims, and time at risk.

A policy row covers from its start date to the day before the same date
``tenure`` years later; 28 February stands in for a missing 29th. A policy id may
have several rows, each with a cover of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from claimscope.functions.parse import parse_date, parse_int, parse_integer, parse_long
from claimscope.operators.skew import skew_join

# No date that can be written as YYYY-MM-DD lies further than this after another.
LONGEST_TENURE = 10_000


def anniversary(start: Column, years: Column) -> Column:
    return F.add_months(start, (years * 12).cast("int"))


def cover_periods(policies: DataFrame) -> DataFrame:
    """(policyid, covers, unknown): the periods that any row of a policy covers,
    as (first, next) with ``next`` the first day after it, and whether some row's
    cover is unknown. There is at most one period for each start date."""
    tenure = parse_integer("tenure", DecimalType(38, 0))
    years = F.when(tenure < 0, 0).when(tenure > LONGEST_TENURE, LONGEST_TENURE).otherwise(tenure)
    periods = (policies.select("policyid", parse_date("date").alias("first"), years.alias("years"))
               .withColumn("next", anniversary(F.col("first"), F.col("years"))))
    longest = periods.groupBy("policyid", "first").agg(
        F.max("next").alias("next"), F.max(F.col("next").isNull()).alias("unknown"))
    real = F.when(F.col("next") > F.col("first"), F.struct("first", "next"))
    return longest.groupBy("policyid").agg(F.collect_list(real).alias("covers"), F.max("unknown").alias("unknown"))


def claim_cover_check(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """(claimid, policyid, datetime, finding, repeats) for each distinct claim row.

    ``finding`` is the first that holds of ``unknown_policy``, ``undated``,
    ``covered``, ``cover_unknown`` and ``not_covered``. ``repeats`` counts the
    other claims on the same policy and day with the same type."""
    rows = claims.distinct().select("claimid", "policyid", "datetime", parse_date("datetime").alias("day"),
                                    F.upper(F.trim("type")).alias("type"))
    complete = F.col("policyid").isNotNull() & F.col("day").isNotNull() & F.col("type").isNotNull()
    rows = rows.withColumn("filing", F.when(complete, F.struct("policyid", "day", "type")))
    filings = (rows.where("filing is not null").groupBy("filing").agg(F.count_distinct("claimid").alias("filed"))
               .where("filed > 1"))
    checked = skew_join(skew_join(rows, cover_periods(policies), "policyid", "left"), filings, "filing", "left")
    day = F.col("day")
    finding = (F.when(F.col("covers").isNull(), "unknown_policy").when(day.isNull(), "undated")
               .when(F.exists("covers", lambda c: (c["first"] <= day) & (day < c["next"])), "covered")
               .when(F.col("unknown"), "cover_unknown").otherwise("not_covered"))
    return checked.select("claimid", "policyid", "datetime", finding.alias("finding"),
                          F.coalesce(F.col("filed") - 1, F.lit(0)).cast("long").alias("repeats"))


def policy_year(start: Column, day: Column) -> Column:
    """Which year of cover ``day`` lies in; 1 is the first, below 1 is before it."""
    years = F.year(day) - F.year(start)
    return years + F.when(day >= anniversary(start, years), 1).otherwise(0)


def exposure_analysis(policies: DataFrame, claims: DataFrame, as_of_year: int) -> DataFrame:
    """Per calendar year, up to ``as_of_year``, and year of cover: the time that
    policies were at risk, in years, the claims it brought, their cost (the
    insured amounts) and the cost per year at risk. Distinct policy rows with a
    real start date and whole numbers as amount and tenure count."""
    start, last = F.col("start"), F.make_date(F.lit(as_of_year), F.lit(12), F.lit(31))
    terms = (policies.distinct().select("policyid", parse_date("date").alias("start"),
                                        parse_long("avgclaimamount").alias("amount"), parse_int("tenure").alias("tenure"))
             .where((start <= last) & F.col("amount").isNotNull() & (F.col("tenure") > 0)))

    years = F.sequence(F.lit(1), F.least("tenure", F.lit(as_of_year + 1) - F.year(start)))
    periods = (terms.groupBy("start", "tenure").count().select("*", F.explode(years).alias("policy_year"))
               .select("count", "policy_year", anniversary(start, F.col("policy_year") - 1).alias("first"),
                       F.date_sub(anniversary(start, F.col("policy_year")), 1).alias("end")))
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    year_start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    days = F.datediff(F.least("end", year_end), F.greatest("first", year_start)) + 1
    at_risk = (periods.select("*", F.explode(F.array_distinct(F.array(F.year("first"), F.year("end")))).alias("year"))
               .where(F.col("year") <= as_of_year).groupBy("year", "policy_year")
               .agg(F.sum(days * F.col("count")).alias("days"))
               .withColumn("exposure_years", F.col("days") / F.dayofyear(year_end)))

    filed = (claims.distinct().select("policyid", parse_date("datetime").alias("day"))
             .where((F.col("day") <= last) & F.col("policyid").isNotNull()).groupBy("policyid", "day")
             .agg(F.count("*").alias("claims")))
    cost = F.col("amount").cast("decimal(19,0)") * F.col("claims").cast("decimal(18,0)")
    brought = (skew_join(filed, terms, "policyid").withColumn("policy_year", policy_year(start, F.col("day")))
               .where("policy_year between 1 and tenure").groupBy(F.year("day").alias("year"), "policy_year")
               .agg(F.sum("claims").alias("claims"), F.sum(cost).cast("decimal(38,0)").alias("claim_cost")))
    claim_cost = F.coalesce("claim_cost", F.lit(0).cast("decimal(38,0)"))
    return at_risk.join(brought, ["year", "policy_year"], "left").select(
        "year", "policy_year", "exposure_years", F.coalesce("claims", F.lit(0)).alias("claims"),
        claim_cost.alias("claim_cost"), (claim_cost.cast("double") / F.col("exposure_years")).alias("cost_per_year"))
