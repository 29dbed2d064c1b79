"""What happened to each customer, in order of time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.parse import parse_date
from claimscope.operators.skew import skew_join
from claimscope.operators.transactions import customer_keys


def customer_journeys(customers: DataFrame, policies: DataFrame, claims: DataFrame, complaints: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """(customerid, policyid, kind, event_id, event_date, days_since_previous):
    each distinct dated event on the policies of known customers.

    The days count from the customer's latest event on an earlier day, over all
    policies and kinds; they are null on the first day. A customer's days are few
    however many events they have, so only days are put in order, and a customer
    with a third of all events needs no task of their own."""
    held = policies.select("policyid", "customerid", parse_date("date").alias("event_date")).distinct()
    held = skew_join(held, customer_keys(customers), "customerid", "left_semi")
    starts = held.select("policyid", F.lit("policy").alias("kind"), F.col("policyid").alias("event_id"),
                         "event_date", "customerid").where("event_date is not null")
    activity = reduce(DataFrame.unionByName, (
        rows.select("policyid", F.lit(kind).alias("kind"), F.col(rows.columns[0]).alias("event_id"),
                    parse_date("datetime").alias("event_date"))
        for kind, rows in (("claim", claims), ("complaint", complaints), ("payment", payments))))
    activity = activity.where("event_date is not null").distinct()
    events = starts.unionByName(skew_join(activity, held.select("policyid", "customerid").distinct(), "policyid"))

    before = F.lag("event_date").over(Window.partitionBy("customerid").orderBy("event_date"))
    days = (events.select("customerid", "event_date").distinct()
            .withColumn("days_since_previous", F.datediff("event_date", before)))
    return events.join(days, ["customerid", "event_date"]).select(
        "customerid", "policyid", "kind", "event_id", "event_date", "days_since_previous")
