"""Policies behind on their premiums."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.payments import is_invalid_payment

RUN = "struct<run: bigint, since: date, longest: bigint>"
TASK_ROWS = 500_000


def premium_arrears(dues: DataFrame, as_of_date: str) -> DataFrame:
    """Policies whose last due up to ``as_of_date`` was missed: how many were
    missed in a row (``missed_in_a_row``, ``behind_since``), the longest such run
    so far, and all missed and all dues. Dues count by date, then ``due_id``.

    Each month of a policy is summed up first: its missed dues before the first
    received one (``head``), those after the last (``tail``) and its longest run.
    Putting the months together then takes one short list a policy, so a policy
    with very many dues is spread over its months.

    Dues are small and compress well, so a task of the usual size in bytes would
    sort many millions of them. There is a task for every ``TASK_ROWS`` dues instead."""
    tasks = max(dues.sparkSession.sparkContext.defaultParallelism, ceil(dues.count() / TASK_ROWS))
    missed = is_invalid_payment("status")
    month = Window.partitionBy("policyid", "month").orderBy("due_on", "due_id")
    runs = (dues.where(F.col("due_on") <= F.lit(as_of_date).cast("date"))
            .select("policyid", F.trunc("due_on", "month").alias("month"), "due_on", "due_id", missed.alias("missed"))
            .repartition(tasks, "policyid", "month")
            .withColumn("run", F.count_if(~F.col("missed")).over(month))
            .groupBy("policyid", "month", "run").agg(
                F.count_if("missed").alias("missed"), F.count("*").alias("dues"),
                F.min(F.when(F.col("missed"), F.col("due_on"))).alias("since")))
    last = F.struct("run", "missed", "since")
    months = runs.groupBy("policyid", "month").agg(
        F.sum(F.when(F.col("run") == 0, F.col("missed")).otherwise(0)).alias("head"),
        F.min(F.when(F.col("run") == 0, F.col("since"))).alias("head_since"),
        F.max(last).alias("last"), F.max("missed").alias("longest"),
        F.sum("missed").alias("missed"), F.sum("dues").alias("dues"))

    def follow(state, m):
        joined = state["run"] + m["head"]
        unbroken = m["last"]["run"] == 0
        since = F.when(unbroken, F.coalesce(state["since"], m["head_since"])).otherwise(m["last"]["since"])
        run = F.when(unbroken, joined).otherwise(m["last"]["missed"])
        return F.struct(run.alias("run"), since.alias("since"),
                        F.greatest(state["longest"], joined, m["longest"]).alias("longest"))

    nothing = F.struct(F.lit(0).cast("long").alias("run"), F.lit(None).cast("date").alias("since"),
                       F.lit(0).cast("long").alias("longest")).cast(RUN)
    summed = months.repartition(tasks, "policyid").groupBy("policyid").agg(
        F.sort_array(F.collect_list(F.struct("month", "head", "head_since", "last", "longest"))).alias("months"),
        F.sum("missed").alias("missed"), F.sum("dues").alias("dues"))
    state = F.aggregate("months", nothing, follow)
    return summed.select("policyid", state.alias("now"), "missed", "dues").where("now.run > 0").select(
        "policyid", F.col("now.run").alias("missed_in_a_row"), F.col("now.since").alias("behind_since"),
        F.col("now.longest").alias("longest_run"), "missed", "dues")
