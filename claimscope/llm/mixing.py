"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources equal) and 1 (natural shares) and normalised. The exponent is found by
bisection: the flattest mixture that repeats no source more often than
allowed, or the most natural one that reaches a target entropy. The weights
are then realised within a token budget: a source is read in whole passes, and
a last partial pass takes blocks of documents in a seeded random order until
the budget is met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.stores import stored

GRID = 32
PASSES = 6


def word_tokens(text_col: str = "text"):
    """Words of a text, as its number of tokens; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(r"[^\x20\x09-\x0D]+")),
                      F.lit(0)).cast("long")


def find_exponent(totals: DataFrame, budget: int | None = None, max_repeats: float | None = None,
                  min_entropy: float | None = None) -> float:
    """The exponent for ``totals`` (source, tokens): the smallest with which no
    source is read more than ``max_repeats`` times within ``budget`` tokens, or
    the largest whose weights have an entropy of ``min_entropy`` bits. Without
    such an exponent, the nearest end of 0 to 1. Each job narrows the interval
    to a fraction, looking at all sources without collecting them."""
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    totals = totals.where("tokens > 0")
    whole = totals.agg(F.sum("tokens")).first()[0]
    if not whole:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        share = F.col("tokens") / F.lit(whole)
        found = (totals.select("tokens", F.posexplode(F.array(*map(F.lit, grid))).alias("i", "exponent"))
                 .withColumn("power", F.pow(share, "exponent")).groupBy("i")
                 .agg(F.sum("power").alias("sum"), F.max(F.expr("power / tokens")).alias("densest"),
                      F.sum(F.expr("power * log2(power)")).alias("spread")).collect())
        if max_repeats is not None:
            good = [r["i"] for r in found if r["densest"] / r["sum"] * (budget or whole) <= max_repeats]
            at = min(good, default=GRID)
            low, high = grid[max(0, at - 1)], grid[at]
        else:
            from math import log2
            good = [r["i"] for r in found if log2(r["sum"]) - r["spread"] / r["sum"] >= min_entropy]
            at = max(good, default=0)
            low, high = grid[at], grid[min(GRID, at + 1)]
    return high if max_repeats is not None else low


def mixture(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
            text_col: str = "text", budget: int | None = None, max_repeats: float | None = 2.0,
            min_entropy: float | None = None, seed: int = 17) -> DataFrame:
    """How often each row of ``docs`` is read: (id_col, source, tokens, weight,
    copies, block, place).

    ``weight`` is the source's share of the mixture and ``copies`` the number
    of passes that take the row, which may be 0. The rows of a source add up to
    its weight times ``budget`` (all tokens, unless given), exceeded by less
    than one document. ``block`` and ``place`` give the seeded order. Rows
    without a source form a source of their own. Documents without words are
    taken in the source's whole passes."""
    rows = stored(docs.select(F.col(f"`{id_col}`").alias("id"),
                              F.col(f"`{source_col}`").cast("string").alias("source"),
                              word_tokens(text_col).alias("tokens")), "mixing-rows")
    totals = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens"),
                                               F.count("*").alias("rows")), "mixing-totals")
    whole = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = whole if budget is None else budget
    exponent = find_exponent(totals.select("source", "tokens"), budget, max_repeats, min_entropy)
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / max(whole, 1), F.lit(exponent))) \
        .otherwise(0.0)
    norm = totals.agg(F.sum(power)).first()[0] or 1.0
    plan = totals.select(
        F.col("source").alias("of"), (power / norm).alias("weight"),
        F.ceil(F.sqrt("rows")).alias("blocks"), F.col("tokens").alias("source_tokens"))
    plan = plan.withColumn("quota", F.round(F.col("weight") * budget).cast("long")).withColumn(
        "passes", F.when(F.col("source_tokens") > 0, F.expr("quota div source_tokens")).otherwise(1))
    plan = stored(plan.withColumn("rest", F.expr("quota - passes * source_tokens")), "mixing-plan")

    dealt = rows.join(plan, rows.source.eqNullSafe(plan.of)).drop("of").withColumns({
        "order": F.xxhash64("id", F.lit(seed)),
        "block": F.pmod(F.xxhash64("id", F.lit(seed + 1)), "blocks")})
    blocks = dealt.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(blocks.select(F.col("source").alias("of"), F.col("block").alias("number"),
                                  F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0))
                                  .alias("before")), "mixing-blocks")
    inside = (Window.partitionBy("source", "block").orderBy("order", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = dealt.withColumns({"inside": F.sum("tokens").over(inside) - F.col("tokens"),
                                "place": F.count("*").over(inside)})
    return (placed.join(blocks, placed.source.eqNullSafe(blocks.of) & (placed.block == blocks.number))
            .select(F.col("id").alias(id_col), "source", "tokens", "weight",
                    F.expr("cast(passes + if(before + inside < rest, 1, 0) as int)").alias("copies"),
                    "block", "place"))
