"""A portfolio that moves each week into the series that rose most in the week before."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.joins import join_lookup

# Rises closer than this, relatively, are a tie.
TIE = 1e-9
DAY, WEEK = 86_400, 604_800
# The Unix epoch was a Thursday, three days after a Monday.
MONDAY = 3


def weekly_rotation(prices: DataFrame, top: int = 3, initial_cash: float = 100.0, keys: Sequence[str] = ("venue", "symbol"),
                    epoch: str = "epoch_s", price: str = "close") -> DataFrame:
    """What the portfolio holds each week, and its equity at the week's end beside that of holding every eligible series.

    A series is eligible with rows in the week before and earlier ones. Ties go by the keys' order. Prices become one row per series and
    week at once; the curves then have one row a week. A week without any prices has no rows.
    """
    week = F.floor((F.col(epoch) + MONDAY * DAY) / WEEK)
    closes = prices.groupBy(*keys, week.alias("number")).agg(F.max_by(price, epoch).alias("last"))
    own = Window.partitionBy(*keys).orderBy("number")
    after = F.lead(F.struct("number", "last")).over(own)
    weeks = closes.withColumns({"rise": F.col("last") / F.lag("last").over(own), "after": after}).where("rise is not null")
    growth = F.when(F.col("after.number") == F.col("number") + 1, F.col("after.last") / F.col("last")).otherwise(1.0)
    eligible = weeks.select(*keys, (F.col("number") + 1).alias("number"), "rise", growth.alias("growth")).join(
        closes.select("number").distinct(), "number", "left_semi")

    # The last rise that is good enough by week, then all series that reach it or tie with it.
    by_rise = Window.partitionBy("number").orderBy(F.desc("rise"))
    bar = eligible.select("number", "rise", F.row_number().over(by_rise).alias("place")).where(F.col("place") <= top).groupBy("number").agg(F.min("rise").alias("bar"))
    near = join_lookup(eligible, bar, ["number"]).where(F.col("rise") >= F.col("bar") * (1 - TIE))
    near = near.withColumn("fell", (F.col("rise") < F.lag("rise").over(by_rise) * (1 - TIE)).cast("int"))
    near = near.withColumn("tie", F.coalesce(F.sum("fell").over(by_rise), F.lit(0)))
    held = near.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy("tie", *keys))).where(F.col("rank") <= top)

    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    curves = held.groupBy("number").agg(F.avg("growth").alias("mine")).join(eligible.groupBy("number").agg(F.avg("growth").alias("all")), "number").select(
        "number", (initial_cash * F.product("mine").over(so_far)).alias("equity"), (initial_cash * F.product("all").over(so_far)).alias("all_equity"))
    monday = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("number") * 7 - MONDAY).cast("int"))
    return join_lookup(held, curves, ["number"]).select(monday.alias("week"), *keys, "rank", "growth", "equity", "all_equity")
