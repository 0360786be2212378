"""Trades of a long/flat strategy with a stop-loss and a trailing stop.

Crossover orders alternate, so each buy order opens a trade that the next sell order ends at the latest. A trade
is thus the rows from one buy order to the next sell order, and its exit the first of them with a reason. What a
row must know of earlier ones is the trade's entry and the highest close since. Both are running values that a
block of a long series takes over from the blocks before it by way of one small row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.series import BLK, OWN, SeriesLayout, join_on_keys

# Relative difference within which a price has reached its limit.
REACHED = 1e-9


def trades_with_stops(rows: DataFrame, lay: SeriesLayout, stop: float = 0.05, trail: float = 0.1, initial_cash: float = 100.0,
                      price: str = "close", signal: str = "signal") -> DataFrame:
    """One row per trade from arranged rows with alternating orders, the first of them a buy.

    A trade sells at the close of the first row after its entry with a sell order (``signal``), a close at least
    ``stop`` below the entry (``stop``) or at least ``trail`` below the highest close since (``trail``); the first of these names the
    reason. A trade that never sells is ``open`` and valued at the series' last close. ``equity`` compounds all
    trades so far; there are no fees.
    """
    ts, p = F.col(lay.order), F.col(price)
    own, upto = rows.filter(F.col(OWN)), lay.window().rowsBetween(Window.unboundedPreceding, 0)
    entry = F.when(F.col(signal) == 1, F.struct(ts.alias("ts"), p.alias("price")))
    # Ordered by entry first, so the largest value belongs to the latest trade. Rows before a block's first entry have none.
    own = own.withColumn("_entry", F.last(entry, ignorenulls=True).over(upto))
    own = own.withColumn("_top", F.struct(F.col("_entry.ts").alias("ts"), p.alias("price")))
    rows = own.withColumn("_high", F.max("_top").over(upto))
    if lay.blocked:
        ends = own.groupBy(*lay.keys, BLK).agg(F.max("_entry").alias("_last"), F.max("_top").alias("_highest"))
        before = Window.partitionBy(*lay.keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
        ends = ends.withColumn("_now", F.last("_last", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
        highest = F.struct(F.col("_now.ts").alias("ts"), F.col("_highest.price").alias("price"))
        ends = ends.withColumn("_highest", highest).select(
            *lay.keys, BLK, F.last("_now").over(before).alias("_entry_before"), F.max("_highest").over(before).alias("_high_before"))
        rows = join_on_keys(rows, ends, [*lay.keys, BLK])
        high = F.when(F.col("_entry").isNotNull(), F.col("_high.price")).otherwise(F.greatest("_high.price", "_high_before.price"))
        rows = rows.withColumns({"_high": high, "_entry": F.coalesce("_entry", "_entry_before")})
    else:
        rows = rows.withColumn("_high", F.col("_high.price"))

    reached = lambda limit: p <= limit * (1 + REACHED)
    reason = (F.when(F.col(signal) == -1, "signal").when(reached((1 - stop) * F.col("_entry.price")), "stop")
              .when(reached((1 - trail) * F.col("_high")), "trail"))
    later = ts > F.col("_entry.ts")
    trades = rows.where("_entry is not null").groupBy(*lay.keys, F.col("_entry.ts").alias("entry_ts"), F.col("_entry.price").alias("entry_price")).agg(
        F.min(F.when(later & reason.isNotNull(), F.struct(ts.alias("ts"), p.alias("price"), reason.alias("reason")))).alias("exit"),
        F.max_by(price, lay.order).alias("last"))
    valued = trades.withColumn("growth", F.coalesce("exit.price", "last") / F.col("entry_price"))
    by_entry = SeriesLayout(lay.keys, "entry_ts", lay.block_rows, bucket_seconds=366 * 86_400)
    curve = by_entry.settle(by_entry.running(by_entry.arrange(valued), [("_growth", "product", F.col("growth"))]))
    return curve.select(*lay.keys, "entry_ts", "entry_price", F.col("exit.ts").alias("exit_ts"), F.col("exit.price").alias("exit_price"),
                        F.coalesce("exit.reason", F.lit("open")).alias("reason"), (F.lit(float(initial_cash)) * F.col("_growth")).alias("equity"))
