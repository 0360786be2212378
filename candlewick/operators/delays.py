"""The first price that was known after a given moment, for any number of moments and series."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import ts_micros

DAY_MICROS = 86_400_000_000


def with_next_bar(events: DataFrame, bars: DataFrame, at: str, bar_seconds: int = 60, keys: Sequence[str] = ("venue", "symbol"),
                  ts: str = "ts", price: str = "close") -> DataFrame:
    """``events`` with ``next_ts`` and ``next_price`` of the first bar of the same series that ends after ``at``; null if none does.

    Each day of a series is searched on its own, and the first bar of a later day serves events after the day's last bar, so no task
    reads a whole series. Events without a time or key find no bar.
    """
    both = events.select(*keys, ts_micros(at).alias("time"), F.struct(*events.columns).alias("event"), F.lit(True).alias("asks")).unionByName(
        bars.select(*keys, (ts_micros(ts) + bar_seconds * 1_000_000).alias("time"), F.struct(ts, price).alias("bar"), F.lit(False).alias("asks")), True)
    both = both.withColumn("day", F.floor(F.col("time") / DAY_MICROS))
    # Backwards in time; of equal times the event comes first, as a bar that ends at its moment is too early.
    back = Window.partitionBy(*keys, "day").orderBy(F.desc("time"), F.desc("asks")).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("next", F.last("bar", True).over(back)).where("asks")
    later = Window.partitionBy(*keys).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*keys, "day").agg(F.min("bar").alias("first")).select(*keys, "day", F.last("first", True).over(later).alias("carried"))
    same = [F.col(f"e.{k}").eqNullSafe(F.col(f"d.{k}")) for k in (*keys, "day")]
    bar = F.when(F.col("e.time").isNotNull(), F.coalesce("e.next", "d.carried"))
    return found.alias("e").join(days.alias("d"), same, "left").select("e.event.*", bar[ts].alias("next_ts"), bar[price].alias("next_price"))
