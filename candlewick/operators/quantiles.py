"""Quantiles of recent prices and of losses, exact for the last rows and from stored summaries for any days."""

from __future__ import annotations

import math
import sys
from typing import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import checked_price
from candlewick.functions.series import OWN, RN, SeriesLayout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BANDS = {"low_band": 0.05, "median": 0.5, "high_band": 0.95}
# Accuracy of a loss summary: quantiles of it are off by less than a thousandth of all losses. Fewer losses than this are kept exactly.
SUMMARY_SIZE = 16_384


def rolling_quantiles(bars: DataFrame, window: int = 14_400, bands: dict[str, float] = BANDS, layout: SeriesLayout | None = None,
                      keys: Sequence[str] = ("venue", "symbol"), ts: str = "ts", price: str = "close") -> DataFrame:
    """Quantiles of the last ``window`` prices, the row's own included; null until a series has so many rows.

    The quantile for a share is the smallest of the prices that at least that share of them don't exceed. Each block of a series keeps its
    last prices in order while it moves on, so the cost of a row hardly grows with the window.
    """
    lay = (layout or SeriesLayout()).with_keys(keys).with_order(ts).with_halo(window - 1)
    rows = lay.arrange(bars.select(*keys, ts, checked_price(price).alias(price)))
    names = [*keys, ts, price]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names), *(f"`{b}` double" for b in bands)])

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(RN)
        last = block[price].rolling(window)
        # Half a place above the wanted one, which rounding can't move to another place.
        place = {name: math.ceil(round(share * window, 9)) - 0.5 for name, share in bands.items()}
        found = {name: last.quantile(min(at / max(window - 1, 1), 1.0), interpolation="lower") for name, at in place.items()}
        return block[names].assign(**found)[block[OWN]]

    return rows.groupBy(*lay.part_cols).applyInPandas(run, schema)


def loss_summaries(prices: DataFrame, span: int = 86_400, keys: Sequence[str] = ("venue", "symbol"), epoch: str = "epoch_s", price: str = "close") -> DataFrame:
    """A mergeable summary of each series' losses on each day: ``day``, ``n`` and the sketch ``losses``.

    A row's loss is what was lost since the row exactly ``span`` seconds earlier; rows without such a row have none.
    """
    earlier = prices.select(*keys, (F.col(epoch) + span).alias(epoch), F.col(price).alias("before"))
    losses = prices.join(earlier, [*keys, epoch]).select(*keys, F.floor(F.col(epoch) / 86_400).alias("number"), (1 - F.col(price) / F.col("before")).alias("loss"))
    return losses.groupBy(*keys, "number").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("loss", SUMMARY_SIZE).alias("losses")).select(
        *keys, F.date_add(F.lit("1970-01-01").cast("date"), F.col("number").cast("int")).alias("day"), "n", "losses")


def loss_limits(summaries: DataFrame, shares: dict[str, float], keys: Sequence[str] = ("venue", "symbol")) -> DataFrame:
    """Losses that the given shares of all losses in the summaries don't exceed; filter the summaries to the days in question first."""
    merged = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("losses", SUMMARY_SIZE).alias("losses"))
    return merged.select(*keys, "n", *_limits(shares))


def trailing_loss_limits(summaries: DataFrame, shares: dict[str, float], days: int = 30, keys: Sequence[str] = ("venue", "symbol")) -> DataFrame:
    """:func:`loss_limits` of each day and the calendar days before it, ``days`` in all."""
    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    recent = Window.partitionBy(*keys).orderBy(number).rangeBetween(1 - days, 0)
    merged = summaries.select(*keys, "day", F.sum("n").over(recent).alias("n"), F.kll_merge_agg_double("losses", SUMMARY_SIZE).over(recent).alias("losses"))
    return merged.select(*keys, "day", "n", *_limits(shares))


def _limits(shares: dict[str, float]) -> list:
    return [F.kll_sketch_get_quantile_double("losses", F.lit(share)).alias(name) for name, share in shares.items()]
