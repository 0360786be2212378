"""Per-bar returns, buy-and-hold curves and their totals, for any number of series.

Inputs are valid bars (see :func:`candlewick.operators.bars.valid_bars`): one row per
``(keys, ts)`` with a positive price. Each step is one row, whatever the time gap.
"""

from __future__ import annotations

import sys
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import checked_price, within_tolerance
from candlewick.functions.series import OWN, RN, SeriesLayout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_LAYOUT = SeriesLayout()


def _layout(layout: SeriesLayout | None, keys=None, order: str = "ts") -> SeriesLayout:
    lay = layout or DEFAULT_LAYOUT
    if keys is not None:
        lay = lay.with_keys(keys)
    return lay.with_order(order)


def with_previous_price(bars: DataFrame, layout: SeriesLayout | None = None, price: str = "close") -> tuple[DataFrame, SeriesLayout]:
    """Arranged rows with ``_prev``, the price one row back (NULL on a series' first row)."""
    lay = _layout(layout).with_halo(1)
    df = lay.arrange(bars.select(*lay.keys, lay.order, checked_price(price).alias(price)))
    return df.withColumn("_prev", lay.lag(price, 1)), lay


def simple_return_expr(price: str = "close"):
    """``P_t / P_(t-1) - 1``; 0 on the first row."""
    return F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise(F.col(price) / F.col("_prev") - F.lit(1.0))


def log_return_expr(price: str = "close"):
    """``ln P_t - ln P_(t-1)``; 0 on the first row."""
    return F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise(F.log(F.col(price)) - F.log(F.col("_prev")))


def simple_returns(bars: DataFrame, layout: SeriesLayout | None = None, price: str = "close") -> DataFrame:
    df, lay = with_previous_price(bars, layout, price)
    df = df.withColumn("returns_pct", simple_return_expr(price))
    return lay.settle(df).select(*lay.keys, lay.order, price, "returns_pct")


def log_returns(bars: DataFrame, layout: SeriesLayout | None = None, price: str = "close") -> DataFrame:
    df, lay = with_previous_price(bars, layout, price)
    df = df.withColumn("returns_log", log_return_expr(price))
    return lay.settle(df).select(*lay.keys, lay.order, price, "returns_log")


def trailing_deviations(values: np.ndarray, window: int) -> np.ndarray:
    """Sample standard deviation of the last ``window`` values at each place; without meaning before there are as many.

    Values are cut into chunks of ``window``. Each window is the end of one chunk and the start of the next, whose
    deviations are gathered running back and forth from the cut, in all chunks at once. The cost doesn't grow
    with the width, and nothing is ever subtracted, so long series lose no digits.
    """
    chunks = np.zeros((-(-len(values) // window), window))
    chunks.reshape(-1)[:len(values)] = values
    new = np.arange(1, window + 1)[:, None]

    def gathered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        means, squares = np.empty(rows.shape), np.empty(rows.shape)
        mean = total = np.zeros(rows.shape[1])
        for i, row in enumerate(rows):
            step = row - mean
            mean = mean + step / (i + 1)
            total = total + step * (row - mean)
            means[i], squares[i] = mean, total
        return means, squares

    mean, squares = gathered(chunks.T)
    old_mean, old_squares = (np.pad(part[::-1][1:, :-1], ((0, 1), (1, 0))) for part in gathered(chunks.T[::-1]))
    squares = squares + old_squares + (mean - old_mean) ** 2 * new * (window - new) / window
    return np.sqrt(squares / (window - 1)).T.reshape(-1)[:len(values)]


def rolling_volatility(bars: DataFrame, window: int = 1440, layout: SeriesLayout | None = None, price: str = "close") -> DataFrame:
    """Sample standard deviation of the last ``window`` log returns; NULL until that many rows exist.

    Each block of a series is put in order once and goes through :func:`trailing_deviations`.
    """
    if window < 2:
        raise ValueError("a deviation takes at least two rows")
    lay = _layout(layout).with_halo(window)
    names = [*lay.keys, lay.order, price]
    rows = lay.arrange(bars.select(*lay.keys, lay.order, checked_price(price).alias(price)))
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names), "volatility double"])

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(RN)
        # The first row has no return: it starts the series, or only serves the next one.
        found = trailing_deviations(np.diff(np.log(block[price].to_numpy(float)), prepend=np.log(block[price].iloc[0])), window)
        return block[names].assign(volatility=np.where(block[RN] >= window - 1, found, np.nan))[block[OWN]]

    return rows.groupBy(*lay.part_cols).applyInPandas(run, schema)


def buy_hold_curve(bars: DataFrame, initial_cash: float = 100.0, layout: SeriesLayout | None = None, price: str = "close") -> DataFrame:
    """Compounded curve: ``cum_return = prod(1 + returns_pct) - 1``, ``equity = cash * (1 + cum_return)``."""
    df, lay = with_previous_price(bars, layout, price)
    df = df.withColumn("returns_pct", simple_return_expr(price)).withColumn("_g", F.lit(1.0) + F.col("returns_pct"))
    df = lay.running(df, [("_growth", "product", F.col("_g"))])
    df = df.withColumn("cum_return", F.col("_growth") - F.lit(1.0))
    df = df.withColumn("equity", F.lit(float(initial_cash)) * (F.lit(1.0) + F.col("cum_return")))
    return lay.settle(df).select(*lay.keys, lay.order, price, "returns_pct", "cum_return", "equity")


def extremes(curve: DataFrame, keys: Sequence[str] = ("venue", "symbol"), ts: str = "ts", value: str = "equity") -> DataFrame:
    """The rows of a curve that can be the first to reach any height, or any fall from the highest value so far.

    Within a month these are the new highs, the new lows and the new largest falls from the month's own high,
    whatever came before it. A curve that wavers has few of them.
    """
    names = [*keys, ts, value]
    rows = curve.select(*names, F.year(ts).alias("_year"), F.month(ts).alias("_month"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)

    def run(month: pd.DataFrame) -> pd.DataFrame:
        month = month.sort_values(ts)
        values = month[value].to_numpy()
        high, low = np.maximum.accumulate(values), np.minimum.accumulate(values)
        fall = np.maximum.accumulate(1 - values / high)
        new = (high[1:] > high[:-1]) | (low[1:] < low[:-1]) | (fall[1:] > fall[:-1])
        return month.loc[np.concatenate([[True], new]), names]

    return rows.groupBy(*keys, "_year", "_month").applyInPandas(run, schema)


def cum_return_log(bars: DataFrame, layout: SeriesLayout | None = None, price: str = "close") -> DataFrame:
    """Running sum of log returns, ``log_cum``, and the curve it implies, ``exp(log_cum) - 1``."""
    df, lay = with_previous_price(bars, layout, price)
    df = df.withColumn("_r", log_return_expr(price))
    df = lay.running(df, [("log_cum", "sum", F.col("_r"))])
    df = df.withColumn("cum_return", F.exp("log_cum") - F.lit(1.0))
    return lay.settle(df).select(*lay.keys, lay.order, "log_cum", "cum_return")


def total_return(bars: DataFrame, keys=("venue", "symbol"), price: str = "close", ts: str = "ts") -> DataFrame:
    """Final buy-and-hold return per series without the curve: ``last / first - 1``.

    One hash aggregate with map-side partial aggregation; no ordering or shuffle of rows.
    """
    return bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        (F.max_by(checked_price(price), ts) / F.min_by(checked_price(price), ts) - F.lit(1.0)).alias("total_return"),
    )


def total_return_by_log(bars: DataFrame, layout: SeriesLayout | None = None, price: str = "close") -> DataFrame:
    """``exp(sum of log returns) - 1`` per series: the reduction form of the total."""
    df, lay = with_previous_price(bars, layout, price)
    df = lay.settle(df.withColumn("_r", log_return_expr(price)))
    return df.groupBy(*lay.keys).agg((F.exp(F.sum("_r")) - F.lit(1.0)).alias("total_return"))


def final_value(curve: DataFrame, value: str, keys=("venue", "symbol"), ts: str = "ts") -> DataFrame:
    """Last point of a curve per series (``iloc[-1]``), as an aggregate."""
    return curve.groupBy(*keys).agg(F.max(ts).alias(f"last_{ts}"), F.max_by(value, ts).alias(value))


def buy_hold_final_equity(bars: DataFrame, initial_cash: float = 100.0, layout: SeriesLayout | None = None) -> DataFrame:
    curve = buy_hold_curve(bars, initial_cash, layout)
    lay = _layout(layout)
    return curve.groupBy(*lay.keys).agg(
        F.max("ts").alias("last_ts"),
        F.max_by("cum_return", "ts").alias("cum_return"),
        F.max_by("equity", "ts").alias("equity"),
    )


def buy_hold_cross_check(bars: DataFrame, layout: SeriesLayout | None = None, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Final return by the product of returns, by the sum of log returns and by last over first price.

    The rows are put in order once, and the last points of the curves are aggregates over them.
    """
    df, lay = with_previous_price(bars, layout)
    out = lay.settle(df.withColumns({"_r": simple_return_expr(), "_log": log_return_expr()})).groupBy(*lay.keys).agg(
        (F.product(F.lit(1.0) + F.col("_r")) - 1).alias("by_product"), (F.exp(F.sum("_log")) - 1).alias("by_log"),
        (F.max_by("close", lay.order) / F.min_by("close", lay.order) - 1).alias("by_total"))
    agree = within_tolerance("by_log", "by_product", rtol, atol) & within_tolerance("by_total", "by_product", rtol, atol)
    return out.select(*lay.keys, "by_product", "by_log", "by_total", agree.alias("agree"))


def equity_from_return(df: DataFrame, cum_return: str = "cum_return", initial_cash: float = 100.0, out: str = "equity") -> DataFrame:
    """Money value of a cumulative return: ``cash * (1 + cum_return)``."""
    return df.withColumn(out, F.lit(float(initial_cash)) * (F.lit(1.0) + F.col(cum_return)))


def cum_return_product(df: DataFrame, ret: str = "returns_pct", layout: SeriesLayout | None = None, keys=None,
                       order: str = "ts", out: str = "cum_return") -> DataFrame:
    """Compounded curve of any per-row return column: running product of ``1 + ret``, minus 1.

    All columns of ``df`` are kept; a NULL return leaves the curve where it was.
    """
    lay = _layout(layout, keys, order)
    rows = lay.running(lay.arrange(df), [("_growth", "product", F.lit(1.0) + F.col(ret))])
    return lay.settle(rows.withColumn(out, F.col("_growth") - F.lit(1.0)).drop("_growth"))
