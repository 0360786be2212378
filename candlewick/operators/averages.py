"""Exponential averages and the strategy that trades on their crossings (MACD).

An exponential average forgets: what came 20 widths ago weighs less than a double can tell. So a block of a long
series needs only that many earlier rows to have every average right to the last digits, and no
value is handed from block to block but the product of returns.
"""

from __future__ import annotations

import sys
from itertools import accumulate
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import checked_price
from candlewick.functions.series import BLK, OWN, RN, SeriesLayout, join_on_keys
from candlewick.sources.tables import new_table_folder, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Widths after which earlier values count for less than a part in 10^17.
FORGOTTEN = 20
# Differences smaller than this share of the price count as none.
NOTHING = 1e-8


def exponential_average(values: np.ndarray, width: int) -> np.ndarray:
    """Starts at the first value and moves by 2 / (width + 1) of its distance to each later one."""
    step = 2.0 / (width + 1)
    return np.fromiter(accumulate(values.tolist(), lambda at, x: at + step * (x - at)), float, len(values))


def macd_rows(close: np.ndarray, fast: int, slow: int, smooth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The difference of both averages, its own average, and where the first exceeds the second."""
    macd = exponential_average(close, fast) - exponential_average(close, slow)
    signal = exponential_average(macd, smooth)
    return macd, signal, macd - signal > NOTHING * close


def macd_backtest(bars: DataFrame, fast: int = 12, slow: int = 26, smooth: int = 9, initial_cash: float = 100.0,
                  layout: SeriesLayout | None = None, keys: Sequence[str] = ("venue", "symbol"), ts: str = "ts", price: str = "close") -> DataFrame:
    """Long after each row whose MACD exceeds its own average, else flat; one row per bar, no fee.

    ``macd`` and ``macd_signal`` are 0 where smaller than a hundred-millionth of the price. The rows are stored once on the way.
    """
    widths = max(fast, slow) + smooth
    lay = (layout or SeriesLayout()).with_keys(keys).with_order(ts).with_halo(FORGOTTEN * widths)
    rows = lay.arrange(bars.select(*keys, ts, checked_price(price).alias(price)))
    names = [*keys, ts, price, BLK, RN]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names), "macd double, macd_signal double, target int, grown double"])

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(RN)
        close = block[price].to_numpy()
        macd, signal, above = macd_rows(close, fast, slow, smooth)
        target = np.concatenate([[False], above[:-1]])
        held = np.concatenate([[False], target[:-1]])
        factor = np.where(held, close / np.concatenate([close[:1], close[:-1]]), 1.0)
        mine = block[OWN].to_numpy()
        shown = lambda x: np.where(np.abs(x) < NOTHING * close, 0.0, x)[mine]
        return block.loc[mine, names].assign(macd=shown(macd), macd_signal=shown(signal), target=target[mine].astype(np.int32), grown=np.cumprod(factor[mine]))

    done = stored(rows.groupBy(*lay.part_cols).applyInPandas(run, schema), new_table_folder(bars.sparkSession, "macd"))
    ends = done.groupBy(*keys, BLK).agg(F.max_by("grown", RN).alias("_all"))
    before = Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, BLK, F.coalesce(F.product("_all").over(before), F.lit(1.0)).alias("_before"))
    equity = F.lit(float(initial_cash)) * F.col("_before") * F.col("grown")
    return join_on_keys(done, carried, [*keys, BLK]).select(*keys, ts, price, "macd", "macd_signal", "target", equity.alias("equity"))
