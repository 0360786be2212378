"""Calm and turbulent periods of a series: the division of its rows whose volatilities describe its returns best."""

from __future__ import annotations

import sys
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import ts_micros
from candlewick.functions.series import SeriesLayout
from candlewick.operators.returns import log_returns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Added to each variance, so that a period without any price change has a finite cost.
LEAST_VARIANCE = 1e-12


def cheapest_division(rows: np.ndarray, squares: np.ndarray, penalty: float) -> np.ndarray:
    """First positions of the periods into which the steps are divided at the lowest total cost.

    A step has so many ``rows`` and that sum of squared returns. A period of n rows with the mean square v costs
    ``n * ln(v) + penalty``. Splitting a period never costs more but for the penalty. So a start that is dearer up to some step than the
    best division there stays dearer, and is given up for good.
    """
    best, came = np.zeros(len(rows) + 1), np.zeros(len(rows) + 1, int)
    start, before, n, total = np.empty(0, int), np.empty(0), np.empty(0), np.empty(0)
    for i in range(len(rows)):
        start, before = np.append(start, i), np.append(before, best[i])
        n, total = np.append(n, 0.0) + rows[i], np.append(total, 0.0) + squares[i]
        cost = before + n * np.log(total / n + LEAST_VARIANCE)
        cheapest = cost.argmin()
        best[i + 1], came[i + 1] = cost[cheapest] + penalty, start[cheapest]
        open_ = cost < best[i + 1]
        start, before, n, total = start[open_], before[open_], n[open_], total[open_]
    firsts, at = [], len(rows)
    while at:
        at = came[at]
        firsts.append(at)
    return np.array(firsts[::-1], int)


def volatility_regimes(bars: DataFrame, step_seconds: int = 3600, layout: SeriesLayout | None = None,
                       keys: Sequence[str] = ("venue", "symbol"), ts: str = "ts", price: str = "close") -> DataFrame:
    """``start_ts``, ``end_ts``, ``bars`` and ``volatility`` of each regime of each series, in which every row has its place.

    Regimes begin with the first row of a clock hour, or other step. Spark reduces the rows to one per step first, and a series'
    steps are divided in one task.
    """
    lay = (layout or SeriesLayout()).with_keys(keys).with_order(ts)
    steps = log_returns(bars, lay, price).groupBy(*keys, F.floor(ts_micros(ts) / (step_seconds * 1_000_000)).alias("step")).agg(
        F.count("*").alias("bars"), F.sum(F.col("returns_log") * F.col("returns_log")).alias("squares"),
        F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"))
    names = ", ".join(f"`{k}` {bars.schema[k].dataType.simpleString()}" for k in keys)

    def divide(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("step")
        firsts = cheapest_division(found["bars"].to_numpy(float), found["squares"].to_numpy(), 2 * np.log(found["bars"].sum()))
        regime = np.searchsorted(firsts, np.arange(len(found)), "right")
        out = found.groupby(regime).agg({**dict.fromkeys(keys, "first"), "start_ts": "first", "end_ts": "last", "bars": "sum", "squares": "sum"})
        return out.assign(volatility=np.sqrt(out["squares"] / out["bars"])).drop(columns="squares")

    return steps.groupBy(*keys).applyInPandas(divide, f"{names}, start_ts timestamp_ntz, end_ts timestamp_ntz, bars bigint, volatility double")
