"""How likely the best of many strategies is best by chance, by symmetric cross-validation.

A series is cut into an even number of parts. For every choice of half of them, the strategy that grew most
there is looked up in the other half. If it is no better there than the median strategy, the search has
learnt noise. The growth of a strategy in any set of parts is the sum of its log growths, so all
choices follow from one small matrix per series: strategies by parts.
"""

from __future__ import annotations

import sys
from itertools import combinations
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.series import BLK, RN, SeriesLayout
from candlewick.operators.walk_forward import SEARCH_LAYOUT, TIE, block_rows, search_blocks, span_growths

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS = 16
# Choices of parts whose strategies are compared at once.
AT_ONCE = 64


def judge_splits(growths: np.ndarray) -> tuple[float, float]:
    """Shares of all splits that are overfitted, and whose winner loses money in the other half.

    ``growths`` holds the log growth of each strategy (a column) in each part (a row); on a tie the first column wins.
    """
    parts, strategies = growths.shape
    chosen = np.array([np.isin(range(parts), c) for c in combinations(range(parts), parts // 2)], float)
    middle = [(strategies - 1) // 2, strategies // 2]
    winner, median = np.empty(len(chosen), int), np.empty(len(chosen))
    for start in range(0, len(chosen), AT_ONCE):
        total = chosen[start:start + AT_ONCE] @ growths
        winner[start:start + AT_ONCE] = (total >= total.max(axis=1, keepdims=True) + np.log1p(-TIE)).argmax(axis=1)
        median[start:start + AT_ONCE] = np.exp(np.partition(total, middle, axis=1)[:, middle]).mean(axis=1)
    # Combinations come in an order in which the other half of the first choice is the last one, and so on.
    median = median[::-1]
    later = np.exp(((1 - chosen) * growths[:, winner].T).sum(axis=1))
    return float((later <= median * (1 + TIE)).mean()), float((later < 1 - TIE).mean())


def chance_of_overfitting(bars: DataFrame, widths: Sequence[int], layout: SeriesLayout | None = None, keys: Sequence[str] = ("venue", "symbol"),
                          ts: str = "ts", price: str = "close", parts: int = PARTS, skip_bad: bool = False) -> DataFrame:
    """``overfit_share`` and ``loss_share`` over all splits, for each series with more rows than the widest mean.

    Strategies are all pairs of ``widths``. Parts hold consecutive rows, as many in each or one more in the first ones.
    Copies and bad prices are treated as in :func:`candlewick.operators.walk_forward.packed_bars`.
    """
    every = np.unique(np.array(widths, np.int64))
    lay = (layout or SEARCH_LAYOUT).with_keys(keys).with_order(ts).with_halo(int(every[-1]) + 2)
    rows = search_blocks(bars, lay, price, skip_bad).where(F.col("_rows") > int(every[-1]))
    names = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)

    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        block = block_rows(pieces, key[-1] * lay.block_size, price)
        size, more = divmod(int(pieces["_rows"].iloc[0]), parts)
        ends = np.cumsum([size + 1] * more + [size] * (parts - more))
        block["part"] = np.searchsorted(ends, block[RN], side="right")
        return span_growths(block, every, price, "part").drop(columns="hold").assign(**dict(zip(keys, key)))

    def add_up(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": key[-1:], "own": [found["own"].sum()]}).assign(**dict(zip(keys, key)))

    def judge(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        growths = np.zeros((parts, len(found["own"].iloc[0])))
        growths[found["part"]] = np.stack(found["own"])
        return pd.DataFrame([[*key, *judge_splits(growths)]])

    schema = f"part int, own array<double>, {names}"
    growths = rows.groupBy(*keys, BLK).applyInPandas(run, schema).groupBy(*keys, "part").applyInPandas(add_up, schema)
    # One array per part: a bounded group, however long the series.
    return growths.groupBy(*keys).applyInPandas(judge, f"{names}, overfit_share double, loss_share double")
