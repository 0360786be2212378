"""How far luck could have moved a final equity: a bootstrap over runs of consecutive rows.

An outcome multiplies the growth of as many runs as the series holds, each drawn from all runs of that
length. A run's growth is the ratio of two points of the curve. Runs are counted in narrow classes of growth, so
what one task draws from is bounded, however long the series.
"""

from __future__ import annotations

import sys
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.joins import join_lookup
from candlewick.functions.series import SeriesLayout
from candlewick.sources.tables import new_table_folder, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_ROWS = 1440
# With so many outcomes a quantile's share is off by 0.0024 at the median and less elsewhere, as a standard deviation.
OUTCOMES = 40_000
# Classes per standard deviation of the runs' log growth.
CLASSES = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Relative difference within which an outcome is no loss, and a log growth none at all.
SAME = 1e-9
FLAT = 1e-12


def draw_outcomes(growth: np.ndarray, share: np.ndarray, runs: int, outcomes: int, seed: int) -> np.ndarray:
    """Log growth of each outcome: the sum over ``runs`` classes drawn by their share."""
    draw, upto = np.random.default_rng(seed), np.cumsum(share)
    total = np.zeros(outcomes)
    for _ in range(runs):
        total += growth[np.minimum(np.searchsorted(upto, draw.random(outcomes), side="right"), len(growth) - 1)]
    return total


def resampled_equity(rows: DataFrame, curves: dict[str, str], run_rows: int = RUN_ROWS, initial_cash: float = 100.0, layout: SeriesLayout | None = None,
                     keys: Sequence[str] = ("venue", "symbol"), ts: str = "ts", outcomes: int = OUTCOMES, seed: int = 0) -> DataFrame:
    """Final equity of each series and curve, and the 5%, 50% and 95% quantiles of what it could have been.

    ``curves`` names columns of one-row returns. ``loss_chance`` is the share of outcomes below the initial cash. Series with fewer
    than ``run_rows`` rows are left out. Reruns agree, as draws depend on the seed alone.
    """
    lay = (layout or SeriesLayout()).with_keys(keys).with_order(ts).with_halo(run_rows)
    arranged = lay.arrange(rows.select(*keys, ts, *curves.values()))
    for name, column in curves.items():
        # Exact sums of decimals, so that a run without trades has a growth of exactly 0.
        arranged = lay.add_trailing_sums(arranged.withColumn(f"_log_{name}", F.log1p(column).cast("decimal(28,18)")), f"_log_{name}", {f"_run_{name}": run_rows})
    points = F.array(*[F.struct(F.lit(name).alias("curve"), F.col(f"_log_{name}").cast("double").alias("log"), F.col(f"_run_{name}").cast("double").alias("run"))
                       for name in curves])
    runs = stored(lay.settle(arranged).select(*keys, F.explode(points).alias("p")).select(*keys, "p.*"), new_table_folder(rows.sparkSession, "runs"))

    by = [*keys, "curve"]
    whole = runs.groupBy(*by).agg(F.count("*").alias("rows"), F.sum("log").alias("total"), F.stddev_pop("run").alias("spread")).where(F.col("rows") >= run_rows)
    flat = F.abs("run") < FLAT
    place = F.when(~flat & (F.col("spread") > 0), F.floor(F.col("run") / F.col("spread") * CLASSES))
    classes = join_lookup(runs.where("run is not null"), whole, by).groupBy(*by, "rows", "total", place.alias("place"), flat.alias("flat")).agg(
        F.count("*").alias("n"), F.avg("run").alias("growth"))
    names = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)

    def summarise(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("growth")
        n = found["n"].to_numpy(float)
        drawn = draw_outcomes(found["growth"].where(~found["flat"], 0.0).to_numpy(), n / n.sum(), int(found["rows"].iloc[0]) // run_rows, outcomes, seed)
        money = initial_cash * np.exp(np.append(np.quantile(drawn, list(QUANTILES.values()), method="inverted_cdf"), found["total"].iloc[0]))
        return pd.DataFrame([[*key, money[-1], *money[:-1], float((drawn < np.log1p(-SAME)).mean())]])

    return classes.groupBy(*by).applyInPandas(summarise, f"{names}, curve string, equity double, {', '.join(f'{q} double' for q in QUANTILES)}, loss_chance double")
