"""Which series' price moves foretell those of another, and by how many minutes.

Every series is compared with every other one at every lag, in blocks: a task takes a span of minutes of two groups of series and gets all sums
that correlations need from one matrix product per lag. What leaves it are sums by pair and lag, whatever the number of minutes.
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
from candlewick.operators.numbering import every_part, numbered

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Strengths closer than this, relatively, are a tie.
TIE = 1e-9
# Returns whose variance is a smaller share of their mean square differ by rounding only.
EQUAL = 1e-12
SUMS = ["n", "x", "xx", "y", "yy", "xy"]


def lagged_sums(returns: np.ndarray, followers: np.ndarray, leaders: np.ndarray, lags: int) -> list[np.ndarray]:
    """Rows of follower, leader, lag and :data:`SUMS` over all minutes at which both have a return.

    ``returns`` has a row per series, NaN where there is none; its first ``lags`` minutes serve leaders only.
    """
    known = np.isfinite(returns)
    value = np.where(known, returns, 0.0)
    powers = np.stack([known.astype(float), value, value * value])
    minutes = returns.shape[1]
    width, found = minutes - lags, []
    own, lead = powers[:, followers, lags:].reshape(3 * len(followers), width), powers[:, leaders].reshape(3 * len(leaders), minutes)
    for lag in range(1, lags + 1):
        sums = (own @ lead[:, lags - lag:lags - lag + width].T).reshape(3, len(followers), 3, len(leaders))
        f, l = np.nonzero((sums[0, :, 0] > 0) & (followers[:, None] != leaders))
        found.append(np.column_stack([followers[f], leaders[l], np.full(len(f), lag),
                                      *(sums[i, f, j, l] for i, j in ((0, 0), (1, 0), (2, 0), (0, 1), (0, 2), (1, 1)))]))
    return found


def leading_series(prices: DataFrame, lags: int = 60, least: int = 1440, step: int = 60, span: int = 14_400, group: int = 32,
                   keys: Sequence[str] = ("venue", "symbol"), epoch: str = "epoch_s", price: str = "close") -> DataFrame:
    """The strongest leader of each series: ``leader_*`` keys, ``lag_minutes``, the pairs ``n`` and their ``correlation``.

    A return is the log change since the price exactly ``step`` seconds earlier. Strength is the size of the correlation times the root of
    ``n``, which is ``least`` or more. Ties go to the smallest lag, then to the leader that comes first by its keys.
    ``span`` (in steps) and ``group`` (in series) bound a task's memory and change nothing in the result.
    """
    ids = numbered(prices, keys, group)
    # Each span also gets the steps before it that its first returns and their leaders need.
    halo, at = lags + 1, F.floor(F.col(epoch) / step)
    chunk = F.floor(at / span)
    chunks = F.when(F.pmod(at, F.lit(span)) >= span - halo, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    rows = join_lookup(prices, ids, keys).select("id", "part", F.pmod(F.col(epoch), F.lit(step)).alias("phase"), at.alias("at"),
                                                F.log(price).alias("log"), F.explode(chunks).alias("chunk"))
    packed = rows.groupBy("id", "part", "phase", "chunk").agg(
        F.collect_list(F.struct((F.col("at") - F.col("chunk") * span + halo).cast("int").alias("at"), "log")).alias("p"))
    # Each two groups of series meet once, in either role.
    other = packed.select("id", "part", "phase", "chunk", F.col("p.at").alias("at"), F.col("p.log").alias("log"), F.explode(every_part(ids)).alias("other"))
    met = other.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")

    def compare(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        logs = np.full((len(found), span + halo), np.nan)
        for row, (minute, log) in enumerate(zip(found["at"], found["log"])):
            logs[row, minute] = log
        returns, part, name = np.diff(logs), found["part"].to_numpy(), found["id"].to_numpy()
        low, high = np.flatnonzero(part == key[2]), np.flatnonzero(part == key[3])
        sums = [s for f, l in ([(low, high), (high, low)] if key[2] != key[3] else [(low, low)]) for s in lagged_sums(returns, f, l, lags)]
        out = pd.DataFrame(np.concatenate(sums), columns=["id", "leader", "lag", *SUMS])
        return out.assign(id=name[out["id"].astype(int)], leader=name[out["leader"].astype(int)])

    schema = "id int, leader int, lag int, " + ", ".join(f"{s} double" for s in SUMS)
    total = met.groupBy("phase", "chunk", "low", "high").applyInPandas(compare, schema).groupBy("id", "leader", "lag").agg(*[F.sum(s).alias(s) for s in SUMS])
    n, x, xx, y, yy, xy = (F.col(s) for s in SUMS)
    own, lead = n * xx - x * x, n * yy - y * y
    cases = total.where((n >= least) & (own > EQUAL * n * xx) & (lead > EQUAL * n * yy)).select(
        "id", "leader", "lag", n.cast("bigint").alias("n"), ((n * xy - x * y) / F.sqrt(own) / F.sqrt(lead)).alias("correlation"))
    cases = cases.withColumn("strength", F.abs("correlation") * F.sqrt("n"))
    best = cases.groupBy("id").agg(F.max("strength").alias("best"))
    won = join_lookup(cases, best, ["id"]).where(F.col("strength") >= F.col("best") * (1 - TIE)).groupBy("id").agg(
        F.min(F.struct("lag", "leader", "n", "correlation")).alias("won"))
    names = ids.select(F.col("id").alias("leader"), *[F.col(k).alias(f"leader_{k}") for k in keys])
    return won.select("id", "won.*").join(ids, "id").join(names, "leader").select(
        *keys, *[f"leader_{k}" for k in keys], F.col("lag").alias("lag_minutes"), "n", "correlation")
