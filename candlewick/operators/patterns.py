"""The past stretch of prices that most resembles the latest one.

Every stretch of every series is a candidate. A coarse outline, the means over some 48 pieces, gives an upper bound for the correlation of a
stretch with a pattern. Only stretches whose bound reaches the best one found so far are correlated row by row.
"""

from __future__ import annotations

import sys
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.joins import join_lookup
from candlewick.functions.series import BLK, RN, SeriesLayout
from candlewick.operators.numbering import every_part, numbered

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Similarities closer than this are a tie.
TIE = 1e-9
PIECES = 48
# Stretches whose bounds are computed at once.
TILE = 2048
# Far above the rounding error of a bound, for stretches that hold more than this share of the tile's variation; others are always checked.
SLACK, QUIET = 1e-6, 1e-6


def unit(stretches: np.ndarray) -> np.ndarray:
    """Each row less its mean, with length 1."""
    rows = stretches - stretches[:, :1]
    rows = rows - rows.mean(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bounds(prices: np.ndarray, width: int, outline: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """At least the correlation of each stretch of ``width`` prices with each pattern, from their outlines alone.

    What an outline leaves out of two vectors of length 1 adds at most the product of the lengths left.
    """
    piece, count = width // outline.shape[1], len(prices) - width + 1
    level = prices - prices.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (level, level * level))
    mean = (sums[width:] - sums[:-width]) / width
    energy = squares[width:] - squares[:-width] - width * mean * mean
    quiet = energy <= QUIET * squares[-1]
    energy[quiet] = 1.0
    pieces = (sums[piece:] - sums[:-piece])[np.arange(count)[:, None] + piece * np.arange(outline.shape[1])]
    own = (pieces - piece * mean[:, None]) / np.sqrt(piece * energy)[:, None]
    left = np.sqrt(np.clip(1 - (own * own).sum(axis=1), 0, None) + SLACK * SLACK)
    found = own @ outline.T + left[:, None] * rest + SLACK
    found[quiet] = np.inf
    return found


def best_matches(close: np.ndarray, epoch: np.ndarray, patterns: np.ndarray, before: np.ndarray) -> pd.DataFrame:
    """``pattern``, ``start``, ``similarity`` and ``next_growth`` of the best stretches of consecutive rows.

    A stretch and as many rows after it must end before the pattern's time ``before``. Earlier stretches that tie with the best one come too.
    """
    width = patterns.shape[1]
    shape, piece = unit(patterns), max(width // PIECES, 1)
    count = width // piece
    outline = shape[:, :count * piece].reshape(len(shape), count, piece).sum(axis=2) / np.sqrt(piece)
    rest = np.sqrt(np.clip(1 - (outline * outline).sum(axis=1), 0, None) + SLACK * SLACK)
    usable = np.searchsorted(epoch[2 * width - 1:], before)
    changes = np.concatenate([[0], np.cumsum(close[1:] != close[:-1])])
    stretches = np.lib.stride_tricks.sliding_window_view(close, width)
    best, found = np.full(len(shape), -np.inf), [np.empty((0, 3))]

    def check(starts: np.ndarray) -> None:
        starts = starts[changes[starts + width - 1] > changes[starts]]
        similarity = unit(stretches[starts]) @ shape.T
        similarity[starts[:, None] >= usable] = -np.inf
        best[:] = np.maximum(best, similarity.max(axis=0, initial=-np.inf))
        at, pattern = np.nonzero((similarity >= best - TIE) & np.isfinite(similarity))
        found.append(np.column_stack([pattern, starts[at], similarity[at, pattern]]))

    for first in range(0, int(usable.max(initial=0)), TILE):
        last = min(first + TILE, int(usable.max()))
        most = bounds(close[first:last + width - 1], width, outline, rest)
        most[np.arange(first, last)[:, None] >= usable] = -np.inf
        # The most promising stretch for each pattern raises the mark for all others.
        check(np.unique(most.argmax(axis=0)) + first)
        open_ = np.flatnonzero(((most >= best - TIE) & (most > -np.inf)).any(axis=1)) + first
        for part in range(0, len(open_), 256):
            check(open_[part:part + 256])
    out = pd.DataFrame(np.concatenate(found), columns=["pattern", "at", "similarity"]).astype({"pattern": int, "at": int})
    out = out[out["similarity"] >= best[out["pattern"]] - TIE].drop_duplicates(["pattern", "at"]).sort_values(["pattern", "at"])
    # A later stretch counts only if it is more similar than all earlier ones.
    earlier = out.groupby("pattern")["similarity"].transform(lambda s: s.cummax().shift(fill_value=-np.inf))
    out = out[out["similarity"] > earlier]
    at = out["at"].to_numpy()
    return out.assign(start=epoch[at], next_growth=close[at + 2 * width - 1] / close[at + width - 1]).drop(columns="at")


def similar_past(prices: DataFrame, width: int = 1440, group: int = 64, layout: SeriesLayout | None = None, keys: Sequence[str] = ("venue", "symbol"),
                 ts: str = "ts", epoch: str = "epoch_s", price: str = "close") -> DataFrame:
    """For each series' last ``width`` prices the most similar earlier stretch in any series, and the growth over as many rows after it.

    Returns the ``match_*`` keys, ``match_start``, ``similarity`` (a correlation) and ``next_growth``. Ties go to the earliest start, then to the
    keys' order. Series that are shorter or end in a flat stretch have no row, and neither do those without a candidate.
    ``group`` is the number of patterns that a task compares with a block of rows.
    """
    # Days that hold any of a series' last rows are known from the days' row counts, so only those days are put in order.
    day, later = F.floor(F.col(epoch) / 86_400), Window.partitionBy(*keys).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = prices.groupBy(*keys, day.alias("day")).agg(F.count("*").alias("rows")).withColumn("after", F.coalesce(F.sum("rows").over(later), F.lit(0)))
    recent = join_lookup(prices.select(*keys, epoch, price, day.alias("day")), days.where(F.col("after") < width), [*keys, "day"], "left_semi")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(epoch)))
    latest = recent.withColumn("place", place).where(F.col("place") <= width).groupBy(*keys).agg(
        F.min(epoch).alias("before"), F.sort_array(F.collect_list(F.struct(epoch, price))).alias("p"))
    latest = latest.where((F.size("p") == width) & (F.array_min(f"p.{price}") < F.array_max(f"p.{price}")))
    ids = numbered(prices, keys, group)
    patterns = join_lookup(latest, ids, keys).groupBy("part").agg(F.collect_list(F.struct("id", "before", F.col(f"p.{price}").alias("shape"))).alias("q"))

    lay = (layout or SeriesLayout(block_rows=1 << 15)).with_keys(keys).with_order(ts).with_halo(2 * width - 1)
    rows = join_lookup(lay.arrange(prices.select(*keys, ts, epoch, price)), ids.select(*keys, "id"), keys)
    blocks = rows.groupBy(F.col("id").alias("match"), BLK).agg(F.sort_array(F.collect_list(F.struct(RN, epoch, price))).alias("r"))
    blocks = blocks.where(F.size("r") >= 2 * width).withColumn("part", F.explode(every_part(ids)))
    pairs = blocks.join(patterns, "part").select("match", BLK, "part", F.col(f"r.{epoch}").alias("epoch"), F.col(f"r.{price}").alias("close"),
                                                 F.col("q.id").alias("ids"), F.col("q.before").alias("before"), F.col("q.shape").alias("shapes"))

    def search(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        found = best_matches(row["close"], row["epoch"], np.stack(list(row["shapes"])), row["before"])
        return found.assign(id=row["ids"][found["pattern"]], match=key[0])[["id", "match", "start", "similarity", "next_growth"]]

    found = pairs.groupBy("match", BLK, "part").applyInPandas(search, "id int, match int, start bigint, similarity double, next_growth double")
    best = F.max("similarity").over(Window.partitionBy("id"))
    won = found.withColumn("best", best).where(F.col("similarity") >= F.col("best") - TIE).groupBy("id").agg(
        F.min(F.struct("start", "match", "similarity", "next_growth")).alias("won"))
    names = ids.select(F.col("id").alias("match"), *[F.col(k).alias(f"match_{k}") for k in keys])
    start = F.timestamp_add("SECOND", F.col("start"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return won.select("id", "won.*").join(ids, "id").join(names, "match").select(
        *keys, *[f"match_{k}" for k in keys], start.alias("match_start"), "similarity", "next_growth")
