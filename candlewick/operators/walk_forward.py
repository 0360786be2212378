"""Search of very many crossover strategies, judged on the month after the one they won.

A strategy is a pair of widths. A task takes one block of consecutive bars and returns the growth of all pairs in
each month as one array. Means move slowly, so most pairs keep their order over a stretch of bars: the lowest and
highest value of each mean there settle them at once, and only the others are compared row by row. What
follows is grouping by month: the best pair of one, and the growth of that pair in the next.

Bars are put in order once, thirty days at a time, and packed into arrays. Numbering them and cutting them into blocks then
moves a few long rows in place of very many short ones.
"""

from __future__ import annotations

import sys
from decimal import ROUND_HALF_UP, Decimal
from typing import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import checked_price, ts_micros
from candlewick.functions.series import BLK, OWN, RN, SeriesLayout, require_keys
from candlewick.operators.sweep import BILLION, PARTS, above, running_totals
from candlewick.sources.tables import new_table_folder, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Consecutive rows over which pairs are first compared by the range of their means.
STRETCH = 32
# Rows whose means are held at once.
TILE = 1 << 13
# Means closer than this, relatively, are compared by their exact sums.
CLOSE = 1e-14
# Growths closer than this, relatively, are a tie.
TIE = 1e-9
SEARCH_LAYOUT = SeriesLayout(block_rows=1 << 16)
# Microseconds of bars that are packed together.
PACK_SPAN = 30 * 86_400_000_000


def packed_bars(bars: DataFrame, keys: Sequence[str], ts: str, price: str, skip_bad: bool = False) -> DataFrame:
    """Times in microseconds and prices of each series and ``_pack`` of thirty days, as two arrays in order of time.

    Rows of the same time are copies, of which the highest price counts. A price that isn't a finite number above 0 stops
    the job, or with ``skip_bad`` leaves its time out.
    """
    rows = require_keys(bars, keys).where(F.col(ts).isNotNull() & (F.col(price).isNotNull() if skip_bad else F.lit(True)))
    rows = rows.select(*keys, ts_micros(ts).alias("_at"), (F.col(price) if skip_bad else checked_price(price)).cast("double").alias("_price"))
    rows = rows.withColumn("_pack", F.floor(F.col("_at") / PACK_SPAN).cast("bigint"))

    def pack(key: tuple, found: pa.Table) -> pa.Table:
        at, value = (found[c].to_numpy() for c in ("_at", "_price"))
        order = np.lexsort((value, at))
        at, value = at[order], value[order]
        kept = np.append(at[1:] != at[:-1], True)
        if skip_bad:
            kept &= np.isfinite(value) & (value > 0)
        lists = [pa.ListArray.from_arrays([0, int(kept.sum())], pa.array(v[kept])) for v in (at, value)]
        return pa.table([*(pa.array([k.as_py()], k.type) for k in key), pa.array([int(kept.sum())]), *lists], names=["_pack", *keys, "_n", "_at", "_price"])

    names = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    # Numbers sort faster than names, so they come first.
    return rows.groupBy("_pack", *keys).applyInArrow(pack, f"_pack bigint, {names}, _n bigint, _at array<bigint>, _price array<double>").where("_n > 0")


def packed_blocks(packs: DataFrame, lay: SeriesLayout) -> DataFrame:
    """The pieces of packs that make up each block of consecutive rows and the ``halo`` rows before it.

    ``_rn`` is the place of a piece's first row in its series, ``_rows`` the length of the series.
    """
    keys, size = lay.keys, lay.block_size
    series = Window.partitionBy(*keys)
    places = packs.select(*keys, "_pack", (F.sum("_n").over(series.orderBy("_pack")) - F.col("_n")).alias("_first"), F.sum("_n").over(series).alias("_rows"))
    first, end, block = F.col("_first"), F.col("_first") + F.col("_n"), F.col(BLK)
    last = F.least(end - 1 + lay.halo, F.col("_rows") - 1)
    rows = packs.join(places, [*keys, "_pack"]).withColumn(BLK, F.explode(F.sequence(F.floor(first / size), F.floor(last / size))))
    start = F.greatest(block * size - lay.halo, first)
    piece = [F.slice(c, (start - first + 1).cast("int"), (F.least((block + 1) * size, end) - start).cast("int")).alias(c) for c in ("_at", "_price")]
    # Blocks are small but take long, so they are dealt over all partitions, which Spark would merge by size.
    spread = int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select(*keys, BLK, start.alias(RN), "_rows", *piece).repartition(spread, *keys, BLK)


def search_blocks(bars: DataFrame, lay: SeriesLayout, price: str, skip_bad: bool = False) -> DataFrame:
    """:func:`packed_blocks` of bars, which are packed and stored first, since both their number and their values are needed."""
    packs = packed_bars(bars, lay.keys, lay.order, price, skip_bad)
    return packed_blocks(stored(packs, new_table_folder(bars.sparkSession, "packed_bars")), lay)


def exact_prices(close: np.ndarray) -> dict[str, np.ndarray]:
    """Prices as the shortest decimals that name them, in :data:`PARTS`."""
    units = np.floor(close)
    nano = np.rint((close - units) * BILLION)
    whole = units * BILLION + nano
    parts = np.stack([units, nano, np.zeros(len(close))]).astype(np.int64)
    # Up to 15 digits, no two decimals share a float.
    hard = np.flatnonzero((whole >= 1e15) | (whole / BILLION != close))
    for i, value in zip(hard, close[hard].tolist()):
        rest, atto = divmod(int(Decimal(repr(value)).scaleb(18).to_integral_value(ROUND_HALF_UP)), BILLION)
        parts[:, i] = *divmod(rest, BILLION), atto
    # Rounding may have filled up the last billionth.
    return dict(zip(PARTS, [parts[0] + parts[1] // BILLION, parts[1] % BILLION, parts[2]]))


def block_rows(pieces: pd.DataFrame, start: int, price: str) -> pd.DataFrame:
    """The rows of one block's pieces, with their time ``at``; those from number ``start`` on are its own."""
    pieces = pieces.sort_values(RN)
    close = np.concatenate(list(pieces["_price"]))
    number = pieces[RN].iloc[0] + np.arange(len(close))
    return pd.DataFrame({RN: number, OWN: number >= start, "at": np.concatenate(list(pieces["_at"])), price: close, **exact_prices(close)})


def sliding_means(totals: Sequence[np.ndarray], number: np.ndarray, widths: np.ndarray, start: int, rows: int) -> np.ndarray:
    """The mean of each width (a row) at each of the rows from ``start``, as seen two rows earlier.

    An order follows one row after the comparison and earns from the next one on. Rows after the last
    one repeat it. A missing mean is infinite: above all others and below none, so its pairs stay out of the market.
    """
    upto = np.clip(np.arange(start, start + rows) - 1, 0, len(number) - 1)
    first = start - 1 - int(widths[-1])
    reach = np.clip(np.arange(first, first + int(widths[-1]) + rows), 0, len(number) - 1)
    # The finer parts of most prices are zero throughout.
    parts = [(total[upto], total[reach], unit) for total, unit in zip(totals, (1, 1 / BILLION, 1 / BILLION**2)) if total[-1]]
    means = np.zeros((len(widths), rows))
    for mean, width in zip(means, widths):
        back = int(widths[-1] - width)
        for now, earlier, unit in parts:
            mean += (now - earlier[back:back + rows]).astype(float) * unit
        mean /= width
        mean[:max(int(width + 1 - number[start]), 0)] = np.inf
    return means


def pair_growths(totals: Sequence[np.ndarray], number: np.ndarray, logs: np.ndarray, widths: np.ndarray, start: int, end: int) -> np.ndarray:
    """Log growth of each pair over the rows from ``start`` to ``end``, in order of the fast width, then the slow one."""
    count = -(-(end - start) // STRETCH)
    earned = np.pad(logs[start:end], (0, count * STRETCH - (end - start))).reshape(count, STRETCH)
    means = sliding_means(totals, number, widths, start, count * STRETCH).reshape(len(widths), count, STRETCH)
    stretches = means.reshape(-1, STRETCH)
    low, high, whole = means.min(axis=2), means.max(axis=2), earned.sum(axis=1)
    surely_low, surely_high = low * (1 - CLOSE), high * (1 + CLOSE)
    growths = []
    for i in range(len(widths) - 1):
        above_all = low[i] > surely_high[i + 1:]
        growth = above_all @ whole
        mixed = np.flatnonzero((high[i] > surely_low[i + 1:]) != above_all)
        if len(mixed):
            j, s = np.divmod(mixed, count)
            fast, slow = means[i].take(s, axis=0), stretches.take((i + 1) * count + mixed, axis=0)
            long, maybe = fast > slow * (1 + CLOSE), fast > slow * (1 - CLOSE)
            if np.count_nonzero(long) != np.count_nonzero(maybe):
                n, t = np.nonzero(long != maybe)
                upto = np.clip(start + s[n] * STRETCH + t - 1, 0, len(number) - 1)
                sums = [[total[upto] - total[np.maximum(upto - w, 0)] for total in totals] for w in (widths[i], widths[i + 1 + j[n]])]
                long[n, t] = above(sums[0], int(widths[i]), sums[1], widths[i + 1 + j[n]])
            growth += np.bincount(j, np.vecdot(long.astype(float), earned.take(s, axis=0)), len(growth))
        growths.append(growth)
    return np.concatenate(growths)


def span_growths(rows: pd.DataFrame, widths: np.ndarray, price: str, span: str = "month") -> pd.DataFrame:
    """Log growth of all pairs (``own``, an array) and of holding (``hold``) in each month, or other span, of the block's own rows."""
    rows = rows.sort_values(RN)
    number, close, month = (rows[c].to_numpy() for c in (RN, price, span))
    logs = np.where(number > 0, np.log(close / np.concatenate([close[:1], close[:-1]])), 0.0)
    totals = running_totals(rows, int(widths[-1]))
    mine = np.flatnonzero(rows[OWN].to_numpy())
    found = []
    for value in np.unique(month[mine]):
        here = mine[month[mine] == value]
        start, end = here[0], here[-1] + 1
        growth = sum(pair_growths(totals, number, logs, widths, at, min(at + TILE, end)) for at in range(start, end, TILE))
        found.append((value, growth, logs[here].sum()))
    return pd.DataFrame(found, columns=[span, "own", "hold"])


def walk_forward(bars: DataFrame, widths: Sequence[int], layout: SeriesLayout | None = None,
                 keys: Sequence[str] = ("venue", "symbol"), ts: str = "ts", price: str = "close", skip_bad: bool = False) -> DataFrame:
    """The pair of widths that grew most in each month, and what it and holding grew in the month after.

    Returns a row per series and month with bars in it and in the month before. Of tied pairs the one with
    the smallest fast width wins, then the smallest slow one. Widths are in rows; there are no fees.
    Copies and bad prices are treated as in :func:`packed_bars`.
    """
    every = np.unique(np.array(widths, np.int64))
    if len(every) < 2 or every[0] < 1:
        raise ValueError("a search takes at least two widths of one row or more")
    lay = (layout or SEARCH_LAYOUT).with_keys(keys).with_order(ts).with_halo(int(every[-1]) + 2)
    rows = search_blocks(bars, lay, price, skip_bad)
    names = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    fast, slow = (every[i] for i in np.triu_indices(len(every), 1))

    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        block = block_rows(pieces, key[-1] * lay.block_size, price)
        month = block["at"].to_numpy().astype("datetime64[us]").astype("datetime64[M]").astype(int) + 1970 * 12
        return span_growths(block.assign(month=month), every, price).assign(**dict(zip(keys, key)))

    def judge(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        now = found["month"] == key[-1]
        if now.all() or not now.any():
            return pd.DataFrame()
        train, test = found["own"][~now].sum(), found["own"][now].sum()
        won = (train >= train.max() + np.log1p(-TIE)).argmax()
        return pd.DataFrame([[*key, fast[won], slow[won], *np.exp([train[won], test[won], found["hold"][now].sum()])]])

    growths = rows.groupBy(*keys, BLK).applyInPandas(run, f"month int, own array<double>, hold double, {names}")
    # A month is judged by itself and chooses the pair for the next one.
    judged = growths.withColumn("judged", F.explode(F.array("month", F.col("month") + 1))).groupBy(*keys, "judged").applyInPandas(
        judge, f"{names}, judged int, fast int, slow int, train_growth double, test_growth double, hold_growth double")
    return judged.select(*keys, F.make_date(F.floor(F.col("judged") / 12).cast("int"), F.col("judged") % 12 + 1, F.lit(1)).alias("month"),
                         "fast", "slow", "train_growth", "test_growth", "hold_growth")
