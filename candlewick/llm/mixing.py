"""Mixing sources to target weights by fitting document lengths to each source's word budget.

A source's budget is split into whole copies of the source and a rest. For the rest, documents are
counted by exact length; most are taken in proportion, and dynamic programming over the lengths
left fills what then remains of the budget. With many different lengths, as real sources have them, that meets it to
the word; with few it can stay below the best possible sum, by less than the longest document. Which documents of a length are taken
follows from a seeded hash, so reruns agree. Only counts by length meet in one task, never documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import WORD, free_name, staged

# Hash ranges into which documents of one source and length are dealt, so that none is one task's work.
RANGES = 256
RESULTS = ("size", "source_size", "target", "copies")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size`` in words.

    Sources in code point order, null last, take the weights in turn and share ``share`` times all words. None
    gets over ``most`` times its size; what that leaves is shared again by weight. So there is one
    level such that each target is the smaller of weight times level and that limit.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = (sources.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * most))
    full = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return rows.withColumn("level", level).select("source", "source_size", target.alias("target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, window: int = 1 << 20) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget`` or just below.

    ``sizes`` are distinct and positive. A share of each length is taken first, then single documents, longest
    first, until at most ``window`` words remain; for these, every reachable sum is found.
    """
    taken = np.floor(counts * (budget / max(int((sizes * counts).sum()), budget, 1))).astype(np.int64)
    rest = int(budget - (taken * sizes).sum())
    order = np.argsort(-sizes)
    window = min(window, 2 * int(sizes.max(initial=1)))
    for i in order:
        if rest <= window:
            break
        if sizes[i] <= rest and taken[i] < counts[i]:
            taken[i] += 1
            rest -= int(sizes[i])
    reached_by = np.full(rest + 1, -1, np.int64)
    reached_by[0] = 0
    items = []
    for i in order:
        spare, lot = min(int(counts[i] - taken[i]), rest // int(sizes[i])), 1
        while spare and reached_by[rest] < 0:
            lot = min(lot, spare)
            step = lot * int(sizes[i])
            if step <= rest:
                new = np.flatnonzero((reached_by[:-step] >= 0) & (reached_by[step:] < 0)) + step
                reached_by[new] = len(items) + 1
                items.append((i, lot))
            spare -= lot
            lot *= 2
    total = int(np.flatnonzero(reached_by >= 0)[-1])
    while total:
        i, lot = items[reached_by[total] - 1]
        taken[i] += lot
        total -= lot * int(sizes[i])
    return taken


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0,
                carry: list[str] | None = None) -> DataFrame:
    """Add to each document how many ``copies`` the mix takes of it, 0 to ``most``.

    Also adds its ``size`` in words (0 for a null text), its source's ``source_size`` and ``target``. A
    text without words is never taken. Null is a source like any other. Rows equal in key, text and source are
    taken or left together. ``carry`` names the input columns to return, all by default; those with the
    name of a result are replaced.
    """
    names = [c for c in (docs.columns if carry is None else carry) if c.lower() not in RESULTS]
    own, place = free_name(docs, "own_source"), free_name(docs, "place")
    sized = staged(docs.select(*names, F.struct(F.col(source).alias("source")).alias(own),
                               F.xxhash64(F.lit(seed), key, text).alias(place),
                               F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sized")

    rows = sized.select(F.col(own).alias("own"), "size", F.shiftright(place, 56).alias("range"), F.col(place).alias("place"))
    ranges = staged(rows.groupBy("own", "size", "range").count(), "ranges")
    lengths = ranges.groupBy("own", "size").agg(F.sum("count").alias("n"))
    sources = lengths.groupBy("own").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = staged(source_targets(sources.select("own.source", "source_size"), weights, share, most), "targets")
    targets = targets.select(F.struct("source").alias("own"), "source_size", "target")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        whole, total, target = 0, int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        if total:
            whole = int(target // total)
        some = group["size"].to_numpy() > 0
        chosen = np.zeros(len(group), np.int64)
        chosen[some] = fit_budget(group["size"].to_numpy()[some], group["n"].to_numpy()[some], int(round(target - whole * total)))
        return group.assign(whole=np.where(some, whole, 0), chosen=chosen)

    plan = staged(lengths.join(targets, "own").select("own.source", "size", "n", "source_size", "target").groupBy("source").applyInPandas(
        choose, "source string, size long, n long, source_size long, target double, whole long, chosen long"), "plan")
    plan = plan.withColumn("own", F.struct("source")).drop("source")

    upto = F.sum("count").over(Window.partitionBy("own", "size").orderBy("range"))
    split = (ranges.join(plan.where("chosen > 0 and chosen < n").select("own", "size", "chosen"), ["own", "size"])
             .withColumn("upto", upto).where("upto >= chosen and upto - count < chosen")
             .select("own", "size", "range", (F.col("chosen") - F.col("upto") + F.col("count")).alias("need")))
    nth = F.row_number().over(Window.partitionBy("own", "size", "range").orderBy("place"))
    last = rows.join(split, ["own", "size", "range"]).withColumn("nth", nth).where("nth = need").select("own", "size", F.col("place").alias("last"))
    chosen = staged(plan.join(last, ["own", "size"], "left"), "chosen").withColumnRenamed("size", "size_")

    taken = F.when(F.col("chosen") == F.col("n"), F.lit(1)).when(F.col(place) <= F.col("last"), F.lit(1)).otherwise(F.lit(0))
    taken = F.when(F.col("chosen") == 0, F.lit(0)).otherwise(taken)
    joined = sized.join(chosen, (F.col(own) == F.col("own")) & (F.col("size") == F.col("size_")))
    return joined.select(*names, "size", "source_size", "target", (F.col("whole") + taken).cast("int").alias("copies"))
