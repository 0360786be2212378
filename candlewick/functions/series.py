"""Ordered per-series computation that does not put a whole series in one task.

Every per-series operator (returns, moving averages, signals, ledgers) needs rows of one
series in time order: a previous row, a row ``n`` back, or a running sum, product or last
value. The plain Spark form, ``Window.partitionBy(*keys).orderBy(ts)``, runs each series in a
single task, so one hot series holding a third of all rows becomes a third of the job on one
core. :class:`SeriesLayout` cuts every series into blocks of consecutive rows instead:

1. **Row numbers.** Rows are grouped by ``(keys, time bucket)`` and numbered inside the bucket.
   Bucket row counts (one small row per bucket) get an exclusive running sum per series, and
   joining that offset back gives every row its global position ``_rn`` in the series.
2. **Blocks with a halo.** ``_blk = _rn div block_rows``. The last ``halo`` rows of each block are
   copied into the next block with ``_own = false``, so inside a ``(keys, _blk)`` partition a lag of
   up to ``halo`` rows is exact for the block's own rows. The copies cost ``halo / block_rows``
   extra rows.
3. **Carries.** Running aggregates are computed inside the block over own rows. Each block is
   reduced to one summary row; an exclusive running aggregate over those summaries (one row per
   block, so tiny) is joined back on ``(keys, _blk)``, which is how the big side is already
   partitioned, so only the summaries move. The summaries are read from the same block shuffle
   output as the rows, so the source is not read twice.

The blocked form is used at every table size. ``block_rows=None`` selects the plain
one-window-per-series form, for callers who know that no series is large.

Helper columns all start with ``_`` and are removed by :meth:`SeriesLayout.settle`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import col, ts_micros

RN, BLK, OWN, TB = "_rn", "_blk", "_own", "_tb"

_UNBOUNDED = Window.unboundedPreceding


@dataclass(frozen=True)
class SeriesLayout:
    """How series rows are ordered and partitioned.

    keys: columns naming one series. order: timestamp column giving the row order (ties are
    not allowed). block_rows: rows per block, or None for one partition per series.
    bucket_seconds: time bucket used only to number rows. halo: rows of history each block
    must see; operators raise it to the longest lag they take. order_span: width of a numbering
    bucket when the order column is a number (a sequence number) rather than a time.
    """

    keys: tuple[str, ...] = ("venue", "symbol")
    order: str = "ts"
    block_rows: int | None = 1 << 16
    bucket_seconds: int = 86_400
    halo: int = 0
    order_span: int = 1 << 16

    def with_keys(self, keys: Sequence[str]) -> "SeriesLayout":
        return replace(self, keys=tuple(keys))

    def with_order(self, order: str) -> "SeriesLayout":
        return replace(self, order=order)

    def with_halo(self, rows: int) -> "SeriesLayout":
        return replace(self, halo=max(self.halo, int(rows)))

    @property
    def blocked(self) -> bool:
        return self.block_rows is not None

    @property
    def block_size(self) -> int:
        # A block must be at least as long as the halo so that a lag never reaches past the
        # previous block.
        return max(int(self.block_rows or 0), self.halo, 1)

    @property
    def part_cols(self) -> list[str]:
        return [*self.keys, BLK] if self.blocked else list(self.keys)

    # ----------------------------------------------------------------- arrangement

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add ``_rn`` (0-based position in the series), ``_blk`` and ``_own``.

        In blocked mode halo copies are added; use only own rows for results.
        """
        if not self.blocked:
            w = Window.partitionBy(*self.keys).orderBy(self.order)
            return (
                require_keys(df, self.keys).withColumn(RN, F.row_number().over(w) - F.lit(1))
                .withColumn(BLK, F.lit(0))
                .withColumn(OWN, F.lit(True))
            )
        numbered = self._number_rows(require_keys(df, self.keys))
        size = self.block_size
        blk = F.floor(F.col(RN) / F.lit(size)).cast("bigint")
        pos = F.col(RN) - blk * F.lit(size)
        if self.halo > 0:
            targets = F.when(pos >= F.lit(size - self.halo), F.array(blk, blk + 1)).otherwise(F.array(blk))
        else:
            targets = F.array(blk)
        out = numbered.withColumn("_home", blk).withColumn(BLK, F.explode(targets))
        return out.withColumn(OWN, F.col(BLK) == F.col("_home")).drop("_home")

    def _number_rows(self, df: DataFrame) -> DataFrame:
        if dict(df.dtypes)[self.order].startswith("timestamp"):
            bucket = F.floor(ts_micros(self.order) / F.lit(self.bucket_seconds * 1_000_000)).cast("bigint")
        else:
            bucket = F.floor(F.col(self.order) / F.lit(self.order_span)).cast("bigint")
        # Rows without a time have no place in a series. Saying so here keeps both branches below alike.
        with_tb = df.withColumn(TB, bucket).filter(F.col(TB).isNotNull())
        local = with_tb.withColumn(
            "_lrn", F.row_number().over(Window.partitionBy(*self.keys, TB).orderBy(self.order))
        )
        # The size of a bucket is its last row number. Naming the value columns, which never decide,
        # makes this branch read what the rows do, so Spark reuses their shuffle and scan.
        values = [F.length(F.max(c).cast("string")) for c in df.columns if c not in (*self.keys, self.order)]
        counts = local.groupBy(*self.keys, TB).agg(F.coalesce(F.max("_lrn"), *values).alias("_n"))
        before = Window.partitionBy(*self.keys).orderBy(TB).rowsBetween(_UNBOUNDED, -1)
        offsets = counts.select(*self.keys, TB, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
        joined = join_on_keys(local, offsets, [*self.keys, TB])
        return joined.withColumn(RN, F.col("_off") + F.col("_lrn") - F.lit(1)).drop(TB, "_lrn", "_off")

    def settle(self, df: DataFrame) -> DataFrame:
        """Keep own rows and drop helper columns."""
        return df.filter(F.col(OWN)).drop(RN, BLK, OWN)

    # ----------------------------------------------------------------- windows

    def window(self) -> Window:
        return Window.partitionBy(*self.part_cols).orderBy(RN)

    def lag(self, c: str | Column, n: int = 1) -> Column:
        """Value ``n`` rows back in the series (NULL before the first row); needs ``halo >= n``."""
        if self.blocked and n > self.halo:
            raise ValueError(f"lag of {n} rows needs a halo of at least {n}, layout has {self.halo}")
        return F.lag(col(c), n).over(self.window())

    def local_running_sum(self, c: str | Column) -> Column:
        """Running sum inside the partition, halo rows included.

        Only differences of this over at most ``halo`` rows are meaningful in blocked mode.
        """
        return F.sum(col(c)).over(self.window().rowsBetween(_UNBOUNDED, 0))

    def add_trailing_sums(self, df: DataFrame, c: str | Column, windows: dict[str, int]) -> DataFrame:
        """Add exact sums of the last ``n`` rows, current included; NULL until ``n`` rows exist.

        windows maps an output name to ``n``. Each is a running sum minus its ``n``-row lag, so
        the cost does not grow with ``n`` (a sliding frame re-adds the whole frame per row).
        Pass a decimal column for an exact result.
        """
        for name, n in windows.items():
            if n < 1:
                raise ValueError(f"window {name} must be at least one row")
            if self.blocked and n > self.halo:
                raise ValueError(f"a {n}-row window needs a halo of at least {n}, layout has {self.halo}")
        run = "_run_sum"
        df = df.withColumn(run, self.local_running_sum(c))
        sums = {}
        for name, n in windows.items():
            earlier = F.lag(F.col(run), n).over(self.window())
            sums[name] = F.when(F.col(RN) >= F.lit(n - 1), F.col(run) - F.coalesce(earlier, F.lit(0)))
        return df.withColumns(sums).drop(run)

    def running(self, df: DataFrame, specs: Iterable[tuple], inclusive: bool = True) -> DataFrame:
        """Add series-wide running aggregates.

        specs: ``(name, kind, column)`` or ``(name, kind, column, inclusive)`` with kind ``sum``,
        ``product``, ``max`` or ``last`` (last non-null value); the column must not itself contain a
        window function. An exclusive aggregate covers the rows strictly before the current
        one. Rows before the first contributing value give NULL.
        """
        specs = [(s[0], s[1], s[2], s[3] if len(s) > 3 else inclusive) for s in specs]
        own = F.col(OWN)
        local = {}
        for name, kind, c, incl in specs:
            frame = self.window().rowsBetween(_UNBOUNDED, 0 if incl else -1)
            local[name] = _agg(kind, F.when(own, c)).over(frame)
        if not self.blocked:
            for name, *_ in specs:
                df = df.withColumn(name, local[name])
            return df
        for name, *_ in specs:
            df = df.withColumn(f"_loc_{name}", local[name])
        # Blocks are ordered by their last time (the same order as their number). Needing the
        # time makes the summaries read the same columns as the rows, so Spark reuses the rows'
        # block shuffle for them instead of reading the source and numbering it a second time.
        summary = df.filter(own).groupBy(*self.keys, BLK).agg(
            F.max(self.order).alias("_end"),
            *[_block_total(kind, c).alias(f"_tot_{name}") for name, kind, c, _ in specs],
        )
        prior = Window.partitionBy(*self.keys).orderBy("_end", BLK).rowsBetween(_UNBOUNDED, -1)
        carries = summary.select(
            *self.keys,
            BLK,
            *[_agg(kind, F.col(f"_tot_{name}")).over(prior).alias(f"_car_{name}") for name, kind, _, _ in specs],
        )
        df = join_on_keys(df, carries, [*self.keys, BLK], how="left")
        for name, kind, _, _ in specs:
            df = df.withColumn(name, _combine(kind, F.col(f"_car_{name}"), F.col(f"_loc_{name}")))
        return df.drop(*[f"_loc_{n}" for n, *_ in specs], *[f"_car_{n}" for n, *_ in specs])


def _agg(kind: str, c: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "product":
        return F.product(c)
    if kind == "max":
        return F.max(c)
    if kind == "last":
        return F.last(c, ignorenulls=True)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _block_total(kind: str, c: Column) -> Column:
    """A block's contribution to a running aggregate, as a plain (unordered) aggregate.

    ``last`` must follow row order, which a group-by does not keep, so it takes the value at
    the highest row position among non-null values.
    """
    if kind == "last":
        return F.max_by(c, F.when(c.isNotNull(), F.col(RN)))
    return _agg(kind, c)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), None).otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if kind == "product":
        return F.when(carry.isNull() & local.isNull(), None).otherwise(
            F.coalesce(carry, F.lit(1.0)) * F.coalesce(local, F.lit(1.0))
        )
    return F.greatest(local, carry) if kind == "max" else F.coalesce(local, carry)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named key columns.

    Plain equality keeps the join keys identical to the columns the big side is already
    hash-partitioned on, so only the small side is exchanged. Series keys are never NULL
    (rows with a NULL key are dropped by :func:`require_keys`).
    """
    return left.join(right, on=list(keys), how=how)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose series key is NULL; such a row belongs to no series."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)
