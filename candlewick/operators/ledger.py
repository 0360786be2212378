"""Strategy books: positions from raw orders, the all-in/all-out ledger and target curves.

A book is one strategy on one series, ``(strategy, venue, symbol)``, in ``bar_ts`` order.

**Position.** Starts flat; an order of 1 sets it to 1, -1 sets it to 0, anything else (a
redundant order, 2, NULL) keeps it. That is the last valid order so far, a running ``last``
with nulls ignored, so no row-by-row loop is needed.

**Ledger.** The book is always all cash or all asset. Its holding, an amount of money while flat
and of units while long, changes on trades only, by a factor known from the inputs. With ``f``
the fee rate and ``s`` the slippage::

    buy:  holding * 1 / (close * (1+s) * (1+f))        sell:  holding * close * (1-s) * (1-f)
    equity = holding * close while long, else the holding

So the holding is a running product over trades, and every column of the row-by-row simulator
follows from it. Which rows trade depends on the position before them. A block of a long series
(see :class:`candlewick.functions.series.SeriesLayout`) is therefore reduced once for either
position it may open with, and one small row per block says which of the two applies.

**Target curves.** The vectorised form earns ``previous target * R`` per bar and compounds it;
it invests from a first target of 1 without waiting for a buy order.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import checked_price, z
from candlewick.functions.series import BLK, OWN, RN, SeriesLayout, join_on_keys

BOOK_KEYS = ("strategy", "venue", "symbol")
BOOK_ORDER = "bar_ts"

DEFAULT_LAYOUT = SeriesLayout(keys=BOOK_KEYS, order=BOOK_ORDER)
# Positions that a block of a book's rows may open with.
OPENINGS = (0, 1)


def _layout(layout: SeriesLayout | None, keys: Sequence[str] | None, order: str) -> SeriesLayout:
    """The layout's blocking with the book keys (or ``keys``) and the book order."""
    lay = layout or DEFAULT_LAYOUT
    return lay.with_keys(keys if keys is not None else BOOK_KEYS).with_order(order)


def _num(v: float | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def distinct_signals(feed: DataFrame, keys: Sequence[str] = BOOK_KEYS, order: str = BOOK_ORDER) -> DataFrame:
    """One row per book and bar: repeated deliveries of a signal row collapse to one.

    Rows equal on the book and bar are copies, so any of them may stand for the rest; the
    latest emission is kept so the choice is deterministic. One hash aggregate with map-side
    partial aggregation, on keys fine enough to spread a hot series over many tasks.
    """
    latest = F.max(F.struct("emitted_at", "target", "signal")).alias("_w")
    return feed.groupBy(*keys, order).agg(latest).select(
        *keys, order, F.col("_w.target").alias("target"), F.col("_w.signal").alias("signal"),
        F.col("_w.emitted_at").alias("emitted_at"),
    )


def priced_signals(signals: DataFrame, bars: DataFrame, order: str = BOOK_ORDER, ts: str = "ts",
                   price: str = "close") -> DataFrame:
    """Signal rows matched to the bar of the same venue, symbol and time; others are dropped.

    A shuffle join on ``(venue, symbol, time)``: keys that fine keep a hot series spread out.
    """
    priced = bars.select("venue", "symbol", F.col(ts).alias(order), price)
    return signals.join(priced, ["venue", "symbol", order], "inner")


def order_value(signal: str = "signal") -> Column:
    """1 for a buy order, 0 for a sell order, NULL for anything that leaves the position alone."""
    s = F.col(signal)
    return F.when(s == 1, F.lit(1)).when(s == -1, F.lit(0))


def position_state(signals: DataFrame, layout: SeriesLayout | None = None, keys: Sequence[str] | None = None,
                   order: str = BOOK_ORDER, signal: str = "signal") -> DataFrame:
    """Held position after each row of every book: the last valid order so far, else 0."""
    lay = _layout(layout, keys, order)
    df = lay.arrange(signals.select(*lay.keys, order, signal))
    df = lay.running(df, [("_pos", "last", order_value(signal))])
    df = df.withColumn("position", z("_pos").cast("int"))
    return lay.settle(df).select(*lay.keys, order, F.col(signal).cast("int").alias(signal), "position")


def buy_factor(fee: float | Column, slippage: float | Column = 0.0) -> Column:
    return F.lit(1.0) / ((F.lit(1.0) + _num(slippage)) * (F.lit(1.0) + _num(fee)))


def sell_factor(fee: float | Column, slippage: float | Column = 0.0) -> Column:
    return (F.lit(1.0) - _num(slippage)) * (F.lit(1.0) - _num(fee))


def _block_ledger(priced: DataFrame, fee: float | Column, slippage: float | Column, lay: SeriesLayout, price: str, signal: str) -> DataFrame:
    """Arranged rows with the ledger inside their block, for either position ``q`` that it may open with.

    ``_pos<q>``, ``_trade<q>``; ``_factor<q>``, by which the row changes the holding; ``_holding<q>`` after the row
    and ``_fee<q>`` on it, both for a holding of 1 when the block opens.
    """
    extra = [c for c in priced.columns if c not in {*lay.keys, lay.order, price, signal}]
    df = lay.arrange(priced.select(*lay.keys, lay.order, checked_price(price).alias(price), signal, *extra))
    given = F.last(F.when(F.col(OWN), order_value(signal)), ignorenulls=True)
    df = df.withColumns({"_given": given.over(lay.window().rowsBetween(Window.unboundedPreceding, 0)),
                         "_given_before": given.over(lay.window().rowsBetween(Window.unboundedPreceding, -1))})
    p, f = F.col(price), _num(fee)
    for q in OPENINGS:
        df = df.withColumn(f"_pos{q}", F.coalesce("_given", F.lit(q)))
        df = df.withColumn(f"_trade{q}", F.when(F.col(OWN), F.col(f"_pos{q}") - F.coalesce("_given_before", F.lit(q))).otherwise(F.lit(0)))
        t = F.col(f"_trade{q}")
        df = df.withColumn(f"_factor{q}", F.when(t == 1, buy_factor(fee, slippage) / p).when(t == -1, sell_factor(fee, slippage) * p).otherwise(F.lit(1.0)))
    df = df.withColumns({f"_holding{q}": F.product(f"_factor{q}").over(lay.window().rowsBetween(Window.unboundedPreceding, 0)) for q in OPENINGS})
    paid = lambda t, h: F.when(t == 1, h * p * f).when(t == -1, h * f / (F.lit(1.0) - f)).otherwise(F.lit(0.0))
    return df.withColumns({f"_fee{q}": paid(F.col(f"_trade{q}"), F.col(f"_holding{q}")) for q in OPENINGS})


def _chained_blocks(df: DataFrame, lay: SeriesLayout, totals: dict[str, Column], books: DataFrame | None = None,
                    holding: float = 1.0) -> DataFrame:
    """One row per block: the position ``_open`` and holding ``_opening`` that it opens with, and totals of the block.

    ``totals`` are aggregates by name; those of a name ending in 0 or 1 hold for a block that opens with that position.
    Books start with their ``position`` and ``holding`` in ``books``, others flat with the ``holding`` given.
    """
    blocks = df.filter(F.col(OWN)).groupBy(*lay.keys, BLK).agg(
        F.max(lay.order).alias("_end"), F.max_by(order_value(), F.when(order_value().isNotNull(), F.col(RN))).alias("_last"),
        *[F.product(f"_factor{q}").alias(f"_all{q}") for q in OPENINGS], *[c.alias(n) for n, c in totals.items()])
    start = [F.lit(0), F.lit(float(holding))]
    if books is not None:
        blocks = blocks.join(books.select(*lay.keys, F.col("position").alias("_position"), F.col("holding").alias("_held")), list(lay.keys), "left")
        start = [F.coalesce("_position", start[0]), F.coalesce("_held", start[1])]
    before = Window.partitionBy(*lay.keys).orderBy("_end", BLK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_open", F.coalesce(F.last("_last", ignorenulls=True).over(before), start[0]))
    return blocks.withColumn("_opening", start[1] * F.coalesce(F.product(opened_with("_all")).over(before), F.lit(1.0)))


def opened_with(name: str) -> Column:
    """Of two columns for either opening position, the one that applies."""
    return F.when(F.col("_open") == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))


def ledger_rows(priced: DataFrame, fee: float | Column = 0.0, initial_cash: float | Column = 100.0,
                slippage: float | Column = 0.0, layout: SeriesLayout | None = None,
                keys: Sequence[str] | None = None, order: str = BOOK_ORDER, price: str = "close",
                signal: str = "signal", fees_to_date: bool = False) -> tuple[DataFrame, SeriesLayout]:
    """Arranged rows of every book with the full ledger; use :meth:`SeriesLayout.settle`.

    Adds ``position, trade`` (1 buy, -1 sell, else 0), ``cash, size, fee, equity``, ``units`` (size bought or
    sold on a trade), ``fill_price`` and optionally ``fees_to_date``.
    ``fee``, ``initial_cash`` and ``slippage`` may be columns of ``priced``.
    """
    lay = _layout(layout, keys, order)
    df = _block_ledger(priced, fee, slippage, lay, price, signal)
    if fees_to_date:
        df = df.withColumns({f"_fees{q}": F.sum(f"_fee{q}").over(lay.window().rowsBetween(Window.unboundedPreceding, 0)) for q in OPENINGS})
    if lay.blocked:
        blocks = _chained_blocks(df.withColumnRenamed(signal, "signal"), lay, {f"_sum{q}": F.sum(f"_fee{q}") for q in OPENINGS if fees_to_date})
        carried = ["_open", "_opening"]
        if fees_to_date:
            before = Window.partitionBy(*lay.keys).orderBy("_end", BLK).rowsBetween(Window.unboundedPreceding, -1)
            blocks = blocks.withColumn("_paid", F.coalesce(F.sum(F.col("_opening") * opened_with("_sum")).over(before), F.lit(0.0)))
            carried.append("_paid")
        df = join_on_keys(df, blocks.select(*lay.keys, BLK, *carried), [*lay.keys, BLK])
    else:
        df = df.withColumns({"_open": F.lit(0), "_opening": F.lit(1.0), "_paid": F.lit(0.0)})
    f, s, p, cash = _num(fee), _num(slippage), F.col(price), _num(initial_cash)
    df = df.withColumns({"position": opened_with("_pos").cast("int"), "trade": opened_with("_trade").cast("int"),
                         "_holding": cash * F.col("_opening") * opened_with("_holding"), "fee": cash * F.col("_opening") * opened_with("_fee")})
    t, long, held = F.col("trade"), F.col("position") == 1, F.col("_holding")
    # The size sold is what the cash after the sale was worth before slippage and fee.
    units = F.when(t == 1, held).when(t == -1, held / (p * sell_factor(f, s))).otherwise(F.lit(0.0))
    df = df.withColumns({
        "equity": F.when(long, held * p).otherwise(held), "cash": F.when(long, F.lit(0.0)).otherwise(held),
        "size": F.when(long, held).otherwise(F.lit(0.0)), "units": units, "fill_price": p * (F.lit(1.0) + t * s)})
    if fees_to_date:
        df = df.withColumn("fees_to_date", cash * (F.col("_paid") + F.col("_opening") * opened_with("_fees")))
    return df.drop("_given", "_given_before", "_open", "_opening", "_paid", "_holding",
                   *[f"_{n}{q}" for n in ("pos", "trade", "factor", "holding", "fee", "fees") for q in OPENINGS]), lay


def continued_books(priced: DataFrame, books: DataFrame, fee: float = 0.0, initial_cash: float = 100.0,
                    layout: SeriesLayout | None = None, keys: Sequence[str] | None = None, order: str = BOOK_ORDER,
                    price: str = "close", signal: str = "signal") -> DataFrame:
    """State of each book after its new rows: time and ``close`` of the last one, ``position`` and ``holding``.

    ``books`` is the state before them; a book without one starts with ``initial_cash``. A book's holding is money while flat and units while long. Rows are
    reduced block by block, so one busy book is the work of many tasks.
    """
    lay = _layout(layout, keys, order)
    rows = _block_ledger(priced.select(*lay.keys, order, price, signal), fee, 0.0, lay, price, signal).withColumnRenamed(signal, "signal")
    blocks = _chained_blocks(rows, lay, {"_close": F.max_by(price, RN)}, books, initial_cash)
    last = F.struct(F.col("_end").alias(order), F.col("_close").alias("close"), F.coalesce("_last", "_open").cast("int").alias("position"),
                    (F.col("_opening") * opened_with("_all")).alias("holding"))
    return blocks.groupBy(*lay.keys).agg(F.max_by(last, "_end").alias("s")).select(*lay.keys, "s.*")


def ledger_totals(priced: DataFrame, fee: float = 0.0, initial_cash: float = 100.0, slippage: float = 0.0,
                  layout: SeriesLayout | None = None, keys: Sequence[str] | None = None, order: str = BOOK_ORDER,
                  price: str = "close", signal: str = "signal", target: str | None = None) -> DataFrame:
    """Per book: ``bars, buys, sells, fees_paid, final_position, final_equity``, from one row per block.

    The curve is never built, and rows meet only inside their block. With ``target`` also ``curve_equity``, the
    final equity of the target curve without fees.
    """
    lay = _layout(layout, keys, order).with_halo(1 if target else 0)
    priced = priced.select(*lay.keys, order, price, signal, *([target] if target else []))
    df = _block_ledger(priced, fee, slippage, lay, price, signal).withColumnRenamed(signal, "signal")
    totals = {"bars": F.count("*"), "_close": F.max_by(price, RN)}
    for q in OPENINGS:
        totals |= {f"_buys{q}": F.count_if(F.col(f"_trade{q}") == 1), f"_sells{q}": F.count_if(F.col(f"_trade{q}") == -1), f"_sum{q}": F.sum(f"_fee{q}")}
    if target:
        grown = z(lay.lag(target, 1).cast("double")) * (F.col(price) / lay.lag(price, 1) - F.lit(1.0))
        df = df.withColumn("_curve", F.lit(1.0) + F.coalesce(grown, F.lit(0.0)))
        totals["_curve"] = F.product("_curve")
    blocks = _chained_blocks(df, lay, totals)
    last = F.struct(F.coalesce("_last", "_open").alias("position"), (F.col("_opening") * opened_with("_all")).alias("holding"), "_close")
    curve = [(F.lit(float(initial_cash)) * F.product("_curve")).alias("curve_equity")] if target else []
    out = blocks.groupBy(*lay.keys).agg(
        F.sum("bars").alias("bars"), F.sum(opened_with("_buys")).alias("buys"), F.sum(opened_with("_sells")).alias("sells"),
        (F.lit(float(initial_cash)) * F.sum(F.col("_opening") * opened_with("_sum"))).alias("fees_paid"), F.max_by(last, "_end").alias("_at_end"), *curve)
    holding = F.lit(float(initial_cash)) * F.col("_at_end.holding")
    return out.withColumns({"final_position": F.col("_at_end.position").cast("int"),
                            "final_equity": F.when(F.col("_at_end.position") == 1, holding * F.col("_at_end._close")).otherwise(holding)}).drop("_at_end")


def portfolio_ledger(priced: DataFrame, initial_cash: float = 100.0, fee: float = 0.0,
                     layout: SeriesLayout | None = None, keys: Sequence[str] | None = None,
                     order: str = BOOK_ORDER, price: str = "close", signal: str = "signal") -> DataFrame:
    """Cash, units, position and equity after every bar of every book."""
    priced = priced.select(*(keys if keys is not None else BOOK_KEYS), order, price, signal)
    df, lay = ledger_rows(priced, fee, initial_cash, 0.0, layout, keys, order, price, signal)
    return lay.settle(df).select(
        *lay.keys, order, price, F.col(signal).cast("int").alias(signal), "position", "cash", "size", "fee", "equity"
    )


def target_rows(priced: DataFrame, layout: SeriesLayout | None = None, keys: Sequence[str] | None = None,
                order: str = BOOK_ORDER, price: str = "close", target: str = "target") -> tuple[DataFrame, SeriesLayout]:
    """Arranged rows with ``returns_pct``, ``strategy_returns`` and ``turnover`` from a target column.

    ``strategy_returns`` is the previous row's target (NULL as 0) times the return; turnover is
    ``|target - previous target|`` with NULL as 0, and 0 on a book's first row.
    """
    lay = _layout(layout, keys, order).with_halo(1)
    df = lay.arrange(priced.select(*lay.keys, order, checked_price(price).alias(price), target))
    df = df.withColumn("_prev", lay.lag(price, 1)).withColumn("_prev_target", lay.lag(target, 1))
    first = F.col(RN) == F.lit(0)
    returns_pct = F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise(F.col(price) / F.col("_prev") - F.lit(1.0))
    df = (
        df.withColumn("returns_pct", returns_pct)
        .withColumn("strategy_returns", z(F.col("_prev_target").cast("double")) * F.col("returns_pct"))
        .withColumn("turnover", F.when(first, F.lit(0.0)).otherwise(
            F.abs(z(F.col(target).cast("double")) - z(F.col("_prev_target").cast("double")))))
    )
    return df.drop("_prev", "_prev_target"), lay



def compound(df: DataFrame, lay: SeriesLayout, ret: str, initial_cash: float = 100.0) -> DataFrame:
    """Add ``cum_return`` (running product of ``1 + ret``, minus 1) and ``equity``."""
    df = lay.running(df, [("_growth", "product", F.lit(1.0) + F.col(ret))])
    df = df.withColumn("cum_return", F.col("_growth") - F.lit(1.0))
    return df.withColumn("equity", F.lit(float(initial_cash)) * (F.lit(1.0) + F.col("cum_return"))).drop("_growth")


def trade_signal(signals: DataFrame, layout: SeriesLayout | None = None, keys: Sequence[str] | None = None,
                 order: str = BOOK_ORDER, target: str = "target") -> DataFrame:
    """Orders implied by targets: target minus the previous row's target, 0 on the first row."""
    lay = _layout(layout, keys, order).with_halo(1)
    df = lay.arrange(signals.filter(F.col(target).isNotNull()).select(*lay.keys, order, target))
    prev = lay.lag(target, 1)
    df = df.withColumn("derived_signal", F.when(prev.isNull(), F.lit(0.0)).otherwise(F.col(target) - prev))
    return lay.settle(df).select(*lay.keys, order, target, "derived_signal")
