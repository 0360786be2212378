"""From raw venue bar deliveries to clean bars, and cutting clean bars by time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import canonical_symbol, epoch_to_ts, is_date_only, nan_to_null, to_ntz

BAR_COLUMNS = ["open", "high", "low", "close", "volume", "trade_count"]
CLEAN_COLUMNS = ["venue", "symbol", "ts", *BAR_COLUMNS, "seq", "received_at"]


def select_prices(df: DataFrame, time: str = "Timestamp", price: str = "Close", keys=(), epoch: bool = True) -> DataFrame:
    """Keep the series keys, the time and the price of a wide feed, as ``ts`` and ``close``.

    With ``epoch`` the time column holds Unix seconds and becomes a UTC wall-clock ``ts``.
    """
    ts = epoch_to_ts(time) if epoch else F.col(time)
    return df.select(*keys, ts.alias("ts"), nan_to_null(price).alias("close"))


def keyed_deliveries(raw: DataFrame, extra=(), columns=BAR_COLUMNS) -> DataFrame:
    """Raw feed rows with canonical ``symbol`` and a ``ts`` bar time (kept if already present).

    columns: the bar value columns to carry; a job that needs only prices passes ``["close"]``
    so the scan reads just those columns.
    """
    ts = F.col("ts") if "ts" in raw.columns else epoch_to_ts("epoch_s")
    return raw.select(
        *extra,
        "venue",
        canonical_symbol("symbol").alias("symbol"),
        ts.alias("ts"),
        *columns,
        "seq",
        "received_at",
    )


def resolve_deliveries(rows: DataFrame, extra_keys=(), columns=None) -> DataFrame:
    """One row per (venue, symbol, ts): the delivery received last, ties to the higher seq.

    A struct ``max`` picks the winner in one hash aggregate with map-side partial aggregation,
    so redeliveries collapse before the shuffle and no sort is needed. Rows equal in
    ``(received_at, seq)`` are copies of one delivery, so the remaining struct fields never
    decide, and carrying fewer value columns picks the same winner. The keys are fine-grained,
    so a hot symbol spreads over many tasks. extra_keys resolve separately per value of those
    columns as well (one winner per batch, say). columns: the bar value columns to carry
    (default: those of :data:`BAR_COLUMNS` present); only they are read from the source.
    """
    if columns is None:
        columns = [c for c in BAR_COLUMNS if c in rows.columns]
    columns = list(columns)
    latest = F.max(F.struct("received_at", "seq", *columns)).alias("w")
    picked = rows.groupBy(*extra_keys, "venue", "symbol", "ts").agg(latest)
    values = [nan_to_null(f"w.{c}").alias(c) if c == "close" else F.col(f"w.{c}").alias(c) for c in columns]
    return picked.select(
        *extra_keys,
        "venue",
        "symbol",
        "ts",
        *values,
        F.col("w.seq").alias("seq"),
        F.col("w.received_at").alias("received_at"),
    )


def normalize_bar_feed(raw: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """Clean bars: canonical symbol, bar time from epoch seconds, latest delivery wins.

    Nothing else is repaired; a NaN close becomes NULL. Running it on its own output
    returns the same rows. columns: the bar value columns to keep (all by default).
    """
    return resolve_deliveries(keyed_deliveries(raw, columns=columns), columns=columns)


def valid_bars(clean: DataFrame, price: str = "close") -> DataFrame:
    """Clean bars whose price can enter return arithmetic: not NULL, not NaN, above 0."""
    p = F.col(price)
    return clean.filter(p.isNotNull() & ~F.isnan(p) & (p > F.lit(0.0)))


def time_range(ts: str = "ts", start=None, end=None):
    """Predicate for ``start <= ts`` and ``ts <= end``; a date-only end keeps that whole day."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= to_ntz(start))
    if end is not None:
        if is_date_only(end):
            day = _dt.date.fromisoformat(end.strip()) if isinstance(end, str) else end
            cond = cond & (F.col(ts) < to_ntz(_dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time())))
        else:
            cond = cond & (F.col(ts) <= to_ntz(end))
    return cond


def slice_prices(clean: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Rows inside the range; on stored Parquet the bounds reach the scan as pushed filters."""
    return clean.filter(time_range(ts, start, end))
