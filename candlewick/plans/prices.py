"""Jobs over the clean bar table: returns, buy-and-hold and the crossover backtest.

Each job takes ``(spark, data_dir)``, reads the Parquet tables in ``data_dir`` and returns a
lazy DataFrame; nothing is collected to the driver. Series are ``(venue, symbol)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import within_tolerance
from candlewick.functions.series import SeriesLayout
from candlewick.operators import bars as bar_ops
from candlewick.operators import crossover as xo
from candlewick.operators import returns as ret
from candlewick.sources.tables import BAR_FEED, INSTRUMENTS, new_table_folder, read_table, stored

KEYS = ["venue", "symbol"]

# Widths of the moving averages in bars: two and ten days of one-minute bars by default, and a
# faster four-hour / one-day pair for the reporting jobs.
FAST, SLOW = 2880, 14400
REPORT_FAST, REPORT_SLOW = 240, 1440
INITIAL_CASH = 100.0


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars: one row per (venue, symbol, ts), latest delivery winning."""
    return bar_ops.normalize_bar_feed(read_table(spark, data_dir, BAR_FEED))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars carrying only the close: the same winners as :func:`clean_bars`, but the scan
    reads just the series keys, bar time, close and delivery key columns."""
    return bar_ops.normalize_bar_feed(read_table(spark, data_dir, BAR_FEED), columns=["close"])


def valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with a close above 0: the input of every return and backtest job."""
    return bar_ops.valid_bars(clean_prices(spark, data_dir)).select(*KEYS, "ts", "close")


def normalize_bar_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean bar table and return it: one row per (venue, symbol, ts), the latest delivery winning.

    The table goes to ``out_dir``, or to a new folder under the shared output root.
    """
    return stored(clean_bars(spark, data_dir), out_dir or new_table_folder(spark, "clean_bars"))


def slice_prices(spark: SparkSession, data_dir: str, start="2024-03-10", end="2024-03-20") -> DataFrame:
    """Clean bars of every series cut to a range; a date-only end keeps that whole day."""
    clean = clean_prices(spark, data_dir).select(*KEYS, "ts", "close")
    return bar_ops.slice_prices(clean, start, end)


def check_price_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, clean bars whose close is NULL, zero or negative; clean series are absent."""
    c = F.col("close")
    counts = clean_prices(spark, data_dir).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("null_close"),
        F.count_if(c == F.lit(0.0)).alias("zero_close"),
        F.count_if(c < F.lit(0.0)).alias("negative_close"),
    )
    bad = F.col("null_close") + F.col("zero_close") + F.col("negative_close") > 0
    return counts.filter(bad)


def simple_returns(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """One-bar simple returns of every series; 0 on a series' first bar."""
    return ret.simple_returns(valid_bars(spark, data_dir), layout)


def log_returns(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """One-bar log returns of every series; 0 on a series' first bar."""
    return ret.log_returns(valid_bars(spark, data_dir), layout)


def buy_hold_curve(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Buy-and-hold return and equity of every series, compounded bar by bar from the opening cash."""
    return ret.buy_hold_curve(valid_bars(spark, data_dir), INITIAL_CASH, layout)


def cum_return_log(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Running log return of every series and the compounded curve it implies."""
    return ret.cum_return_log(valid_bars(spark, data_dir), layout)


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final buy-and-hold return of every series as one aggregate, without the curve."""
    return ret.total_return(valid_bars(spark, data_dir), KEYS)


def buy_hold_final_equity(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Last point of every series' buy-and-hold curve."""
    return ret.buy_hold_final_equity(valid_bars(spark, data_dir), INITIAL_CASH, layout)


def buy_hold_cross_check(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Final buy-and-hold return by running product, by log sum and by last over first close, compared."""
    return ret.buy_hold_cross_check(valid_bars(spark, data_dir), layout)


def rolling_mean(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Trailing means of close over the fast and slow widths, NULL until a series has that many bars."""
    return xo.rolling_mean(valid_bars(spark, data_dir), FAST, SLOW, layout)


def crossover_target(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Wanted position per bar: 1 when the fast mean was above the slow mean on the previous bar."""
    return xo.crossover_target(valid_bars(spark, data_dir), REPORT_FAST, REPORT_SLOW, layout)


def sma_crossover_backtest(spark: SparkSession, data_dir: str, fast: int = FAST, slow: int = SLOW, start=None,
                           initial_cash: float = INITIAL_CASH, layout: SeriesLayout | None = None) -> DataFrame:
    """Flagship: every series from prices to signals and the equity curve."""
    return xo.sma_crossover_backtest(valid_bars(spark, data_dir), fast, slow, start, initial_cash, layout)


def sma_crossover_final_equity(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Last row of the flagship per series, with its trade count and bars held long.

    Computed as aggregates over the per-bar factors, so the curve is never materialised.
    """
    rows, lay = xo.crossover_rows(valid_bars(spark, data_dir), FAST, SLOW, None, layout)
    kept = lay.settle(rows.filter(F.col("_kept")))
    return kept.groupBy(*KEYS).agg(
        F.max("ts").alias("last_ts"),
        (F.lit(INITIAL_CASH) * F.product(F.lit(1.0) + F.col("strategy_returns"))).alias("equity"),
        F.count_if(F.col("signal") != 0).alias("trades"),
        F.count_if(F.col("target") == 1).alias("long_bars"),
    )


def sma_crossover_trades(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Every buy and sell order of the flagship backtest, with its price and the equity at that bar."""
    curve = sma_crossover_backtest(spark, data_dir, layout=layout)
    side = F.when(F.col("signal") == 1, F.lit("buy")).otherwise(F.lit("sell"))
    return curve.filter(F.col("signal") != 0).select(*KEYS, "ts", side.alias("side"), F.col("close").alias("price"), "equity")


def backtest_cross_check(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Final equity of the vectorised curve against the ledger's closed form, per series."""
    rows, lay = xo.crossover_rows(valid_bars(spark, data_dir), FAST, SLOW, None, layout)
    kept = lay.settle(rows.filter(F.col("_kept")))
    out = kept.groupBy(*KEYS).agg(
        (F.lit(INITIAL_CASH) * F.product(F.lit(1.0) + F.col("strategy_returns"))).alias("vectorised"),
        (F.lit(INITIAL_CASH) * F.product(xo.ledger_factor(0.0))).alias("ledger"),
    )
    return out.select(*KEYS, "vectorised", "ledger", within_tolerance("ledger", "vectorised").alias("agree"))


def series_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taker fee per series from the instrument list: exactly one listing with a known fee."""
    inst = read_table(spark, data_dir, INSTRUMENTS)
    per = inst.groupBy("venue", "symbol").agg(F.count(F.lit(1)).alias("_n"), F.first("taker_fee", ignorenulls=False).alias("fee"))
    return per.filter((F.col("_n") == 1) & F.col("fee").isNotNull()).select("venue", "symbol", "fee")


def instrument_fee_backtest(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Crossover ledger of every series charged its listed taker fee."""
    rows, _ = xo.crossover_fee_curves(
        valid_bars(spark, data_dir), {"listed": F.col("fee")}, FAST, SLOW, None, INITIAL_CASH, layout,
        fee_table=series_fees(spark, data_dir),
    )
    return rows.groupBy(*KEYS).agg(
        F.first("fee").alias("fee"),
        F.count_if(F.col("signal") != 0).alias("trades"),
        F.sum("fee_listed").alias("fees_paid"),
        F.max_by("equity_listed", "ts").alias("equity"),
    )


# Fee rates compared by the fee-sensitivity report, as fractions of traded notional.
SENSITIVITY_FEES = (0.0, 0.0005, 0.001, 0.0025)


def fee_sensitivity(spark: SparkSession, data_dir: str, fees=SENSITIVITY_FEES, layout: SeriesLayout | None = None) -> DataFrame:
    """Final crossover equity per series at each fee rate; one window pass serves every rate."""
    named = {f"f{i}": f for i, f in enumerate(fees)}
    rows, _ = xo.crossover_fee_curves(valid_bars(spark, data_dir), named, REPORT_FAST, REPORT_SLOW, None, INITIAL_CASH, layout)
    per = rows.groupBy(*KEYS).agg(
        F.count_if(F.col("signal") != 0).alias("trades"),
        *[F.sum(f"fee_{n}").alias(f"paid_{n}") for n in named],
        *[F.max_by(f"equity_{n}", "ts").alias(f"eq_{n}") for n in named],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(float(f)).alias("fee"), F.col(f"paid_{n}").alias("fees_paid"), F.col(f"eq_{n}").alias("equity"))
        for n, f in named.items()
    ])).alias("s")
    return per.select(*KEYS, "trades", stacked).select(*KEYS, "s.fee", "trades", "s.fees_paid", "s.equity")


def daily_equity_snapshot(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """End-of-day crossover and buy-and-hold equity per series and UTC day.

    Both curves are running products over the same arranged rows, so the series are sorted once.
    """
    rows, lay = xo.crossover_rows(valid_bars(spark, data_dir), REPORT_FAST, REPORT_SLOW, None, layout)
    rows = rows.withColumn("_gs", F.lit(1.0) + F.col("strategy_returns")).withColumn("_gh", F.lit(1.0) + F.col("returns_pct"))
    rows = lay.running(rows, [("_strat", "product", F.col("_gs")), ("_hold", "product", F.col("_gh"))])
    rows = lay.settle(rows)
    strat_eq = F.lit(INITIAL_CASH) * (F.lit(1.0) + (F.col("_strat") - F.lit(1.0)))
    hold_eq = F.lit(INITIAL_CASH) * (F.lit(1.0) + (F.col("_hold") - F.lit(1.0)))
    last = rows.groupBy(*KEYS, F.to_date(F.col("ts")).alias("day")).agg(
        F.max_by(F.struct(F.col("ts"), strat_eq.alias("se"), hold_eq.alias("he"), F.col("target")), "ts").alias("s")
    )
    return last.select(
        *KEYS, "day", F.col("s.ts").alias("last_ts"), F.col("s.se").alias("strategy_equity"),
        F.col("s.he").alias("hold_equity"), F.col("s.target").cast("int").alias("long"),
    )


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, over views named after the tables). Tests run it beside the
# Spark jobs above; it states each result directly with sliding windows and row_number.

CLEAN_BARS_SQL = """
SELECT venue, symbol, ts, open, high, low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, trade_count, seq, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY venue, symbol, ts ORDER BY received_at DESC, seq DESC) AS rk
  FROM (
    SELECT venue, upper(trim(replace(symbol, '/', '-'))) AS symbol,
           make_timestamp(CAST(round(epoch_s * 1000000) AS BIGINT)) AS ts,
           open, high, low, close, volume, trade_count, seq, received_at
    FROM bar_feed
  )
)
WHERE rk = 1
"""

VALID_BARS_SQL = f"""
SELECT venue, symbol, ts, close FROM ({CLEAN_BARS_SQL}) WHERE close IS NOT NULL AND close > 0
"""


def crossover_curve_sql(fast: int, slow: int, initial_cash: float = INITIAL_CASH, source: str = VALID_BARS_SQL) -> str:
    """The crossover curve with sliding decimal sums and a running product, no trim."""
    return f"""
WITH w AS (
  SELECT venue, symbol, ts, close,
         coalesce(close / lag(close) OVER s - 1, 0) AS returns_pct,
         CASE WHEN count(*) OVER f = {fast} THEN sum(CAST(close AS DECIMAL(26,12))) OVER f END AS fsum,
         CASE WHEN count(*) OVER sl = {slow} THEN sum(CAST(close AS DECIMAL(26,12))) OVER sl END AS ssum
  FROM ({source})
  WINDOW s AS (PARTITION BY venue, symbol ORDER BY ts),
         f AS (PARTITION BY venue, symbol ORDER BY ts ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW),
         sl AS (PARTITION BY venue, symbol ORDER BY ts ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW)
), c AS (
  SELECT *, CASE WHEN fsum * {slow} > ssum * {fast} THEN 1 ELSE 0 END AS cmp FROM w
), t AS (
  SELECT *, CAST(coalesce(lag(cmp) OVER (PARTITION BY venue, symbol ORDER BY ts), 0) AS INTEGER) AS target FROM c
), g AS (
  SELECT *, CAST(target - coalesce(lag(target) OVER (PARTITION BY venue, symbol ORDER BY ts), 0) AS INTEGER) AS signal,
         coalesce(lag(target) OVER (PARTITION BY venue, symbol ORDER BY ts), 0) * returns_pct AS strategy_returns
  FROM t
), p AS (
  SELECT *, product(1 + strategy_returns) OVER (PARTITION BY venue, symbol ORDER BY ts
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum_return
  FROM g
)
SELECT venue, symbol, ts, close, returns_pct,
       CAST(fsum / {fast} AS DOUBLE) AS sma_fast, CAST(ssum / {slow} AS DOUBLE) AS sma_slow,
       target, signal, strategy_returns, cum_return, {initial_cash} * (1 + cum_return) AS equity
FROM p
"""


SMA_CROSSOVER_BACKTEST_SQL = crossover_curve_sql(FAST, SLOW)

SMA_CROSSOVER_FINAL_EQUITY_SQL = f"""
SELECT venue, symbol, max(ts) AS last_ts, arg_max(equity, ts) AS equity,
       count_if(signal <> 0) AS trades, count_if(target = 1) AS long_bars
FROM ({SMA_CROSSOVER_BACKTEST_SQL}) GROUP BY venue, symbol
"""

SMA_CROSSOVER_TRADES_SQL = f"""
SELECT venue, symbol, ts, CASE WHEN signal = 1 THEN 'buy' ELSE 'sell' END AS side, close AS price, equity
FROM ({SMA_CROSSOVER_BACKTEST_SQL}) WHERE signal <> 0
"""

NORMALIZE_BAR_FEED_SQL = CLEAN_BARS_SQL

SLICE_PRICES_SQL = f"""
SELECT venue, symbol, ts, close FROM ({CLEAN_BARS_SQL})
WHERE ts >= TIMESTAMP '2024-03-10 00:00:00' AND ts < TIMESTAMP '2024-03-21 00:00:00'
"""

CHECK_PRICE_DOMAIN_SQL = f"""
SELECT venue, symbol, count(*) AS rows, count_if(close IS NULL) AS null_close,
       count_if(close = 0) AS zero_close, count_if(close < 0) AS negative_close
FROM ({CLEAN_BARS_SQL}) GROUP BY venue, symbol
HAVING count_if(close IS NULL) + count_if(close = 0) + count_if(close < 0) > 0
"""

SIMPLE_RETURNS_SQL = f"""
SELECT venue, symbol, ts, close,
       coalesce(close / lag(close) OVER (PARTITION BY venue, symbol ORDER BY ts) - 1, 0) AS returns_pct
FROM ({VALID_BARS_SQL})
"""

LOG_RETURNS_SQL = f"""
SELECT venue, symbol, ts, close,
       coalesce(ln(close) - ln(lag(close) OVER (PARTITION BY venue, symbol ORDER BY ts)), 0) AS returns_log
FROM ({VALID_BARS_SQL})
"""

BUY_HOLD_CURVE_SQL = f"""
SELECT venue, symbol, ts, close, returns_pct, cum_return, {INITIAL_CASH} * (1 + cum_return) AS equity
FROM (
  SELECT *, product(1 + returns_pct) OVER (PARTITION BY venue, symbol ORDER BY ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum_return
  FROM ({SIMPLE_RETURNS_SQL})
)
"""

CUM_RETURN_LOG_SQL = f"""
SELECT venue, symbol, ts, log_cum, exp(log_cum) - 1 AS cum_return
FROM (
  SELECT *, sum(returns_log) OVER (PARTITION BY venue, symbol ORDER BY ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS log_cum
  FROM ({LOG_RETURNS_SQL})
)
"""

TOTAL_RETURN_SQL = f"""
SELECT venue, symbol, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(close, ts) / arg_min(close, ts) - 1 AS total_return
FROM ({VALID_BARS_SQL}) GROUP BY venue, symbol
"""

BUY_HOLD_FINAL_EQUITY_SQL = f"""
SELECT venue, symbol, max(ts) AS last_ts, arg_max(cum_return, ts) AS cum_return, arg_max(equity, ts) AS equity
FROM ({BUY_HOLD_CURVE_SQL}) GROUP BY venue, symbol
"""

ROLLING_MEAN_SQL = f"""
SELECT venue, symbol, ts, close,
       CASE WHEN count(*) OVER f = {FAST} THEN CAST(sum(CAST(close AS DECIMAL(26,12))) OVER f / {FAST} AS DOUBLE) END AS sma_fast,
       CASE WHEN count(*) OVER sl = {SLOW} THEN CAST(sum(CAST(close AS DECIMAL(26,12))) OVER sl / {SLOW} AS DOUBLE) END AS sma_slow
FROM ({VALID_BARS_SQL})
WINDOW f AS (PARTITION BY venue, symbol ORDER BY ts ROWS BETWEEN {FAST - 1} PRECEDING AND CURRENT ROW),
       sl AS (PARTITION BY venue, symbol ORDER BY ts ROWS BETWEEN {SLOW - 1} PRECEDING AND CURRENT ROW)
"""

CROSSOVER_TARGET_SQL = f"""
SELECT venue, symbol, ts, target FROM ({crossover_curve_sql(REPORT_FAST, REPORT_SLOW)})
"""

STREAM_BUY_HOLD_EQUITY_SQL = f"""
SELECT venue, symbol, min(ts) AS first_ts, max(ts) AS last_ts,
       {INITIAL_CASH} * arg_max(close, ts) / arg_min(close, ts) AS equity
FROM ({VALID_BARS_SQL}) GROUP BY venue, symbol
"""


def crossover_ledger_sql(fast: int, slow: int, fee: str, fee_join: str = "", initial_cash: float = INITIAL_CASH) -> str:
    """Per series: trades, fees paid and final equity of the crossover filled at ``fee``.

    ``fee`` is a SQL expression (a rate, or a column brought in by ``fee_join``). Equity is
    walked as a product of per-bar factors over the curve's rows; fees follow from the equity
    just after each fill.
    """
    return f"""
WITH c AS (SELECT c.*, {fee} AS f FROM ({crossover_curve_sql(fast, slow, initial_cash)}) c {fee_join}),
g AS (
  SELECT *, {initial_cash} * product((1 + strategy_returns) * CASE WHEN signal = 1 THEN 1 / (1 + f)
                                                                   WHEN signal = -1 THEN 1 - f ELSE 1 END)
            OVER (PARTITION BY venue, symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eq
  FROM c
)
SELECT venue, symbol, any_value(f) AS fee, count_if(signal <> 0) AS trades,
       sum(CASE WHEN signal = 1 THEN eq * f WHEN signal = -1 THEN eq * f / (1 - f) ELSE 0 END) AS fees_paid,
       arg_max(eq, ts) AS equity
FROM g GROUP BY venue, symbol
"""


FEE_SENSITIVITY_SQL = " UNION ALL ".join(
    f"SELECT venue, symbol, fee, trades, fees_paid, equity FROM ({crossover_ledger_sql(REPORT_FAST, REPORT_SLOW, repr(float(f)))})"
    for f in (0.0, 0.0005, 0.001, 0.0025)
)

INSTRUMENT_FEE_BACKTEST_SQL = crossover_ledger_sql(
    FAST, SLOW, "l.taker_fee",
    """JOIN (SELECT venue, symbol, any_value(taker_fee) AS taker_fee FROM instruments GROUP BY venue, symbol
             HAVING count(*) = 1 AND count(taker_fee) = 1) l USING (venue, symbol)""",
)

BACKTEST_CROSS_CHECK_SQL = f"""
SELECT venue, symbol, vectorised, ledger,
       coalesce(NOT isnan(ledger) AND NOT isnan(vectorised) AND abs(ledger - vectorised) <= 1e-8 + 1e-5 * abs(vectorised), false) AS agree
FROM (
  SELECT v.venue, v.symbol, v.equity AS vectorised, l.equity AS ledger
  FROM ({SMA_CROSSOVER_FINAL_EQUITY_SQL}) v JOIN ({crossover_ledger_sql(FAST, SLOW, '0.0')}) l USING (venue, symbol)
)
"""

BUY_HOLD_CROSS_CHECK_SQL = f"""
SELECT venue, symbol, by_product, by_log, by_total,
       coalesce(abs(by_log - by_product) <= 1e-8 + 1e-5 * abs(by_product)
                AND abs(by_total - by_product) <= 1e-8 + 1e-5 * abs(by_product), false) AS agree
FROM (
  SELECT p.venue, p.symbol, p.cum_return AS by_product, l.cum_return AS by_log, t.total_return AS by_total
  FROM ({BUY_HOLD_FINAL_EQUITY_SQL}) p
  JOIN (SELECT venue, symbol, arg_max(cum_return, ts) AS cum_return FROM ({CUM_RETURN_LOG_SQL}) GROUP BY venue, symbol) l
    USING (venue, symbol)
  JOIN ({TOTAL_RETURN_SQL}) t USING (venue, symbol)
)
"""

DAILY_EQUITY_SNAPSHOT_SQL = f"""
WITH c AS ({crossover_curve_sql(REPORT_FAST, REPORT_SLOW)}),
h AS ({BUY_HOLD_CURVE_SQL})
SELECT c.venue, c.symbol, CAST(c.ts AS DATE) AS day, max(c.ts) AS last_ts,
       arg_max(c.equity, c.ts) AS strategy_equity, arg_max(h.equity, c.ts) AS hold_equity,
       CAST(arg_max(c.target, c.ts) AS INTEGER) AS long
FROM c JOIN h USING (venue, symbol, ts)
GROUP BY c.venue, c.symbol, CAST(c.ts AS DATE)
"""
