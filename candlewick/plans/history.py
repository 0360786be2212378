"""Jobs over long price histories, and daily bars of the live feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import epoch_to_ts, nan_to_null, to_ntz, ts_to_epoch
from candlewick.functions.joins import join_lookup
from candlewick.functions.series import SeriesLayout
from candlewick.operators import bars as bar_ops
from candlewick.operators import crossover as xo
from candlewick.operators import returns as ret
from candlewick.operators.walk_forward import TIE, walk_forward
from candlewick.plans.prices import CLEAN_BARS_SQL, FAST, INITIAL_CASH, KEYS, SLOW, clean_bars, crossover_curve_sql
from candlewick.sources.tables import PRICE_HISTORY, new_table_folder, read_table, stored

HISTORY_START = "2017-02-01"
STEP_SECONDS = 60
VOLATILITY_ROWS = 1440
# Every pair of these widths is a strategy of the walk-forward search: 28,680 of them.
SEARCH_WIDTHS = range(60, 14401, 60)
# Relative difference below which two points of an equity curve are the same.
SAME = 1e-9


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and time; rows of the same time are copies."""
    rows = read_table(spark, data_dir, PRICE_HISTORY)
    return rows.groupBy(*KEYS, "epoch_s").agg(F.max("close").alias("close"))


def series_refusals(history: DataFrame, fast: int, slow: int, start: str) -> DataFrame:
    """``reason`` why a series can't be backtested strictly, null if it can; one aggregate, no ordering.

    Distinct times are evenly spaced if they share a remainder and span one step for each row but one. A
    series without gaps has its first means after as many rows as the wider one takes.
    """
    begin = ts_to_epoch(to_ntz(start))
    close, offset = F.col("close"), F.pmod(F.col("epoch_s"), F.lit(STEP_SECONDS))
    good = close.isNotNull() & ~F.isnan(close) & (close > 0) & (close < float("inf"))
    facts = history.groupBy(*KEYS).agg(
        F.count_if(~good).alias("bad"), (F.min(offset) != F.max(offset)).alias("off_grid"), F.count("*").alias("rows"),
        (F.max("epoch_s") - F.min("epoch_s")).alias("span"), F.count_if(F.col("epoch_s") < begin).alias("before"))
    reason = (F.when(F.col("bad") > 0, "bad_price")
              .when(F.col("off_grid") | (F.col("span") != (F.col("rows") - 1) * STEP_SECONDS), "irregular")
              .when(F.col("before") == F.col("rows"), "no_rows").when(F.col("before") + 1 < max(fast, slow), "warm_up"))
    return facts.select(*KEYS, reason.alias("reason"))


def strict_crossover_backtest(spark: SparkSession, data_dir: str, fast: int = FAST, slow: int = SLOW, start: str = HISTORY_START,
                              must_accept_all: bool = False, layout: SeriesLayout | None = None) -> DataFrame:
    """Crossover results of flawless series with complete means; other series are refused with the reason.

    With ``must_accept_all`` the first refused series stops the job instead.
    """
    history = price_history(spark, data_dir)
    verdicts = series_refusals(history, fast, slow, start)
    if must_accept_all and (refused := verdicts.where("reason is not null").first()):
        raise ValueError(f"{refused.venue} {refused.symbol} can't be backtested: {refused.reason}")
    accepted = join_lookup(history, verdicts.where("reason is null").select(*KEYS), KEYS, "left_semi")
    bars = accepted.select(*KEYS, epoch_to_ts("epoch_s").alias("ts"), "close")
    curve = xo.sma_crossover_backtest(bars, fast, slow, start, INITIAL_CASH, layout, KEYS)
    results = curve.groupBy(*KEYS).agg(
        F.count("*").alias("bars"), F.count_if(F.col("signal") != 0).alias("trades"), F.max_by("equity", "ts").alias("equity"))
    return verdicts.join(results, KEYS, "left").select(*KEYS, F.col("reason").isNull().alias("accepted"), "reason", "bars", "trades", "equity")


def valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose close is a finite number above 0, with ``ts``."""
    close = F.col("close")
    valid = price_history(spark, data_dir).where(close.isNotNull() & ~F.isnan(close) & (close > 0) & (close < float("inf")))
    return valid.withColumn("ts", epoch_to_ts("epoch_s"))


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All history rows with ``ts``, copies and unusable prices included."""
    return read_table(spark, data_dir, PRICE_HISTORY).select(*KEYS, epoch_to_ts("epoch_s").alias("ts"), "close")


def worst_drawdown(curve: DataFrame, layout: SeriesLayout | None = None) -> DataFrame:
    """The largest fall of ``equity`` from its highest value so far, by series, with both times.

    Falls and highs that differ by rounding (:data:`SAME`) count as equal, and the first one gives the
    time. A series that never falls has 0 and no times. The curve is read once, and only its
    :func:`~candlewick.operators.returns.extremes` are stored and put in order.
    """
    lay = (layout or SeriesLayout()).with_keys(KEYS)
    spark = curve.sparkSession
    points = stored(ret.extremes(curve, KEYS), new_table_folder(spark, "curve_extremes"))
    rows = stored(lay.settle(lay.running(lay.arrange(points), [("high", "max", F.col("equity"))])), new_table_folder(spark, "curve_highs"))
    rows = rows.withColumn("fall", 1 - F.col("equity") / F.col("high"))
    worst = rows.groupBy(*KEYS).agg(F.max("fall").alias("worst"))
    troughs = (join_lookup(rows, worst, KEYS).where((F.col("fall") >= F.col("worst") - SAME) & (F.col("worst") >= SAME))
               .groupBy(*KEYS).agg(F.min("ts").alias("trough_ts"), F.min_by("high", "ts").alias("top")))
    peaks = (join_lookup(rows.select(*KEYS, "ts", "equity"), troughs, KEYS)
             .where((F.col("ts") <= F.col("trough_ts")) & (F.col("equity") >= F.col("top") * (1 - SAME)))
             .groupBy(*KEYS).agg(F.min("ts").alias("peak_ts"), F.first("trough_ts").alias("trough_ts")))
    fall = F.when(F.col("worst") >= SAME, F.col("worst")).otherwise(F.lit(0.0))
    return worst.join(peaks, KEYS, "left").select(*KEYS, fall.alias("max_drawdown"), "peak_ts", "trough_ts")


def max_drawdown_report(spark: SparkSession, data_dir: str, fast: int = FAST, slow: int = SLOW, layout: SeriesLayout | None = None) -> DataFrame:
    """Worst loss of the crossover strategy and of buy-and-hold for every series, and when it happened."""
    bars = stored(valid_history(spark, data_dir).select(*KEYS, "ts", "close"), new_table_folder(spark, "valid_history"))
    curves = {"sma_cross": xo.sma_crossover_backtest(bars, fast, slow, None, INITIAL_CASH, layout, KEYS),
              "buy_hold": ret.buy_hold_curve(bars, INITIAL_CASH, layout)}
    reports = [worst_drawdown(curve, layout).select(*KEYS, F.lit(name).alias("curve"), "max_drawdown", "peak_ts", "trough_ts")
               for name, curve in curves.items()]
    return reports[0].unionByName(reports[1])


def factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each series follows the market's average return, and what it earns beyond.

    A return needs a close exactly one step earlier, found by a join on series and time, which keeps long series
    spread out. The market's return is the mean over all series that have one, where at least two do.
    """
    logs = valid_history(spark, data_dir).select(*KEYS, "epoch_s", F.log("close").alias("log"))
    earlier = logs.select(*KEYS, (F.col("epoch_s") + STEP_SECONDS).alias("epoch_s"), F.col("log").alias("before"))
    returns = logs.join(earlier, [*KEYS, "epoch_s"]).select(*KEYS, "epoch_s", (F.col("log") - F.col("before")).alias("own"))
    market = returns.groupBy("epoch_s").agg(F.avg("own").alias("market"), F.count("*").alias("series")).where("series >= 2")
    fit = returns.join(market, "epoch_s").groupBy(*KEYS).agg(
        F.count("*").alias("n"), F.regr_intercept("own", "market").alias("alpha"), F.regr_slope("own", "market").alias("beta"),
        F.pow(F.corr("own", "market"), 2).alias("r_squared"),
        (F.min("market") < F.max("market")).alias("moves"), (F.min("own") < F.max("own")).alias("varies"))
    enough = (F.col("n") >= 3) & F.col("moves")
    return fit.select(*KEYS, "n", *[F.when(enough, F.col(c)).alias(c) for c in ("alpha", "beta")],
                      F.when(enough & F.col("varies"), F.col("r_squared")).alias("r_squared"))


def rolling_volatility(spark: SparkSession, data_dir: str, window: int = VOLATILITY_ROWS, layout: SeriesLayout | None = None) -> DataFrame:
    """Standard deviation of each series' log returns over its last day of bars."""
    return ret.rolling_volatility(valid_history(spark, data_dir).select(*KEYS, "ts", "close"), window, layout)


def walk_forward_search(spark: SparkSession, data_dir: str, widths: Sequence[int] = SEARCH_WIDTHS, layout: SeriesLayout | None = None) -> DataFrame:
    """Each month's best crossover strategy by series, and what it earned in the month after."""
    return walk_forward(history_rows(spark, data_dir), widths, layout, KEYS, skip_bad=True)


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low, close and volume of each series from its valid minute bars."""
    bars = bar_ops.valid_bars(clean_bars(spark, data_dir))
    prices = ["open", "high", "low", "close"]
    rows = bars.select(*KEYS, "ts", *[nan_to_null(c).alias(c) for c in (*prices, "volume")], "trade_count")
    return rows.groupBy(*KEYS, F.to_date("ts").alias("day")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("ts"))).alias("open"), F.max(F.greatest(*prices)).alias("high"),
        F.min(F.least(*prices)).alias("low"), F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"), F.count("*").alias("bars"))


def strict_crossover_sql(fast: int, slow: int, start: str, cash: float = INITIAL_CASH) -> str:
    """The strict backtest as a walk over every series' rows with sliding sums."""
    by_time = "PARTITION BY venue, symbol ORDER BY epoch_s"
    return f"""
WITH h AS (SELECT venue, symbol, epoch_s, any_value(close) AS close FROM price_history GROUP BY venue, symbol, epoch_s),
w AS (
  SELECT *, epoch_s >= epoch(TIMESTAMP '{start}') AS kept, lag(close) OVER s AS prev, epoch_s - lag(epoch_s) OVER s AS step,
         NOT coalesce(close > 0 AND isfinite(close), false) AS bad, row_number() OVER s AS n,
         CASE WHEN coalesce(close > 0 AND isfinite(close), false) THEN CAST(close AS DECIMAL(26,12)) ELSE 0 END AS d
  FROM h WINDOW s AS ({by_time})
), m AS (
  SELECT *, CASE WHEN n >= {fast} THEN sum(d) OVER ({by_time} ROWS {fast - 1} PRECEDING) END AS f,
         CASE WHEN n >= {slow} THEN sum(d) OVER ({by_time} ROWS {slow - 1} PRECEDING) END AS s
  FROM w
), v AS (
  SELECT venue, symbol, CASE WHEN bool_or(bad) THEN 'bad_price' WHEN bool_or(coalesce(step <> {STEP_SECONDS}, false)) THEN 'irregular'
                             WHEN NOT bool_or(kept) THEN 'no_rows'
                             WHEN arg_min(f IS NULL OR s IS NULL, epoch_s) FILTER (kept) THEN 'warm_up' END AS reason
  FROM m GROUP BY venue, symbol
), t AS (
  SELECT *, coalesce(lag(CAST(f * {slow} > s * {fast} AS INTEGER)) OVER ({by_time}), 0) AS target FROM m WHERE kept
), g AS (
  SELECT *, lag(target, 1, 0) OVER ({by_time}) AS held FROM t
), r AS (
  SELECT venue, symbol, count(*) AS bars, count_if(target <> held) AS trades,
         {cash} * product(CASE WHEN held = 1 THEN close / prev ELSE 1 END) AS equity
  FROM g SEMI JOIN (FROM v WHERE reason IS NULL) USING (venue, symbol) GROUP BY venue, symbol
)
SELECT venue, symbol, reason IS NULL AS accepted, reason, bars, trades, equity FROM v LEFT JOIN r USING (venue, symbol)
"""


STRICT_CROSSOVER_BACKTEST_SQL = strict_crossover_sql(FAST, SLOW, HISTORY_START)

VALID_HISTORY_SQL = """
SELECT DISTINCT venue, symbol, make_timestamp(epoch_s * 1000000) AS ts, close FROM price_history WHERE close > 0 AND isfinite(close)
"""


def max_drawdown_sql(fast: int, slow: int) -> str:
    """Both equity curves as running products, with the running high of each."""
    return f"""
WITH c AS MATERIALIZED (
  SELECT 'sma_cross' AS curve, venue, symbol, ts, equity FROM ({crossover_curve_sql(fast, slow, source=VALID_HISTORY_SQL)})
  UNION ALL
  SELECT 'buy_hold', venue, symbol, ts, {INITIAL_CASH} * close / first_value(close) OVER (PARTITION BY venue, symbol ORDER BY ts)
  FROM ({VALID_HISTORY_SQL})
), h AS (SELECT *, max(equity) OVER (PARTITION BY curve, venue, symbol ORDER BY ts) AS high FROM c),
w AS (SELECT curve, venue, symbol, max(1 - equity / high) AS worst FROM h GROUP BY ALL),
t AS (
  SELECT curve, venue, symbol, min(ts) AS trough_ts, arg_min(high, ts) AS top FROM h JOIN w USING (curve, venue, symbol)
  WHERE worst >= {SAME} AND 1 - equity / high >= worst - {SAME} GROUP BY ALL
), p AS (
  SELECT curve, venue, symbol, min(ts) AS peak_ts, any_value(trough_ts) AS trough_ts FROM c JOIN t USING (curve, venue, symbol)
  WHERE ts <= trough_ts AND equity >= top * (1 - {SAME}) GROUP BY ALL
)
SELECT venue, symbol, curve, CASE WHEN worst >= {SAME} THEN worst ELSE 0 END AS max_drawdown, peak_ts, trough_ts
FROM w LEFT JOIN p USING (curve, venue, symbol)
"""


MAX_DRAWDOWN_REPORT_SQL = max_drawdown_sql(FAST, SLOW)

FACTOR_REGRESSION_SQL = f"""
WITH h AS (
  SELECT DISTINCT venue, symbol, epoch_s, ln(close) AS log FROM price_history WHERE close > 0 AND isfinite(close)
), r AS (
  SELECT b.venue, b.symbol, b.epoch_s, b.log - a.log AS own
  FROM h a JOIN h b ON a.venue = b.venue AND a.symbol = b.symbol AND b.epoch_s = a.epoch_s + {STEP_SECONDS}
), m AS (SELECT epoch_s, avg(own) AS market FROM r GROUP BY epoch_s HAVING count(*) >= 2),
d AS (
  SELECT *, own - avg(own) OVER s AS y, market - avg(market) OVER s AS x FROM r JOIN m USING (epoch_s) WINDOW s AS (PARTITION BY venue, symbol)
), f AS (
  SELECT venue, symbol, count(*) AS n, avg(own) AS mean_own, avg(market) AS mean_market, sum(x * y) AS xy, sum(x * x) AS xx, sum(y * y) AS yy,
         count(*) >= 3 AND min(market) < max(market) AS moves, min(own) < max(own) AS varies
  FROM d GROUP BY venue, symbol
)
SELECT venue, symbol, n, CASE WHEN moves THEN mean_own - xy / xx * mean_market END AS alpha, CASE WHEN moves THEN xy / xx END AS beta,
       CASE WHEN moves AND varies THEN xy * xy / xx / yy END AS r_squared
FROM f
"""



def rolling_volatility_sql(window: int) -> str:
    """The deviation of a sliding frame of returns."""
    return f"""
WITH r AS (
  SELECT *, coalesce(ln(close) - lag(ln(close)) OVER s, 0) AS r, row_number() OVER s AS n FROM ({VALID_HISTORY_SQL})
  WINDOW s AS (PARTITION BY venue, symbol ORDER BY ts)
)
SELECT venue, symbol, ts, close, CASE WHEN n >= {window} THEN
  stddev_samp(r) OVER (PARTITION BY venue, symbol ORDER BY ts ROWS {window - 1} PRECEDING) END AS volatility
FROM r
"""


ROLLING_VOLATILITY_SQL = rolling_volatility_sql(VOLATILITY_ROWS)


def walk_forward_sql(widths: Sequence[int]) -> str:
    """The search as one full backtest for each pair of widths; for few widths only."""
    pairs = [(fast, slow) for fast in widths for slow in widths if fast < slow]
    runs = " UNION ALL ".join(f"""
  SELECT {fast} AS fast, {slow} AS slow, venue, symbol, date_trunc('month', ts) AS month, product(1 + strategy_returns) AS own,
         product(1 + returns_pct) AS hold
  FROM ({crossover_curve_sql(fast, slow, source=VALID_HISTORY_SQL)}) GROUP BY ALL""" for fast, slow in pairs)
    return f"""
WITH g AS MATERIALIZED ({runs}),
b AS (SELECT *, max(own) OVER (PARTITION BY venue, symbol, month) AS best FROM g),
w AS (
  SELECT * FROM b WHERE own >= best * (1 - {TIE})
  QUALIFY row_number() OVER (PARTITION BY venue, symbol, month ORDER BY fast, slow) = 1
)
SELECT venue, symbol, CAST(g.month AS DATE) AS month, fast, slow, w.own AS train_growth, g.own AS test_growth, g.hold AS hold_growth
FROM w JOIN g USING (venue, symbol, fast, slow) WHERE g.month = w.month + INTERVAL 1 MONTH
"""


DAILY_OHLCV_SQL = f"""
WITH b AS (
  SELECT venue, symbol, ts, close, trade_count, CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high,
         CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(volume) THEN volume END AS volume
  FROM ({CLEAN_BARS_SQL}) WHERE close > 0
)
SELECT venue, symbol, CAST(ts AS DATE) AS day, arg_min(open, ts) FILTER (open IS NOT NULL) AS open,
       max(greatest(open, high, low, close)) AS high, min(least(open, high, low, close)) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, CAST(sum(trade_count) AS BIGINT) AS trade_count, count(*) AS bars
FROM b GROUP BY ALL
"""
