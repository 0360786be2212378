"""Backtest parameter sets: validation, the sweep over every series, and the ranking of sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import ts_micros
from candlewick.functions.series import SeriesLayout
from candlewick.operators import sweep as sw
from candlewick.plans.prices import VALID_BARS_SQL, valid_bars
from candlewick.sources.tables import STRATEGY_PARAMS, read_table

KEYS = ["venue", "symbol"]
STRATEGIES = ("sma_cross", "buy_hold")

# Relative difference below which two growth values rank as a tie.
TIE_RTOL = 1e-12


def invalid_reason() -> Column:
    """First reason a set cannot run, in order fee, cash, window, strategy; NULL when valid."""
    fee, cash, s = F.col("fee_rate"), F.col("initial_cash"), F.col("strategy")
    bad_window = F.col("fast_window").isNull() | F.col("slow_window").isNull() | (F.col("fast_window") < 1) | (F.col("slow_window") < 1)
    return (
        F.when(fee.isNull() | F.isnan(fee) | (fee < 0) | (fee >= 1), F.lit("fee"))
        .when(cash.isNull() | F.isnan(cash) | (cash <= 0), F.lit("cash"))
        .when((s == "sma_cross") & bad_window, F.lit("window"))
        .when(s.isNull() | ~s.isin(*STRATEGIES), F.lit("strategy"))
    )


def invalid_param_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter sets that cannot run, with the first reason: fee, cash, window or strategy."""
    params = read_table(spark, data_dir, STRATEGY_PARAMS)
    return params.select("param_id", invalid_reason().alias("reason")).filter(F.col("reason").isNotNull())


def valid_param_sets(spark: SparkSession, data_dir: str) -> list[sw.ParamSet]:
    """The runnable sets. They are settings, a few numbers each, and every task gets all of them."""
    params = read_table(spark, data_dir, STRATEGY_PARAMS).filter(invalid_reason().isNull())
    rows = params.select("param_id", "strategy", "fast_window", "slow_window", "fee_rate", ts_micros("start_ts").alias("start"), "initial_cash")
    return [sw.ParamSet(*row) for row in rows.collect()]


def sweep_runs(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Every (set, series) run with its trades, opening cash and final equity."""
    return sw.sweep(valid_bars(spark, data_dir), valid_param_sets(spark, data_dir), layout, KEYS)


def strategy_param_sweep(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Final equity and trades of every valid set on every series keeping at least one bar."""
    return sweep_runs(spark, data_dir, layout).select("param_id", *KEYS, "trades", "equity")


def best_params_per_series(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Every set ranked per series by growth (equity over opening cash), ties sharing a rank.

    Growth values within :data:`TIE_RTOL` of the previous one in descending order join its tie
    group; a group's rank is the position of its first member. A series holds one row per set,
    so each window partition is as small as the parameter table.
    """
    runs = sweep_runs(spark, data_dir, layout)
    runs = runs.withColumn("growth", F.col("equity") / F.col("initial_cash"))
    w = Window.partitionBy(*KEYS).orderBy(F.col("growth").desc(), F.col("param_id"))
    prev = F.lag("growth").over(w)
    new_group = prev.isNull() | (F.abs(prev - F.col("growth")) > F.lit(TIE_RTOL) * F.greatest(F.abs(prev), F.abs(F.col("growth"))))
    ranked = runs.withColumn("_pos", F.row_number().over(w)).withColumn("_new", new_group.cast("int"))
    ranked = ranked.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rank = F.min("_pos").over(Window.partitionBy(*KEYS, "_grp"))
    return ranked.select(*KEYS, "param_id", "growth", rank.cast("int").alias("rank"))


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect). Trailing sums come from joining each row's running sum to the
# running sum ``width`` rows earlier, one copy of the bars per parameter set.

INVALID_PARAM_SETS_SQL = """
SELECT param_id, reason FROM (
  SELECT param_id, CASE
    WHEN fee_rate IS NULL OR isnan(fee_rate) OR fee_rate < 0 OR fee_rate >= 1 THEN 'fee'
    WHEN initial_cash IS NULL OR isnan(initial_cash) OR initial_cash <= 0 THEN 'cash'
    WHEN strategy = 'sma_cross' AND (fast_window IS NULL OR slow_window IS NULL OR fast_window < 1 OR slow_window < 1) THEN 'window'
    WHEN strategy IS NULL OR strategy NOT IN ('sma_cross', 'buy_hold') THEN 'strategy'
  END AS reason FROM strategy_params
) WHERE reason IS NOT NULL
"""

STRATEGY_PARAM_SWEEP_SQL = f"""
WITH ok AS (SELECT * FROM strategy_params WHERE param_id NOT IN (SELECT param_id FROM ({INVALID_PARAM_SETS_SQL}))),
v AS (
  SELECT venue, symbol, ts, close, row_number() OVER s AS rn,
         sum(CAST(close AS DECIMAL(26,12))) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs,
         coalesce(close / lag(close) OVER s - 1, 0) AS r
  FROM ({VALID_BARS_SQL}) WINDOW s AS (PARTITION BY venue, symbol ORDER BY ts)
),
x AS (
  SELECT p.param_id, p.fast_window AS fw, p.slow_window AS sw, p.fee_rate AS fee, p.start_ts, p.initial_cash,
         v.venue, v.symbol, v.ts, v.close, v.r,
         CASE WHEN v.rn >= p.fast_window THEN v.cs - coalesce(vf.cs, 0) END AS fsum,
         CASE WHEN v.rn >= p.slow_window THEN v.cs - coalesce(vs.cs, 0) END AS ssum
  FROM v CROSS JOIN (SELECT * FROM ok WHERE strategy = 'sma_cross') p
  LEFT JOIN v vf ON vf.venue = v.venue AND vf.symbol = v.symbol AND vf.rn = v.rn - p.fast_window
  LEFT JOIN v vs ON vs.venue = v.venue AND vs.symbol = v.symbol AND vs.rn = v.rn - p.slow_window
),
c AS (SELECT *, CASE WHEN fsum * sw > ssum * fw THEN 1 ELSE 0 END AS cmp FROM x),
k AS (SELECT * FROM c WHERE start_ts IS NULL OR ts >= start_ts),
t AS (SELECT *, coalesce(lag(cmp) OVER w, 0) AS target FROM k WINDOW w AS (PARTITION BY param_id, venue, symbol ORDER BY ts)),
g AS (SELECT *, coalesce(lag(target) OVER w, 0) AS held FROM t WINDOW w AS (PARTITION BY param_id, venue, symbol ORDER BY ts))
SELECT param_id, venue, symbol, count_if(target - held <> 0) AS trades,
       any_value(initial_cash) * product((1 + held * r) * CASE WHEN target - held = 1 THEN 1 / (1 + fee)
                                                               WHEN target - held = -1 THEN 1 - fee ELSE 1 END) AS equity
FROM g GROUP BY param_id, venue, symbol
UNION ALL
SELECT p.param_id, v.venue, v.symbol, 1 AS trades,
       any_value(p.initial_cash) / (1 + any_value(p.fee_rate)) * arg_max(v.close, v.ts) / arg_min(v.close, v.ts) AS equity
FROM v CROSS JOIN (SELECT * FROM ok WHERE strategy = 'buy_hold') p
WHERE p.start_ts IS NULL OR v.ts >= p.start_ts
GROUP BY p.param_id, v.venue, v.symbol
"""

BEST_PARAMS_PER_SERIES_SQL = f"""
WITH s AS (
  SELECT r.venue, r.symbol, r.param_id, r.equity / p.initial_cash AS growth
  FROM ({STRATEGY_PARAM_SWEEP_SQL}) r JOIN strategy_params p USING (param_id)
)
SELECT a.venue, a.symbol, a.param_id, a.growth,
       CAST(1 + (SELECT count(*) FROM s b WHERE b.venue = a.venue AND b.symbol = a.symbol
                 AND b.growth - a.growth > {TIE_RTOL} * greatest(abs(a.growth), abs(b.growth))) AS INTEGER) AS rank
FROM s a
"""
