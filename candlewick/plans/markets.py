"""Jobs that compare periods and series of long price histories with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.series import SeriesLayout
from candlewick.operators import leaders, patterns, regimes, rotation
from candlewick.plans.history import VALID_HISTORY_SQL, valid_history
from candlewick.plans.prices import INITIAL_CASH, KEYS


def volatility_regimes(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Calm and turbulent periods of every series, by which strategies can be judged."""
    return regimes.volatility_regimes(valid_history(spark, data_dir).select(*KEYS, "ts", "close"), layout=layout, keys=KEYS)


def rotation_backtest(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Weekly move into the series that rose most in the week before, against holding all of them."""
    return rotation.weekly_rotation(valid_history(spark, data_dir), top, INITIAL_CASH, KEYS)


def leading_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series whose price moves best foretell those of each other one, and by how many minutes."""
    return leaders.leading_series(valid_history(spark, data_dir).select(*KEYS, "epoch_s", "close"), keys=KEYS)


def similar_past_pattern(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """The past day of prices, in any series, that most resembles each series' latest one, and what followed."""
    return patterns.similar_past(valid_history(spark, data_dir), layout=layout, keys=KEYS)


def rotation_sql(top: int) -> str:
    """A series' rank is the number of series that rose more, or as much and come first by name."""
    return f"""
WITH c AS (SELECT venue, symbol, date_trunc('week', ts)::DATE AS week, arg_max(close, ts) AS last FROM ({VALID_HISTORY_SQL}) GROUP BY ALL),
r AS (SELECT *, last / lag(last) OVER (PARTITION BY venue, symbol ORDER BY week) AS rise FROM c),
e AS (
  SELECT r.venue, r.symbol, r.week + 7 AS week, r.rise, coalesce(n.last / r.last, 1) AS growth
  FROM r LEFT JOIN c n ON n.venue = r.venue AND n.symbol = r.symbol AND n.week = r.week + 7
  WHERE r.rise IS NOT NULL AND r.week + 7 IN (SELECT week FROM c)
), p AS (
  SELECT a.venue, a.symbol, a.week, a.growth,
         1 + count(*) FILTER (b.rise > a.rise * (1 + {rotation.TIE}) OR (b.rise >= a.rise * (1 - {rotation.TIE}) AND (b.venue, b.symbol) < (a.venue, a.symbol))) AS rank
  FROM e a JOIN e b USING (week) GROUP BY a.venue, a.symbol, a.week, a.growth
), w AS (SELECT week, avg(growth) FILTER (rank <= {top}) AS mine, avg(growth) AS every FROM p GROUP BY week),
q AS (SELECT week, {INITIAL_CASH} * product(mine) OVER (ORDER BY week) AS equity, {INITIAL_CASH} * product(every) OVER (ORDER BY week) AS all_equity FROM w)
SELECT week::DATE AS week, venue, symbol, rank::INTEGER AS rank, growth, equity, all_equity FROM p JOIN q USING (week) WHERE rank <= {top}
"""


ROTATION_BACKTEST_SQL = rotation_sql(3)
