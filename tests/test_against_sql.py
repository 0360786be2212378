"""Every job with a SQL statement of its result, run by Spark and by DuckDB on the same tables."""

import os

import pytest

from candlewick.functions.series import SeriesLayout
from candlewick.plans import history, prices, sweep
from tests.compare import assert_same_rows
from tests.conftest import duck_over


# Blocks far smaller than a series, so running values cross many blocks and carries matter.
SMALL_BLOCKS = SeriesLayout(block_rows=300, bucket_seconds=3600)


def test_strict_backtest_trades_with_narrow_means(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = history.strict_crossover_backtest(spark, d, 30, 120, "2017-01-02").toPandas()
    assert got["trades"].sum() > 100 and not got["accepted"].all()
    assert_same_rows(got, duck_over(d).sql(history.strict_crossover_sql(30, 120, "2017-01-02")).df())
    with pytest.raises(ValueError, match="can't be backtested"):
        history.strict_crossover_backtest(spark, d, must_accept_all=True)


def test_drawdowns_of_a_trading_strategy_match_sql(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = history.max_drawdown_report(spark, d, 30, 120, SeriesLayout(block_rows=5000)).toPandas()
    assert (got["max_drawdown"] > 0).any() and (got["peak_ts"].isna() | (got["peak_ts"] < got["trough_ts"])).all()
    assert_same_rows(got, duck_over(d).sql(history.max_drawdown_sql(30, 120)).df())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_forward_search_matches_sql(spark, data_root, folder):
    """Few strategies, each also run in full by SQL; blocks are short, so months span many."""
    d, widths = os.path.join(data_root, folder), [20, 60, 300]
    got = history.walk_forward_search(spark, d, widths, SeriesLayout(block_rows=5000)).toPandas()
    assert len(got) >= 4 and (got["train_growth"] > 1).all() and got["slow"].nunique() > 1
    assert_same_rows(got, duck_over(d).sql(history.walk_forward_sql(widths)).df().assign(month=lambda x: x["month"].dt.date))


def test_flagship_reads_the_feed_once(spark, data_root):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = prices.sma_crossover_backtest(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("FileScan") == 1
