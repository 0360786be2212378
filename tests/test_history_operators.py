"""Volatility and the walk-forward search on flat, empty and very long series made up for the test."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.functions.columns import epoch_to_ts
from candlewick.functions.series import SeriesLayout
from candlewick.operators.averages import macd_backtest
from candlewick.operators.overfitting import chance_of_overfitting
from candlewick.operators.quantiles import loss_limits, loss_summaries, rolling_quantiles, trailing_loss_limits
from candlewick.operators.resampling import resampled_equity
from candlewick.operators.returns import extremes, rolling_volatility
from candlewick.operators.walk_forward import  walk_forward

BLOCKS = SeriesLayout(block_rows=700)


def series(spark, rows, close, step=600):
    """Bars from 2024-01-01 on, one every ``step`` seconds."""
    at = epoch_to_ts(F.lit(1704067200) + F.col("id") * step)
    return spark.range(rows).select(F.lit("a").alias("venue"), F.lit("AAA-USD").alias("symbol"), at.alias("ts"), close.alias("close"))


def test_flat_prices_have_no_volatility_and_no_trades(spark):
    flat = series(spark, 9000, F.lit(0.1))
    got = rolling_volatility(flat, 50, BLOCKS).toPandas()["volatility"]
    assert got.isna().sum() == 49 and (got.dropna() == 0).all()
    rows = walk_forward(flat, [7, 3, 30], BLOCKS).collect()
    assert [(r.month, r.fast, r.slow, r.train_growth, r.test_growth) for r in rows] == [(date(2024, 2, 1), 3, 7, 1.0, 1.0), (date(2024, 3, 1), 3, 7, 1.0, 1.0)]


def test_volatility_is_as_accurate_late_as_early(spark):
    """After a wild start the prices repeat a small step, whose deviation is known."""
    close = F.when(F.col("id") < 2000, F.exp(F.col("id") % 7)).otherwise(F.exp((F.col("id") % 2) * 1e-6))
    got = rolling_volatility(series(spark, 6000, close), 100, BLOCKS).orderBy("ts").toPandas()["volatility"].to_numpy()
    assert np.allclose(got[2200:], 1e-6 * np.sqrt(100 / 99), rtol=1e-8, atol=0)


def test_volatility_puts_a_block_in_order_once(spark, capsys):
    """Each further sort or window over the blocks would hold their rows in memory again."""
    bars = series(spark, 100, F.lit(1.0))

    def steps(rows):
        rows.explain()
        plan = capsys.readouterr().out
        return plan.count("Sort ["), plan.count("Window [")

    sorts, windows = steps(BLOCKS.with_halo(50).arrange(bars))
    assert steps(rolling_volatility(bars, 50, BLOCKS)) == (sorts + 1, windows)


def test_extremes_hold_the_first_row_of_every_height_and_fall(spark):
    """A wavering curve over three months; few of its rows are needed to find any drawdown."""
    bars = series(spark, 12000, 50 * F.exp(F.sin(F.hash("id") % 1000) / 90 + F.sin(F.col("id") / 900) / 5)).withColumnRenamed("close", "equity")
    whole, few = (df.orderBy("ts").toPandas() for df in (bars, extremes(bars)))
    assert len(few) < len(whole) / 5
    falls = [1 - c["equity"] / c["equity"].cummax() for c in (whole, few)]
    for share in np.linspace(0.01, 1, 40):
        at = [c["ts"][f >= share * falls[0].max()].iloc[0] for c, f in zip((whole, few), falls)]
        up = [c["ts"][c["equity"] >= share * whole["equity"].max()].iloc[0] for c in (whole, few)]
        assert at[0] == at[1] and up[0] == up[1]


def test_empty_series_and_bad_widths(spark):
    none = series(spark, 0, F.lit(1.0))
    assert rolling_volatility(none, 50).count() == 0 and walk_forward(none, [3, 7]).count() == 0
    with pytest.raises(ValueError):
        walk_forward(none, [5, 5])
    with pytest.raises(ValueError):
        rolling_volatility(none, 1)


def test_macd_equals_a_walk_over_the_rows(spark):
    """Blocks are as short as they can be, so every one relies on its earlier rows."""
    bars = series(spark, 3000, 50 * F.exp(F.sin(F.col("id") / 40) / 5 + F.sin(F.col("id") / 7) / 50), 60).union(
        series(spark, 900, F.lit(0.1), 60).withColumn("symbol", F.lit("FLAT-USD")))
    got = macd_backtest(bars, layout=SeriesLayout(block_rows=1)).orderBy("symbol", "ts").toPandas()
    assert got.loc[got["symbol"] == "FLAT-USD", ["macd", "macd_signal", "target"]].abs().sum().sum() == 0
    got = got[got["symbol"] == "AAA-USD"]
    fast = slow = signal = before = None
    target, equity, above = 0, 100.0, 0
    for row in got.itertuples():
        if before is None:
            fast = slow = row.close
            signal = 0.0
        else:
            equity *= row.close / before if target else 1.0
            fast += 2 / 13 * (row.close - fast)
            slow += 2 / 27 * (row.close - slow)
            signal += 2 / 10 * (fast - slow - signal)
        target = above
        assert row.target == target and row.equity == pytest.approx(equity, rel=1e-10)
        assert (row.macd, row.macd_signal) == pytest.approx((fast - slow, signal), rel=1e-9, abs=1e-6)
        above, before = int(fast - slow - signal > 1e-8 * row.close), row.close
    assert got["target"].nunique() == 2 and macd_backtest(series(spark, 0, F.lit(1.0))).count() == 0


def test_overfitting_equals_all_splits_by_hand(spark):
    close = 50 * F.exp(F.sin(F.hash("id") % 1000) / 30 + F.sin(F.col("id") / 90) / 20)
    bars = series(spark, 1003, close, 60).union(series(spark, 20, F.lit(1.0)).withColumn("symbol", F.lit("SHORT-USD")))
    widths, parts = [3, 5, 9, 20], 6
    got = chance_of_overfitting(bars, widths, SeriesLayout(block_rows=100), parts=parts).collect()
    price = bars.where("symbol = 'AAA-USD'").orderBy("ts").toPandas()["close"].to_numpy()
    mean = lambda w: np.array([np.nan] * (w - 1) + [price[i - w + 1:i + 1].mean() for i in range(w - 1, len(price))])
    returns = np.concatenate([[0], price[1:] / price[:-1] - 1])
    cuts = np.array_split(np.arange(len(price)), parts)
    growth = []
    for fast, slow in combinations(widths, 2):
        above = np.nan_to_num(mean(fast) - mean(slow)) > 1e-12
        factor = 1 + np.concatenate([[0, 0], above[:-2]]) * returns
        growth.append([factor[c].prod() for c in cuts])
    growth, overfit, loss = np.array(growth), [], []
    for chosen in combinations(range(parts), parts // 2):
        rest = [i for i in range(parts) if i not in chosen]
        won = growth[:, list(chosen)].prod(axis=1).argmax()
        later = growth[:, rest].prod(axis=1)
        overfit.append(later[won] <= np.median(later) * (1 + 1e-9))
        loss.append(later[won] < 1 - 1e-9)
    assert [(r.symbol, r.overfit_share, r.loss_share) for r in got] == [("AAA-USD", pytest.approx(np.mean(overfit)), pytest.approx(np.mean(loss)))]
    assert 0 < np.mean(overfit) < 1


def test_overfitting_reads_its_bars_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(symbol):
        read.add(1)
        return symbol

    bars = series(spark, 1000, 50 + F.sin("id"), 60).withColumn("symbol", F.udf(seen, "string").asNondeterministic()("symbol"))
    assert chance_of_overfitting(bars, [3, 5, 9], SeriesLayout(block_rows=100), parts=4).count() == 1
    assert read.value == 1000


@pytest.mark.parametrize("search", [walk_forward, chance_of_overfitting])
def test_searches_leave_out_copies_and_bad_prices(spark, search):
    """Made-up bars with a hole of 100 days, in which every tenth time is a copy and some others have no usable price."""
    good = series(spark, 9000, 50 * F.exp(F.sin(F.hash("id") % 1000) / 30), 600).withColumn("ts", F.expr("if(ts < '2024-02-10', ts, ts + interval 100 days)"))
    bad = [good.where(f"minute(ts) = {m}").withColumns({"ts": F.expr("ts + interval 1 minute"), "close": F.lit(v).cast("double")})
           for m, v in ((10, None), (20, "NaN"), (30, -1.0), (40, "Infinity"))]
    messy = good.union(good.where("hash(ts) % 10 = 0"))
    for rows in bad:
        messy = messy.union(rows)
    want, got = (sorted(search(b, [3, 7, 30, 200], BLOCKS, skip_bad=s).collect()) for b, s in ((good, False), (messy, True)))
    assert got == want and want
    with pytest.raises(Exception, match="price must be a number above 0"):
        search(messy, [3, 7], BLOCKS).collect()


@pytest.mark.parametrize("rows", [13, 400])
def test_resampled_quantiles_hold_their_share(spark, rows):
    bars = series(spark, rows, F.lit(1.0)).select("venue", "symbol", "ts", (F.sin(F.hash("ts") % 1000) / 50).alias("own"), F.lit(0.0).alias("none"))
    got = {r.curve: r for r in resampled_equity(bars, {"a": "own", "b": "none"}, 10, layout=SeriesLayout(block_rows=30)).collect()}
    assert tuple(got["b"])[3:] == (100.0, 100.0, 100.0, 100.0, 0.0)
    factors = 1 + bars.orderBy("ts").toPandas()["own"].to_numpy()
    runs = np.array([factors[i:i + 10].prod() for i in range(rows - 9)])
    outcomes = 100 * np.random.default_rng(1).choice(runs, (200_000, rows // 10)).prod(axis=1)
    r = got["a"]
    assert r.equity == pytest.approx(100 * factors.prod()) and abs((outcomes < 100).mean() - r.loss_chance) < 0.01
    for value, share in ((r.p05, 0.05), (r.p50, 0.5), (r.p95, 0.95)):
        assert (outcomes < value * (1 - 1e-4)).mean() <= share + 0.012 and (outcomes <= value * (1 + 1e-4)).mean() >= share - 0.012
    assert resampled_equity(bars.limit(9), {"a": "own"}, 10).count() == 0


@pytest.mark.parametrize("window", [1, 2, 7, 40])
def test_rolling_quantiles_equal_sorted_windows(spark, window):
    bars = series(spark, 300, 1 + F.pmod(F.hash("id"), F.lit(23)))
    got = rolling_quantiles(bars, window, layout=SeriesLayout(block_rows=50)).orderBy("ts").toPandas()
    close = got["close"].to_numpy()
    for name, share in (("low_band", 5), ("median", 50), ("high_band", 95)):
        want = [np.nan] * (window - 1) + [np.sort(close[i - window + 1:i + 1])[-(-share * window // 100) - 1] for i in range(window - 1, 300)]
        assert np.array_equal(got[name].to_numpy(float), want, equal_nan=True)


def test_loss_limits_of_trailing_days_and_of_any_range(spark):
    """Bars every minute for 40 days, the tenth of which has none."""
    minutes = spark.range(40 * 1440).where("id div 1440 != 9").select(
        F.lit("a").alias("venue"), F.lit("AAA-USD").alias("symbol"), (F.col("id") * 60).alias("epoch_s"), (50 + F.pmod(F.hash("id"), F.lit(1000)) / 100).alias("close"))
    price = minutes.toPandas().set_index("epoch_s")["close"]
    before = price.reindex(price.index - 86400).to_numpy()
    loss = (1 - price / before).dropna()
    day = loss.index // 86400
    summaries = loss_summaries(minutes).persist()
    shares = {"loss_95": 0.95, "loss_99": 0.99}
    got = trailing_loss_limits(summaries, shares, 30).collect()
    assert sorted((r.day - date(1970, 1, 1)).days for r in got) == sorted(set(day))
    whole = loss_limits(summaries.where("day between '1970-01-05' and '1970-01-25'"), shares).first()
    cases = [(r, loss[(day <= (n := (r.day - date(1970, 1, 1)).days)) & (day > n - 30)]) for r in got] + [(whole, loss[(day >= 4) & (day <= 24)])]
    for r, own in cases:
        assert r.n == len(own)
        for name, share in shares.items():
            assert (own < r[name]).mean() <= share + 0.002 and (own <= r[name]).mean() >= share - 0.002
