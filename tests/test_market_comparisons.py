"""Regimes, leading series, similar stretches and delayed fills against plain walks over prices made up for the test."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from candlewick.functions.series import SeriesLayout
from candlewick.operators.delays import with_next_bar
from candlewick.operators.leaders import leading_series
from candlewick.operators.patterns import similar_past
from candlewick.operators.regimes import LEAST_VARIANCE, volatility_regimes
from candlewick.operators.rotation import weekly_rotation

BEGIN = 1704067200
SCHEMA = "venue string, symbol string, epoch_s bigint, close double"
BLOCKS = SeriesLayout(block_rows=300)


def table(spark, series):
    """One row per price; ``series`` maps a symbol to its times (seconds from the beginning) and prices."""
    rows = [("a", name, BEGIN + int(t), float(p)) for name, (times, prices) in series.items() for t, p in zip(times, prices)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, epoch_s) AS ts")


def walk(seed, rows, size=0.01):
    return 50 * np.exp(np.cumsum(np.random.default_rng(seed).normal(0, size, rows)))


def test_regimes_cost_no_more_than_any_other_division(spark):
    rng = np.random.default_rng(3)
    moves = np.concatenate([rng.normal(0, s, n) for s, n in ((0.001, 400), (0.02, 300), (0.0, 250), (0.001, 350))])
    times = 1000 + 300 * np.arange(len(moves))
    times[700:] += 20_000
    bars = table(spark, {"X": (times, 50 * np.exp(np.cumsum(moves))), "ONE": ([5], [1.0]), "FLAT": (times, np.ones(len(times)))})
    got = volatility_regimes(bars, layout=BLOCKS).orderBy("symbol", "start_ts").toPandas()
    assert got.loc[got["symbol"] != "X", ["symbol", "bars", "volatility"]].values.tolist() == [["FLAT", 1300, 0.0], ["ONE", 1, 0.0]]
    got = got[got["symbol"] == "X"]
    price = bars.where("symbol = 'X'").orderBy("ts").toPandas()
    squares = np.log(price["close"]).diff().fillna(0).to_numpy() ** 2
    hour = price["epoch_s"].to_numpy() // 3600
    cuts = [0, *np.flatnonzero(np.diff(hour)) + 1, len(hour)]
    cost = lambda a, b: (b - a) * np.log(squares[a:b].mean() + LEAST_VARIANCE) + 2 * np.log(len(hour))
    best = [0.0]
    for i in range(1, len(cuts)):
        best.append(min(best[j] + cost(cuts[j], cuts[i]) for j in range(i)))
    ends = np.cumsum(got["bars"])
    starts = ends - got["bars"]
    assert set(starts) <= set(cuts) and ends.iloc[-1] == len(hour) and len(got) >= 4
    assert sum(cost(a, b) for a, b in zip(starts, ends)) == pytest.approx(best[-1], rel=1e-9)
    assert list(got["start_ts"]) == list(price["ts"].iloc[starts]) and list(got["end_ts"]) == list(price["ts"].iloc[ends - 1])
    assert np.allclose(got["volatility"], [np.sqrt(squares[a:b].mean()) for a, b in zip(starts, ends)]) and (got["volatility"] == 0).any()
    assert volatility_regimes(bars.limit(0)).count() == 0


@pytest.mark.parametrize("group", [1, 2, 32])
def test_leaders_equal_all_correlations_by_hand(spark, group):
    """B follows A by three minutes, C runs half a minute beside the others, D misses minutes, FLAT never moves."""
    rows, minutes = 700, 60 * np.arange(700)
    a, own = walk(1, rows), walk(2, rows, 0.004)
    b, gaps = np.roll(a, 3) * own, np.random.default_rng(5).random(rows) > 0.1
    series = {"A": (minutes, a), "B": (minutes, b), "C": (minutes + 30, b), "D": (minutes[gaps], walk(4, rows)[gaps]),
              "E": (minutes + 30, 1 / a), "FLAT": (minutes, np.ones(rows)), "SHORT": (minutes[:50], a[:50])}
    got = leading_series(table(spark, series), lags=5, least=100, span=128, group=group).toPandas().set_index("symbol")
    returns = {}
    for name, (times, prices) in series.items():
        log = pd.Series(np.log(prices), times)
        returns[name] = (log - log.reindex(log.index - 60).to_numpy()).dropna()
    want = {}
    for name, mine in returns.items():
        for leader, theirs in returns.items():
            for lag in range(1, 6):
                pairs = pd.DataFrame({"x": mine, "y": theirs.reindex(mine.index - 60 * lag).to_numpy()}).dropna()
                if leader != name and len(pairs) >= 100 and pairs["x"].nunique() > 1 and pairs["y"].nunique() > 1:
                    r = np.corrcoef(pairs["x"], pairs["y"])[0, 1]
                    want[name] = max(want.get(name, (0,)), (abs(r) * len(pairs) ** 0.5, leader, lag, len(pairs), r))
    assert set(got.index) == set(want) == {"A", "B", "C", "D", "E"}
    for name, (_, leader, lag, n, r) in want.items():
        row = got.loc[name]
        assert (row.leader_symbol, row.lag_minutes, row.n) == (leader, lag, n) and row.correlation == pytest.approx(r, rel=1e-9)
    assert tuple(got.loc["B", ["leader_symbol", "lag_minutes"]]) == ("A", 3)


def test_equally_strong_leaders_go_by_lag_and_name(spark):
    a, minutes = walk(1, 400), 60 * np.arange(400)
    got = leading_series(table(spark, {"Z": (minutes, a), "Y": (minutes, 3 * a), "M": (minutes, np.roll(a, 2))}), lags=4, least=100).toPandas()
    assert got.loc[got["symbol"] == "M", ["leader_symbol", "lag_minutes"]].values.tolist() == [["Y", 2]]
    assert leading_series(table(spark, {"Z": (minutes, a)}), least=100).count() == 0
    assert leading_series(table(spark, {"Z": (minutes, a)}).limit(0)).count() == 0


@pytest.mark.parametrize("width, group", [(100, 2), (7, 64)])
def test_similar_stretches_equal_a_full_search(spark, width, group):
    """P ends as Q and R once went, at other price levels; FLAT ends flat and SHORT is too short for a pattern."""
    p, q = walk(1, 900), walk(2, 1100)
    q[200:200 + width] = 7 * p[-width:]
    r = np.concatenate([walk(3, 400), 0.3 * p[-width:], np.full(2 * width, 9.0), walk(4, 300)])
    flat = np.concatenate([walk(5, 500), np.full(width, 3.0)])
    series = {n: (60 * np.arange(len(v)), v) for n, v in {"P": p, "Q": q, "R": r, "FLAT": flat, "SHORT": walk(6, width - 1)}.items()}
    got = similar_past(table(spark, series), width, group, BLOCKS).toPandas().set_index("symbol")
    assert set(got.index) == {"P", "Q", "R"}
    for name in got.index:
        times, prices = series[name]
        pattern, cases = prices[-width:], []
        for match, (at, close) in series.items():
            for i in range(len(close) - 2 * width + 1):
                part = close[i:i + width]
                if at[i + 2 * width - 1] < times[-width] and part.min() < part.max():
                    cases.append((np.corrcoef(part, pattern)[0, 1], at[i], match, close[i + 2 * width - 1] / close[i + width - 1]))
        top = max(c[0] for c in cases)
        _, start, match, growth = min((c for c in cases if c[0] >= top - 1e-9), key=lambda c: c[1:3])
        row = got.loc[name]
        assert (row.match_symbol, row.match_start) == (match, datetime(2024, 1, 1) + timedelta(seconds=int(start)))
        assert row.similarity == pytest.approx(top, abs=1e-9) and row.next_growth == pytest.approx(growth)
    assert tuple(got.loc["P", ["match_symbol"]]) == ("Q",)
    assert similar_past(table(spark, series).limit(0), width).count() == 0


def test_next_bar_ends_after_the_moment(spark):
    bars = table(spark, {"X": ([0, 60, 120, 3 * 86400], [1, 2, 3, 4])}).select("venue", "symbol", "ts", "close")
    moments = {0: 1.0, 59: 1.0, 60: 2.0, 119: 2.0, 180: 4.0, 86400: 4.0, 3 * 86400 + 60: None}
    events = spark.createDataFrame([("a", "X", datetime(2024, 1, 1) + timedelta(seconds=s), s) for s in moments]
                                   + [("a", "X", None, -1), ("a", "Y", datetime(2024, 1, 1), -2)], "venue string, symbol string, at timestamp_ntz, second int")
    got = {r.second: r.next_price for r in with_next_bar(events, bars, "at").collect()}
    assert got == moments | {-1: None, -2: None}


def test_rotation_skips_series_without_recent_rows(spark):
    """Weeks begin on Monday, the first day here. Z is missing in the second week, so it can't be held in the third."""
    week = 7 * 86400
    prices = table(spark, {"X": ([0, week, 2 * week, 3 * week], [1, 2, 3, 6]), "Y": ([0, week, 2 * week], [1, 2, 1]), "Z": ([0, 2 * week, 3 * week], [1, 9, 9])})
    got = weekly_rotation(prices, top=1).orderBy("week").collect()
    assert [(str(r.week), r.symbol, r["rank"], r.growth) for r in got] == [("2024-01-15", "X", 1, 1.5), ("2024-01-22", "Z", 1, 1.0)]
    assert [(r.equity, r.all_equity) for r in got] == [(150.0, 100.0), (150.0, pytest.approx(100 * 4 / 3))]
    assert weekly_rotation(prices.limit(0)).count() == 0
