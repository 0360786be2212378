"""Hand-worked crossover and ledger cases, and properties of the ordered operators."""

import datetime as dt
import math
import random

import pytest

from candlewick.functions.series import SeriesLayout
from candlewick.operators import ledger as led

PLAIN = SeriesLayout(block_rows=None)
# Tiny blocks and hourly numbering buckets, so every series crosses many blocks.
BLOCKED = SeriesLayout(block_rows=5, bucket_seconds=3600)

T0 = dt.datetime(2024, 1, 1)


def bars(spark, closes, venue="v1", symbol="AAA-USD", step_minutes=1):
    """Made-up one-series bars for the test, one minute apart from T0."""
    rows = [(venue, symbol, T0 + dt.timedelta(minutes=i * step_minutes), float(c)) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "venue string, symbol string, ts timestamp_ntz, close double")
    return df


H1_CLOSES = [10, 10, 16, 20, 25, 10, 16, 40, 32, 48, 64, 50]


def book(spark, closes, signals, targets=None):
    """A made-up strategy book for the test: prices with the orders and targets given."""
    targets = targets or [None] * len(closes)
    rows = [("s", "v1", "AAA-USD", T0 + dt.timedelta(minutes=i), float(c), s, None if t is None else float(t))
            for i, (c, s, t) in enumerate(zip(closes, signals, targets))]
    return spark.createDataFrame(
        rows, "strategy string, venue string, symbol string, bar_ts timestamp_ntz, close double, signal int, target double")


@pytest.mark.parametrize("layout", [led.DEFAULT_LAYOUT.with_keys(led.BOOK_KEYS).__class__(keys=led.BOOK_KEYS, order="bar_ts", block_rows=None),
                                    SeriesLayout(keys=led.BOOK_KEYS, order="bar_ts", block_rows=2, bucket_seconds=3600)],
                         ids=["plain", "blocked"])
def test_ledger_h2_redundant_and_invalid_orders(spark, layout):
    priced = book(spark, [10, 20, 40, 30, 15, 60], [-1, 1, 1, 2, -1, -1])
    out = led.portfolio_ledger(priced, layout=layout).orderBy("bar_ts").collect()
    assert [r.position for r in out] == [0, 1, 1, 1, 0, 0]
    assert [round(r.cash, 9) for r in out] == [100, 0, 0, 0, 75, 75]
    assert [round(r.size, 9) for r in out] == [0, 5, 5, 5, 0, 0]
    assert [round(r.equity, 9) for r in out] == [100, 100, 200, 150, 75, 75]


def test_ledger_and_curve_part_when_target_starts_long(spark):
    priced = book(spark, [10, 20, 30], [0, 0, -1], [1, 1, 0])
    ledger = led.portfolio_ledger(priced).orderBy("bar_ts").collect()
    rows, lay = led.target_rows(priced)
    curve = lay.settle(led.compound(rows, lay, "strategy_returns")).orderBy("bar_ts").collect()
    assert [round(r.equity, 9) for r in ledger] == [100, 100, 100]
    assert [round(r.equity, 9) for r in curve] == [100, 200, 300]


def test_ledger_fee_matches_a_row_by_row_walk(spark):
    # Made-up prices and orders, including redundant, invalid and missing orders.
    rng = random.Random(7)
    closes = [100 * math.exp(sum(rng.gauss(0, 0.01) for _ in range(i + 1))) for i in range(200)]
    signals = [rng.choice([1, -1, 0, 0, 0, 2, None]) for _ in closes]
    f = 0.003
    cash, size, pos, want = 100.0, 0.0, 0, []
    for c, s in zip(closes, signals):
        fee = 0.0
        if s == 1 and pos == 0:
            size, cash, pos = cash / (c * (1 + f)), 0.0, 1
            fee = size * c * f
        elif s == -1 and pos == 1:
            fee = size * c * f
            cash, size, pos = size * c * (1 - f), 0.0, 0
        want.append((pos, cash, size, fee, cash + size * c))
    layout = SeriesLayout(keys=led.BOOK_KEYS, order="bar_ts", block_rows=16, bucket_seconds=3600)
    got = led.portfolio_ledger(book(spark, closes, signals), fee=f, layout=layout).orderBy("bar_ts").collect()
    for r, (p, cash, size, fee, eq) in zip(got, want):
        assert r.position == p
        assert math.isclose(r.cash, cash, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.size, size, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.fee, fee, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.equity, eq, rel_tol=1e-9)


def test_ledgers_take_one_pass_of_block_summaries(spark):
    priced = book(spark, [10, 20, 40], [1, 0, -1])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        shuffles = lambda df: plan(df).count("Exchange hash") - plan(df).count("ReusedExchange")
        assert shuffles(led.ledger_totals(priced)) <= 5 and shuffles(led.portfolio_ledger(priced)) <= 7
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _random_bars(spark, seed=3):
    # Made-up random-walk prices for the test: one long series, a short one, one sharing a symbol
    # with another venue, and a single-bar series; time gaps of one minute to 45 minutes.
    rng = random.Random(seed)
    rows = []
    for venue, symbol, n in [("v1", "AAA-USD", 400), ("v1", "BBB-USD", 37), ("v2", "AAA-USD", 150), ("v3", "CCC-USD", 1)]:
        p, t = 50.0, T0
        for _ in range(n):
            t += dt.timedelta(minutes=rng.choice([1, 1, 1, 2, 45]))
            p *= math.exp(rng.gauss(0, 0.02))
            rows.append((venue, symbol, t, p))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "venue string, symbol string, ts timestamp_ntz, close double")


@pytest.mark.parametrize("layout", [PLAIN, BLOCKED], ids=["plain", "blocked"])
def test_compounding_through_a_total_loss(spark, layout):
    from candlewick.operators.returns import cum_return_product

    # Made-up returns for the test: a gain, a total loss, then a gain that cannot restore anything.
    rows = [("v1", "AAA-USD", T0 + dt.timedelta(minutes=i), r) for i, r in enumerate([0.5, -1.0, 0.2])]
    df = spark.createDataFrame(rows, "venue string, symbol string, ts timestamp_ntz, returns_pct double")
    out = cum_return_product(df, layout=layout).orderBy("ts").collect()
    assert [round(r.cum_return, 12) for r in out] == [0.5, -1.0, -1.0]
