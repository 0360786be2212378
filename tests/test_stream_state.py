"""The per-key state steps of the stateful streams, against plain loops over the same rows."""

import datetime as dt
import math
import random

import numpy as np

from candlewick.functions.series import SeriesLayout
from candlewick.operators import ledger


def test_book_advances_like_a_row_by_row_walk_across_batches(spark):
    # Made-up prices and orders for the test, fed in three batches.
    rng = random.Random(11)
    closes = [50 * math.exp(0.01 * rng.gauss(0, 1) * (i + 1) ** 0.5) for i in range(90)]
    signals = [rng.choice([1, -1, 0, 2, None, None]) for _ in closes]
    f = 0.002
    cash, size, pos, walk = 100.0, 0.0, 0, []
    for c, s in zip(closes, signals):
        if s == 1 and pos == 0:
            size, cash, pos = cash / (c * (1 + f)), 0.0, 1
        elif s == -1 and pos == 1:
            cash, size, pos = size * c * (1 - f), 0.0, 0
        walk.append(cash + size * c)
    key = "strategy string, venue string, symbol string"
    state = spark.createDataFrame([("s", "v", "A", 0, 100.0)], f"{key}, position int, holding double")
    at = [dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i) for i in range(90)]
    # Blocks of four rows, so that a batch of one book is reduced in many places.
    blocks = SeriesLayout(keys=ledger.BOOK_KEYS, order="bar_ts", block_rows=4, bucket_seconds=600)
    for lo, hi in [(0, 17), (17, 60), (60, 90)]:
        rows = spark.createDataFrame([("s", "v", "A", at[i], closes[i], signals[i]) for i in range(lo, hi)], f"{key}, bar_ts timestamp_ntz, close double, signal int")
        now = ledger.continued_books(rows, state, f, layout=blocks).first()
        assert now.bar_ts == at[hi - 1] and math.isclose(now.holding * (now.close if now.position else 1), walk[hi - 1], rel_tol=1e-12)
        state = spark.createDataFrame([("s", "v", "A", now.position, now.holding)], state.schema)
