"""Late, repeated and malformed input: results must not depend on how or when it arrives."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from candlewick.functions.columns import canonical_symbol
from candlewick.sources.files import compressed_csv_scan

T0 = datetime(2024, 3, 10, 2, 30)
FEED = "venue string, symbol string, epoch_s double, open double, high double, low double, close double, volume double, trade_count long, seq long, received_at timestamp_ntz"


def feed_row(venue, seq, minute, delay=0, close=10.0, epoch=1710037800):
    """A made-up delivery of the bar at ``minute`` after 02:30 UTC, received ``delay`` seconds after it closed."""
    received = T0 + timedelta(seconds=60 * minute + 60 + delay)
    return (venue, "AAA-USD", float(epoch + 60 * minute), close, close, close, close, 1.0, 1, seq, received)


def run_stream(spark, tmp_path, schema, parts, start):
    """Land each part as files and run the job to its end after each."""
    landing = str(tmp_path / "landing")
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        start(spark.readStream.schema(schema).parquet(landing)).awaitTermination()
    return landing


def test_symbols_lose_all_surrounding_white_space(spark):
    rows = spark.createDataFrame([("aaa/usd\t",), (" AAA-USD \n",)], "s string").select(canonical_symbol("s").alias("s"))
    assert {r.s for r in rows.collect()} == {"AAA-USD"}
