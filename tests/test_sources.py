"""Archive decoding, checksums and CSV exports on small inputs built here."""

import datetime as dt
import hashlib
import lzma
import os

import numpy as np
import pandas as pd
import pytest
from candlewick.sources import files

# Made-up archive contents for the test: a clean xz day, a plain file with the alternative column
# order and odd cells, a truncated xz stream, a file without a Close column, and bytes that are
# not text.
GOOD = "Timestamp,Open,High,Low,Close,Volume\n1709251200.0,1,2,0.5,1.5,10\n1709251260.0,1.5,2,1,NaN,0\n1709251260.0,1.5,2,1,NaN,0\n"
ALT = "Timestamp,Close,Open,High,Low,Volume,Source\n1709251200.0,,1,1,1,5,rest\n1709251230.0,2.25,1,3,1,,ws\n\n"
NO_CLOSE = "Timestamp,Open,High,Low,Volume\n1709251200.0,1,1,1,1\n"


def _archives(spark):
    good_xz = lzma.compress(GOOD.encode())
    rows = [
        (1, "feeds/v1/AAA-USD/2024-03-01.csv.xz", good_xz),
        (2, "feeds/v2/BBB-USD/2024-03-01.csv", ALT.encode()),
        (3, "feeds/v1/AAA-USD/2024-03-02.csv.xz", good_xz[: len(good_xz) // 2]),
        (4, "feeds/v1/CCC-USD/2024-03-01.csv", NO_CLOSE.encode()),
        (5, "feeds/v1/DDD-USD/2024-03-01.csv", b"\xff\xfe\x00garbage"),
    ]
    t = dt.datetime(2024, 3, 2)
    return spark.createDataFrame([(a, p, bytearray(c), t) for a, p, c in rows],
                                 "archive_id bigint, path string, content binary, modified_at timestamp_ntz")


def _prices(spark):
    """Made-up prices for the test, including tiny, large and oddly named series."""
    t = dt.datetime(2024, 3, 1)
    rows = [(v, s, t + dt.timedelta(minutes=i), p)
            for v, s, n, p in [("v1", "AAA-USD", 50, 0.000123456789), ("v2", "BBB-USD", 7, 65000.5), ("v1", "B/C", 1, 1e-9)]
            for i in range(n)]
    return spark.createDataFrame(rows, "venue string, symbol string, ts timestamp_ntz, close double")


def test_compressed_scan_mixes_plain_and_xz_and_names_a_broken_file(spark, tmp_path):
    # Made-up files for the test, in both encodings.
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv.xz").write_bytes(lzma.compress(ALT.encode()))
    (good / "b.csv").write_bytes(GOOD.encode())
    cols = {"Timestamp": "double", "Close": "double"}
    rows = files.compressed_csv_scan(spark, str(good), cols).orderBy("path", "line").collect()
    # An empty cell is NULL; the text NaN stays a NaN, as a cast of that text gives.
    nan = "nan"
    assert [(os.path.basename(r.path), r.line, r.Timestamp, nan if r.Close != r.Close else r.Close) for r in rows] == [
        ("a.csv.xz", 0, 1709251200.0, None), ("a.csv.xz", 1, 1709251230.0, 2.25),
        ("b.csv", 0, 1709251200.0, 1.5), ("b.csv", 1, 1709251260.0, nan), ("b.csv", 2, 1709251260.0, nan),
    ]
    # Deliberately broken files, made up for the test: a truncated xz stream and a ragged line.
    bad = tmp_path / "bad"
    bad.mkdir()
    data = lzma.compress(GOOD.encode())
    (bad / "cut.csv.xz").write_bytes(data[: len(data) // 2])
    with pytest.raises(Exception, match="cut.csv.xz"):
        files.compressed_csv_scan(spark, str(bad), cols).collect()
    ragged = tmp_path / "ragged"
    ragged.mkdir()
    (ragged / "extra.csv").write_bytes(b"Timestamp,Close\n1709251200.0,1.5\n1709251260.0,1.5,9,9\n")
    with pytest.raises(Exception, match="extra.csv"):
        files.compressed_csv_scan(spark, str(ragged), cols).collect()
    with pytest.raises(Exception, match="lacks columns"):
        files.compressed_csv_scan(spark, str(good), {"Timestamp": "double", "Missing": "double"}).collect()
