"""CSV scanning by header name, file fingerprints, price projection and reconciliation."""

import datetime as dt
import hashlib

import pytest
from candlewick.operators import bars
from candlewick.sources import files


def test_csv_scan_binds_by_name(spark, tmp_path):
    # Made-up file for the test: columns in an unusual order with an extra one.
    (tmp_path / "a.csv").write_text("Close,Source,Timestamp\n1.5,x,1483228800.0\n,y,1483228860.0\n")
    rows = files.csv_scan(spark, str(tmp_path), {"Timestamp": "double", "Close": "double"}).orderBy("Timestamp").collect()
    assert [(r.Timestamp, r.Close) for r in rows] == [(1483228800.0, 1.5), (1483228860.0, None)]


def test_file_checksums_match_hashlib(spark, tmp_path):
    blobs = {"a.bin": b"\x00\x01payload", "b.csv": b"Timestamp,Close\n"}
    for name, data in blobs.items():
        (tmp_path / name).write_bytes(data)
    got = {r.path.rsplit("/", 1)[-1]: (r.length, r.sha256) for r in files.file_checksums(spark, str(tmp_path)).collect()}
    assert got == {n: (len(d), hashlib.sha256(d).hexdigest()) for n, d in blobs.items()}


def test_select_prices_projects_and_converts(spark):
    df = spark.createDataFrame([(1483228800.0, float("nan"), 9.0, "x")], "Timestamp double, Close double, Open double, s string")
    out = bars.select_prices(df).collect()
    assert out[0].ts == dt.datetime(2017, 1, 1) and out[0].close is None and len(out[0]) == 2


def test_scale_conf_sizes_partitions_from_input():
    from candlewick.session import PARTITION_BYTES, scale_conf

    big = scale_conf(100 * (1 << 40), cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // PARTITION_BYTES
    assert big["spark.sql.shuffle.partitions"] == big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    assert big["spark.sql.files.maxPartitionBytes"] == str(PARTITION_BYTES)
    small = scale_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert scale_conf(PARTITION_BYTES + 1, cores=1)["spark.sql.shuffle.partitions"] == "3"
    with pytest.raises(ValueError):
        scale_conf(1, cores=0)


def test_price_jobs_scan_only_the_columns_they_use(spark, data_root):
    import os

    from candlewick.plans import prices

    plan = prices.valid_bars(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 1
    read = scans[0].split("[", 1)[1].split("]", 1)[0]
    names = {c.split("#")[0] for c in read.split(",")}
    assert names == {"venue", "symbol", "epoch_s", "close", "seq", "received_at"}
