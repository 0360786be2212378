"""Spark session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job here expects: UTC wall-clock arithmetic, adaptive execution for
# runtime partition coalescing and skew handling, and ANSI arithmetic so bad input fails loudly.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archive decoding sends whole files through Arrow, one file per row; keep batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Bytes a shuffle partition or scan split should hold: large enough that per-task overhead is
# small, small enough that a window sort over one partition stays in executor memory.
PARTITION_BYTES = 256 << 20


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Partition sizing for a job reading ``input_bytes`` of Parquet on ``cores`` task slots.

    The widest shuffles here (row numbering, series blocks, delivery resolution) move about the
    projected input once, so the initial shuffle partition count gives each partition about
    ``partition_bytes`` of it, and never fewer than three waves of tasks. Adaptive execution
    then merges partitions that come out small and splits skewed ones at run time, so the count
    is an upper bound, not a guess that must be right. Scan splits use the same size.
    """
    if input_bytes < 0 or cores < 1 or partition_bytes < 1:
        raise ValueError("input_bytes must be >= 0, cores and partition_bytes >= 1")
    partitions = max(3 * cores, -(-int(input_bytes) // int(partition_bytes)))
    size = str(int(partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * int(partition_bytes)),
    }


def build_session(master: str | None = None, app_name: str = "candlewick", conf: dict | None = None,
                  input_bytes: int | None = None, cores: int | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied; on a cluster leave ``master`` unset.

    Given ``input_bytes`` and ``cores`` (total task slots), partition sizes come from
    :func:`scale_conf`; explicit ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_conf(input_bytes, cores) if input_bytes is not None and cores is not None else {}
    for k, v in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage-cutting tables go under it, so they survive the loss
    of any executor. Raises when the setting is missing: a machine-local folder would not.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Shared folder for files a job writes as part of its result (exports, staged tables).

    :func:`checkpoint_root`; only a local session without that setting uses its warehouse folder instead.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    local = spark.sparkContext.master.startswith("local")
    value = spark.conf.get("spark.sql.warehouse.dir") if local and not named else checkpoint_root(spark)
    return value.removeprefix("file:").rstrip("/")
