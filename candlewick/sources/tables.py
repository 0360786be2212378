"""Reading the market-data tables stored as Parquet, one folder per dataset."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import output_root

BAR_FEED = "bar_feed"
INSTRUMENTS = "instruments"
SIGNAL_FEED = "signal_feed"
CSV_ARCHIVES = "csv_archives"
STRATEGY_PARAMS = "strategy_params"
PRICE_HISTORY = "price_history"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan; Catalyst pushes filters and column pruning into it."""
    return spark.read.parquet(table_path(data_dir, name))


def new_table_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's table under the shared output root."""
    return f"{output_root(spark)}/candlewick-tables/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """The rows written as Parquet to a folder that doesn't exist yet, and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
