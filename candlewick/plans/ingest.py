"""Keeping the clean bar table current from the raw feed, batch by arrival batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import output_root
from candlewick.sources import bar_table
from candlewick.sources.tables import BAR_FEED, read_table


def upsert_bars_by_arrival(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge each hour of received feed rows into the clean bar table and return the table.

    A fresh table under the shared output folder is used unless ``table`` names one; with an
    existing table, only batches from its last stored hour on are applied.
    """
    import uuid

    table = table or f"{output_root(spark)}/candlewick-tables/clean_bars/{uuid.uuid4().hex}"
    bar_table.apply_arrivals(spark, read_table(spark, data_dir, BAR_FEED), table)
    return bar_table.read_current(spark, table)
