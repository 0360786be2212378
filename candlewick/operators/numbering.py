"""Consecutive numbers for series, by which they can be compared in groups of a fixed size."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.tables import new_table_folder, stored


def numbered(rows: DataFrame, keys: Sequence[str], group: int) -> DataFrame:
    """One row per key with ``id``, from 0 in the keys' order, and ``part``, which ``group`` neighbours share.

    The numbers are stored at once, as a job needs them in several places and the rows may be many.
    """
    ids = rows.select(*keys).distinct().withColumn("id", F.row_number().over(Window.orderBy(*keys)) - 1)
    return stored(ids.withColumn("part", F.floor(F.col("id") / group).cast("int")), new_table_folder(rows.sparkSession, "series_numbers"))


def every_part(ids: DataFrame) -> Column:
    """An array of all values of ``part``; null if there are none."""
    return F.sequence(F.lit(0), ids.select(F.max("part")).scalar())
