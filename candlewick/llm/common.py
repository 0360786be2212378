"""Helpers shared by the text operators: words, row keys, free column names and staged tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """The words of a text in order; an empty array for null or blank texts."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != F.lit(""))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda is otherwise computed anew for each element of the array.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that the table does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def shuffled(df: DataFrame) -> DataFrame:
    """The table marked to be joined by sorting both sides, so that it never goes whole through the driver.

    Spark's estimate of a table's size leaves out the rows that an explode adds and how well files are
    compressed. It would broadcast a table far too large for that.
    """
    return df.hint("merge")


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to shared storage and read back, so that they are computed once.

    Files go to a new folder under ``spark.checkpoint.dir``; only a local session may leave that unset and
    uses its warehouse folder then. Losing an executor loses none of them. Whoever runs the job clears the folder later.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_root(spark: SparkSession) -> str:
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not value and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return (value or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
