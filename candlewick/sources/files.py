"""Generic file sources: headered CSV bound by column name, plain or xz-compressed, and
fingerprints of stored files."""

from __future__ import annotations

import io
import lzma
import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The decoder runs inside Python workers; shipping this module with the task closure means
# executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def csv_scan(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Headered CSV files as a table, each wanted column found by its header name and cast.

    Everything is read as text first, so a value like ``1483228800.0`` is never lost to a
    positional schema that expected an integer. columns maps header names to Spark types.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def file_checksums(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Path, stored byte length and lower-case hex SHA-256 of every file under ``path``.

    A map-only job over Spark's binary file source; each file is hashed inside one task, so the
    file count, not the total size, sets the parallelism (a single file is capped at 2 GiB).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select("path", F.col("length").cast("bigint").alias("length"), F.sha2("content", 256).alias("sha256"))


def _file_text(path: str, content: bytes) -> str:
    raw = lzma.decompress(content) if path.endswith(".xz") else bytes(content)
    return raw.decode("utf-8")


def _split_files(names: list[str]):
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    text = _file_text(path, content)
                except (lzma.LZMAError, EOFError, UnicodeDecodeError) as err:
                    raise ValueError(f"{path} is not a complete xz or UTF-8 text file: {err}") from err
                try:
                    cells = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, na_filter=False,
                                        index_col=False, skip_blank_lines=True)
                except (pd.errors.ParserError, pd.errors.EmptyDataError) as err:
                    raise ValueError(f"{path} is not a headered CSV file: {err}") from err
                missing = [c for c in names if c not in cells.columns]
                if missing:
                    raise ValueError(f"{path} lacks columns {missing}")
                out = cells[names].copy()
                out.insert(0, "line", range(len(out)))
                out.insert(0, "path", path)
                yield out
    return split


def compressed_csv_scan(spark: SparkSession, path: str, columns: dict[str, str], glob: str | None = None) -> DataFrame:
    """Headered CSV files under ``path``, xz-compressed (``.xz``) or plain, as one table.

    Spark's CSV reader has no xz codec, so the binary file source hands each file to a
    ``mapInPandas`` task that decompresses it with the standard library and splits it by
    header name. Files are spread over tasks by size, so many files decode in parallel and none
    passes through the driver; a single file is capped at 2 GiB by the binary source. Every
    cell is read as text and cast afterwards, as in :func:`csv_scan`; an empty cell becomes
    NULL. Adds ``path`` and ``line`` (0-based data line in the file). A truncated, non-text or
    malformed file, or one missing a wanted column, fails the job with the file's name.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "content")
    names = list(columns)
    schema = StructType([StructField("path", StringType()), StructField("line", LongType()),
                         *[StructField(c, StringType()) for c in names]])
    text = files.mapInPandas(_split_files(names), schema)
    return text.select("path", "line", *[F.when(F.trim(F.col(c)) != "", F.trim(F.col(c))).cast(t).alias(c)
                                         for c, t in columns.items()])
