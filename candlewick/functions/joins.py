"""Joins of large per-row data with per-series lookup tables.

No broadcast hint is given. Spark broadcasts the lookup side when the optimizer's size estimate
is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution decides again with the
measured size once the lookup side has been computed; when it does not broadcast, it splits a
skewed partition of the large side instead (``spark.sql.adaptive.skewJoin.enabled``). That
size check costs no extra job, where counting the lookup side first would re-run everything it
is derived from.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def join_lookup(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join a lookup table onto ``big`` on same-named key columns, keeping ``big``'s keys."""
    return big.join(small, list(keys), how)
