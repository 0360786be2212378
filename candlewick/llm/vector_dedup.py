"""Near-duplicate vectors by random-hyperplane hashing, exact cosines and connected components.

The signs of a vector's products with random directions are its key in a table. Vectors at a small angle
share most signs, so they meet under an equal key in at least one of several tables with near certainty.
Within a key all cosines are computed exactly. A key's vectors yield one row each, their links counted and
joined to one vector of their group, and never one row per pair. Equal vectors are folded together first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import free_name, staged
from candlewick.llm.components import connected_components

# Vectors under one key on average, and at most in one of the parts that a crowded key is cut into.
KEY_ROWS = 1024
PART_ROWS = 2048
LEAST_BITS = 4


def table_plan(vectors: int, cosine: float, miss: float) -> tuple[int, int]:
    """Signs per key and number of tables, so that a pair exactly at ``cosine`` is missed with chance ``miss``.

    Keys get one sign more each time the vectors double, which keeps the number under one key alike.
    """
    bits = max(LEAST_BITS, round(math.log2(max(vectors, 1) / KEY_ROWS)))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - meet))


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: components that are all finite numbers and not all 0."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_keys(rows: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """Each row's key in every table; the directions depend on the seed and the rows' length alone."""
    directions = np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1], bits * tables))
    signs = (rows @ directions > 0).reshape(len(rows), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def close_pairs(rows: np.ndarray, others: np.ndarray, cosine: float, step: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs with at least that cosine, a few rows at a time."""
    for start in range(0, len(rows), step):
        a, b = np.nonzero(rows[start:start + step] @ others.T >= cosine)
        yield a + start, b


def lowest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the lowest place that the links lead to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            return root


def _links_of_key(group: pa.Table, cosine: float) -> pa.Table:
    """Links of the vectors under one key, or between two parts of it, that no earlier table finds."""
    part = group["part"].to_numpy()
    low, high = int(group["low"][0].as_py()), int(group["high"][0].as_py())
    table = int(group["table"][0].as_py())
    rows, copies = unit_rows(group["vector"].combine_chunks()), group["copies"].to_numpy()
    keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    mine, theirs = np.flatnonzero(part == low), np.flatnonzero(part == high)
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for a, b in close_pairs(rows[mine], rows[theirs], cosine):
        a, b = mine[a], theirs[b]
        new = a != b
        for earlier in range(table):
            new &= keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        if low != high:
            np.add.at(links, b, copies[a])
        at = lowest_linked(len(rows), np.concatenate([a, root]), np.concatenate([b, np.arange(len(rows))]))
        root = at
    linked = np.flatnonzero(links)
    node = group["node"].combine_chunks()
    return pa.table({"node": node.take(pa.array(linked)), "other": node.take(pa.array(root[linked])), "links": links[linked]})


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                           miss: float = 0.002, seed: int = 0) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each row, links being pairs with at least that cosine.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest key reachable by links,
    the row's own included, and ``kept`` tells whether that is the row's own. A pair exactly at ``cosine`` is missed
    with chance ``miss``, a closer one more rarely, and equal vectors never. Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing; neither do vectors of different lengths. Rows with
    equal keys are rows of their own. Input columns with the name of a result are replaced.
    """
    names = [c for c in vectors.columns if c.lower() not in {"n_links", "component_id", "kept"}]
    same = free_name(vectors, "same")
    # Two hashes of the vector stand for it: 128 bits tell any number of vectors apart.
    value = F.when(comparable(F.col(vector)), F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit("b"), vector).alias("b")))
    rows = vectors.select(*names, value.alias(same))
    # The smallest key comes first in a node, so that the smallest node of a component holds it; null keys come last.
    node = F.struct(F.min(key).isNull().alias("unnamed"), F.min(key).alias("key"), F.col(same).alias("same"))
    distinct = staged(rows.where(F.col(same).isNotNull()).groupBy(same).agg(
        node.alias("node"), F.count("*").alias("copies"), F.any_value(vector).alias("vector")).drop(same), "vectors")

    bits, tables = table_plan(distinct.count(), cosine, miss)
    hashed = distinct.select("*", F.size("vector").alias("length"))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                keys = sign_keys(unit_rows(part.column("vector")), bits, tables, seed)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.FixedSizeListArray.from_arrays(keys.ravel(), tables).cast(pa.list_(pa.int64()))],
                                                 [*part.schema.names, "keys"])

    node_type = distinct.schema["node"].dataType.simpleString()
    hashed = staged(hashed.mapInArrow(hash_batches, f"node {node_type}, copies long, vector {distinct.schema['vector'].dataType.simpleString()}, "
                                                    "length int, keys array<long>"), "signs")
    place = ["length", "table", "key"]
    placed = hashed.select("*", F.posexplode("keys").alias("table", "key"))
    crowded = placed.groupBy(*place).count().where(F.col("count") > PART_ROWS).select(*place, F.ceil(F.col("count") / PART_ROWS).alias("parts"))
    # A crowded key is cut into parts, and each pair of parts is compared on its own.
    parts = F.coalesce("parts", F.lit(1))
    cut = placed.join(crowded, place, "left").withColumn("part", F.pmod(F.xxhash64("node"), parts)).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    cut = cut.withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with")).drop("with", "parts")
    found = staged(cut.groupBy(*place, "low", "high").applyInArrow(
        lambda group: _links_of_key(group, cosine), f"node {node_type}, other {node_type}, links long"), "vector_links")

    components = connected_components(found.select("node", "other"))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = (distinct.select("node", "copies").join(linked, "node", "left").where("links is not null or copies > 1")
             .join(components, "node", "left")
             .select(F.col("node.same").alias(same), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node")["key"].alias("component_id"), F.lit(True).alias("known")))
    own = F.when(F.col("known"), F.col("component_id")).otherwise(F.col(key))
    return rows.join(facts, same, "left").select(*names, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
                                                 own.eqNullSafe(F.col(key)).alias("kept"))
