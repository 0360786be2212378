"""Near-duplicate groups by SimHash fingerprints at a small bit distance.

Cut into two halves, fingerprints that differ in at most three bits differ in at most one bit on
one of the halves. Each half is indexed once per bit, with that bit blanked out: equal index
keys are candidates, and the full distance decides. Copies of a fingerprint are folded together
first, so the work follows the number of distinct fingerprints and not the sizes of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from candlewick.llm.common import shuffled, staged
from candlewick.llm.components import connected_components

HASH_SEED = 42
BITS = 64


def simhash(text: str | None, shingle: int, block: int = 100_000) -> int:
    """Majority bits of the hashes of all word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), block):
        bits = np.unpackbits(hashes[start:start + block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, fingerprint: str = "fingerprint") -> DataFrame:
    """Replace the text column by its SimHash as a signed 64-bit number; null texts count as empty.

    Letters A to Z are lower-cased; words are divided by ASCII white space; a text with fewer words
    than a shingle is one shingle.
    """
    kept = docs.drop(*{fingerprint} - {text})
    schema = StructType([*(f for f in kept.schema.fields if f.name != text), StructField(fingerprint, LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array((simhash(t.as_py(), shingle) for t in batch.column(text)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([text]).columns, values], schema.names)

    return kept.mapInArrow(run, schema)


def _runs(bits: list[int], distance: int) -> list[list[int]]:
    """As few runs of the bits as leave one run with at most one of ``distance`` differing bits."""
    return [run.tolist() for run in np.array_split(np.array(bits), distance // 2 + 1)]


def _mask(bits: list[int]) -> int:
    """The bits set in a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _one_blank(run: list[int]) -> list[int]:
    return [_mask([b for b in run if b != blank]) for blank in run]


def _key(mask: Column, value: Column) -> Column:
    return F.xxhash64(mask, value.bitwiseAND(mask))


def _verified(index: DataFrame, distance: int) -> DataFrame:
    """Pairs of different fingerprints that share an index key and are close enough."""
    a, b = index.select(F.col("fp").alias("a"), "key"), index.select(F.col("fp").alias("b"), "key")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return a.join(shuffled(b), (a.key == b.key) & near).select("a", "b")


def similar_pairs(distinct: DataFrame, distance: int = 3, crowded: int = 1000) -> DataFrame:
    """All pairs at most ``distance`` bits apart in a one-column table of distinct fingerprints.

    Returns columns ``a`` < ``b``. An index key that may hold more than ``crowded`` fingerprints is
    replaced by finer keys: it is joined with a key of the same kind over the remaining bits, as
    these too differ in at most ``distance`` bits. The bits that a finer key leaves open bound its
    rows whatever the size of the table, and no pair is lost.
    """
    runs = _runs(list(range(BITS)), distance)
    rest = [[m for run in _runs([b for b in range(BITS) if b not in own], distance) for m in _one_blank(run)] for own in runs]
    fps = distinct.toDF("fp")
    blanked = F.array(*[F.lit(_one_blank(run)) for run in runs])
    index = fps.select("fp", F.explode(F.transform(F.flatten(blanked), lambda m: _key(m, F.col("fp")))).alias("key"))

    whole = F.transform(F.lit([_mask(run) for run in runs]), lambda m, i: F.struct(i.alias("run"), F.col("fp").bitwiseAND(m).alias("value")))
    by_run = fps.select("fp", F.explode(whole).alias("r")).select("fp", "r.run", "r.value")
    crowds = (by_run.groupBy("run", "value").count().where(F.col("count") > crowded // 2)
              .select("run", "value", F.explode(F.element_at(blanked, F.col("run") + 1)).alias("mask"))
              .select("run", "mask", F.col("value").bitwiseAND(F.col("mask")).alias("value")).distinct())
    bit = F.element_at(F.lit([_mask(run) for run in runs]), F.col("run") + 1).bitwiseXOR(F.col("mask"))
    members = crowds.select("run", "mask", F.explode(F.array("value", F.col("value").bitwiseOR(bit))).alias("value"))
    finer = F.transform(F.element_at(F.array(*map(F.lit, rest)), F.col("run") + 1), lambda m: _key(m.bitwiseOR(F.col("mask")), F.col("fp")))
    dense = by_run.join(shuffled(members), ["run", "value"]).select("fp", F.explode(finer).alias("key"))

    sparse = index.join(shuffled(crowds.select(_key(F.col("mask"), F.col("value")).alias("key"))), "key", "left_anti")
    return _verified(sparse, distance).unionByName(_verified(dense, distance)).distinct()


def near_duplicate_groups(fingerprinted: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint",
                          component: str = "component_id", distance: int = 3, crowded: int = 1000) -> DataFrame:
    """Add the smallest key reachable over links of at most ``distance`` bits, the row's own included.

    Rows with equal fingerprints are linked. Null keys are passed over; a group with no other key
    has a null component. The input is read several times: pass a stored table.
    """
    rows = fingerprinted.drop(component)
    classes = staged(rows.groupBy(F.col(fingerprint).alias("node")).agg(F.min(key).alias("least")), "fingerprints")
    roots = connected_components(similar_pairs(classes.select("node"), distance, crowded))
    grouped = classes.join(shuffled(roots), "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    named = grouped.select("node", "root").join(shuffled(grouped.groupBy("root").agg(F.min("least").alias(component))), "root")
    return rows.join(shuffled(named.select(F.col("node").alias(fingerprint), component)), fingerprint, "left").select(*rows.columns, component)
