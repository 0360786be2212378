"""Resampling documents towards the word use of a target collection.

Words and pairs of words are hashed to buckets. A bucket's gain is the log of how much more often the target
uses it than the documents do, and a document's weight is its features' mean gain. Adding a random number
drawn from a Gumbel distribution to each weight and taking the highest sums draws documents without
replacement, in proportion to the exponentials of their weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewick.llm.common import free_name, staged

# Lower-cases A to Z and blanks what isn't part of a word: all of ASCII but letters and digits.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BLOCK_BYTES = 1 << 20
RESULTS = {"n_features", "weight", "n_words", "score", "rank"}


def blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Consecutive pieces of a text that end at a blank, so that a long text is never split into words at once."""
    start = 0
    while len(text) - start > size:
        end = text.find(b" ", start + size)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def feature_hashes(text: bytes, longest: int = 2, size: int = BLOCK_BYTES) -> Iterator[list[int]]:
    """CRC-32 of each run of 1 to ``longest`` words, joined by blanks; the first list of each block holds the words.

    A run's checksum goes on from that of the run without its last word.
    """
    before: list[bytes] = []
    for block in blocks(text.translate(WORD_BYTES), size):
        own = block.split()
        if not own:
            continue
        words = before + own
        runs = list(map(crc32, words))
        yield runs[len(before):]
        for n in range(1, longest):
            runs = list(map(crc32, words[n:], map(crc32, repeat(b" "), runs)))
            # Runs that lie in the words before this block are counted already.
            yield runs[max(len(before) - n, 0):]
        before = words[max(len(words) - longest + 1, 0):]


def bucket_counts(docs: DataFrame, text: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one sum per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                for hashes in feature_hashes(value.as_py() or b"", longest):
                    counts.update((np.array(hashes, np.int64) % buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])

    sums = docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of its share in the target over that in the documents, rounded down.

    Every bucket counts as seen once more than it was, so that none has a share of 0.
    """
    more = lambda counts: float(int(counts.sum()) + len(counts))
    return np.array([math.floor(1000 * math.log((t + 1) * more(own) / ((s + 1) * more(target)))) for s, t in zip(own.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str, longest: int) -> DataFrame:
    """Replace the text column by ``n_features``, ``weight`` and the number of white-space free ``n_words``."""
    results = ["n_features", "weight", "n_words"]
    schema = StructType([*(f for f in docs.schema.fields if f.name != text), *(StructField(c, LongType()) for c in results)])

    def measured(value: bytes) -> tuple[int, int, int]:
        features = words = total = 0
        for i, hashes in enumerate(feature_hashes(value, longest)):
            features += len(hashes)
            words += len(hashes) if i % longest == 0 else 0
            total += int(gains[np.array(hashes, np.int64) % len(gains)].sum())
        return features, total // features if features else 0, words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measured(value.as_py() or b"") for value in batch.column(text).cast(pa.binary())]
            columns = np.array(found, np.int64).reshape(-1, len(results)).T
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([text]).columns, *map(pa.array, columns)], schema.names)

    return docs.mapInArrow(run, schema)


def gumbel(key: Column, seed: int) -> Column:
    """A random number in thousandths from a Gumbel distribution, fixed by seed and key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample_towards(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 25, least_words: int = 20,
                     buckets: int = 10_000, longest: int = 2, seed: int = 7) -> DataFrame:
    """Weigh all documents by their likeness to the target's texts and rank those drawn.

    Replaces the text column by ``n_features`` (runs of 1 to ``longest`` words), ``weight``, ``score`` and ``rank``. Of the
    documents with ``least_words`` or more words, ``percent`` percent with the highest scores are drawn, rounded down;
    equal scores go by the smaller key, a null key first. The others have a null rank. Texts that are null or hold no word have no
    features and weight 0. An empty target or table is no special case. Columns with the name of a result are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, text, buckets, longest))
    kept = docs.drop(*(c for c in docs.columns if c.lower() in RESULTS - {text.lower()}))
    scored = staged(weigh(kept, gains, text, longest).withColumn("score", F.col("weight") + gumbel(F.col(key), seed)), "scored")

    # Scores are whole numbers in a narrow range, so counts by score say where the draw ends and what rank each score starts at.
    open_to_draw = F.col("n_words") >= least_words
    counts = scored.where(open_to_draw).groupBy("score").count()
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.withColumn("above", F.coalesce(F.sum("count").over(above), F.lit(0))).withColumn(
        "drawn", F.floor(F.sum("count").over(Window.partitionBy(F.lit(0))) * percent / 100))
    places = places.where("above < drawn").drop("count").withColumnRenamed("score", "score_").withColumn("open", F.lit(True))
    ranked = scored.join(places, (F.col("score") == F.col("score_")) & open_to_draw, "left")
    # Random numbers spread the rows of any one weight over thousands of scores, so no score holds many of them.
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score", "open").orderBy(key))
    return ranked.withColumn("rank", F.when(rank <= F.col("drawn"), rank)).drop("n_words", "score_", "above", "drawn", "open")
