"""Sampled SentencePiece segmentations and their lossless decoding.

Each text is cut into vocabulary pieces at random, in proportion to the weight of the whole
segmentation: sums over the piece lattice run forward, then pieces are drawn from the end backward.
Random numbers depend on the row's key, the seed and the place in the text alone, so a row always
gets the same pieces, however the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from candlewick.llm.common import free_name
from candlewick.llm.pieces import BYTES, CHUNK_CHARS, NONE, Lattice, Vocabulary, chunks, sections, units_of


def uniform(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) from a mixing function of seed and place (SplitMix64)."""
    x = seeds + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(41)).astype(np.float32) * np.float32(2**-23)


def sample_pieces(vocabulary: Vocabulary, index: pd.Index, weights: np.ndarray, texts: Sequence[str | None],
                  seeds: np.ndarray, limit: int = CHUNK_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and the number of ids of each text.

    A text of over ``limit`` characters is handled part by part. The pieces don't depend on the parts.
    """
    ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    for some in sections(texts, limit):
        own, widths = _sample_parts(vocabulary, index, weights, some.parts, seeds[some.text_of], some.places)
        ids.append(own)
        np.add.at(sizes, some.text_of, widths)
    return np.concatenate(ids), sizes


def _sample_parts(vocabulary: Vocabulary, index: pd.Index, weights: np.ndarray, parts: list[str], seeds: np.ndarray,
                  places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    per_part, codes, distinct = units_of(parts)
    lattice = Lattice(vocabulary, index, distinct)
    _, chance = lattice.forward(weights, choices=True)

    sizes = lattice.lengths[codes]
    end = np.cumsum(sizes) - 1
    part_of = np.repeat(np.arange(len(parts)), per_part)
    lengths = np.bincount(part_of, sizes, len(parts)).astype(np.int64)
    start = np.cumsum(lengths) - lengths
    offset = places - start
    drawn = np.full(int(lengths.sum()), NONE, np.int32)
    row, place = lattice.rank[codes], sizes - 1
    while len(end):
        at = lattice.first[place] + row
        ways = chance[at]
        back = (ways > uniform(seeds[part_of], end + offset[part_of])[:, None]).argmax(axis=1)
        drawn[end] = lattice.ids[at, back]
        more = place > back
        end, place, row, part_of = (end - back - 1)[more], (place - back - 1)[more], row[more], part_of[more]

    width = (drawn != NONE).astype(np.int64)
    spelled = np.flatnonzero(drawn == BYTES)
    if len(spelled):
        whole = "".join(parts)
        as_bytes = [whole[i].encode() for i in spelled]
        width[spelled] = [len(b) for b in as_bytes]
        ids = np.repeat(drawn, width)
        ids[ids == BYTES] = vocabulary.byte_ids[np.frombuffer(b"".join(as_bytes), np.uint8)]
    else:
        ids = drawn[drawn != NONE]
    upto = np.concatenate([[0], np.cumsum(width)])
    return ids, upto[start + lengths] - upto[start]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", key: str = "doc_id",
           pieces: str = "pieces", seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Add ``pieces``: the ids of one sampled segmentation of each whole text.

    ``sharpness`` is an exponent on piece weights; large values favour the likeliest
    segmentation. A null text has null pieces and an empty text none. Rows with equal key and text
    get equal pieces; null is a key like any other. An existing column of the result's name is replaced.
    """
    weights = vocabulary.prior ** sharpness
    row_seed = free_name(docs, "row_seed")
    keyed = docs.drop(pieces).withColumn(row_seed, F.xxhash64(F.lit(seed), F.col(key)))
    schema = StructType([*docs.drop(pieces).schema.fields, StructField(pieces, ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(vocabulary.edges)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            seeds = batch.column(row_seed).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            kept = batch.drop_columns([row_seed])
            for a, b in chunks(texts):
                ids, sizes = sample_pieces(vocabulary, index, weights, texts[a:b], seeds[a:b])
                missing = np.array([t is None for t in texts[a:b]] + [False])
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), mask=missing)
                column = pa.ListArray.from_arrays(offsets, pa.array(ids))
                part = kept.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, pieces])

    return keyed.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Add ``text``: the exact text that the piece ids spell; null for null ids."""
    schema = StructType([*encoded.drop(text).schema.fields, StructField(text, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [vocabulary.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column(pieces)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return encoded.drop(text).mapInArrow(run, schema)
