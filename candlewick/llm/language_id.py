"""Language identification by unigram piece models summed over all segmentations.

Each language is a table of piece probabilities over one fixed public vocabulary. The likelihood of
a text under a language is the sum over every way to cut the text into pieces, which a forward
pass over the piece lattice gives without listing them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from candlewick.llm.pieces import Lattice, Vocabulary, chunks, sections, units_of
from candlewick.llm.segmentation import encode

UNDETERMINED = "und"
# Share of words taken to be of any language. It bounds what one foreign word counts against a language, so
# that a text with a foreign passage goes by its larger part.
FOREIGN = 0.1
LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """``weights[i, p]`` is the probability of piece ``p`` in ``languages[i]``."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    weights: np.ndarray


def fit(labelled: DataFrame, vocabulary: Vocabulary, text: str = "text", label: str = "lang",
        documents_per_language: int = 2000, max_languages: int = 1000, prior_pieces: float = 2000.0) -> LanguageModel:
    """Learn piece probabilities from labelled texts; rows without text or label are left out.

    Learns from about ``documents_per_language`` whole texts of each language, chosen by a hash of
    the text, or all if there are fewer. Pieces are counted in one sampled segmentation per
    text, and the vocabulary's prior counts as ``prior_pieces`` further pieces. What reaches the
    driver is bounded by languages times vocabulary; more than ``max_languages`` labels are an error.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(label).alias("lang")).where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).limit(max_languages + 1).collect()}
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    languages = tuple(sorted(sizes))
    weights = np.tile(vocabulary.prior * prior_pieces, (len(languages), 1))
    if not languages:
        return LanguageModel(vocabulary, languages, weights)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, documents_per_language / sizes[name])])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    counts = (encode(known.where(place < F.element_at(share, F.col("lang"))), vocabulary, key="text")
              .select("lang", F.explode("pieces").alias("piece")).groupBy("lang", "piece").count().toPandas())
    np.add.at(weights, (np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["piece"].to_numpy(int)), counts["count"].to_numpy(float))
    return LanguageModel(vocabulary, languages, weights / weights.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the likeliest language of each whole text and its posterior probability.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts if the model has
    no language. On a tie the first language in code point order wins. Only the text is
    looked at. Existing columns of the results' names are replaced.
    """
    kept = docs.drop(*{language, score} - {text})
    schema = StructType([*kept.schema.fields, StructField(language, StringType()), StructField(score, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(model.vocabulary.edges)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for a, b in chunks(texts):
                names, sure = classify(model, index, texts[a:b])
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(sure)], schema.names)

    return kept.mapInArrow(run, schema)


def classify(model: LanguageModel, index: pd.Index, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    likely = np.zeros((len(model.languages), len(texts)))
    for some in sections(texts):
        per_part, codes, distinct = units_of(some.parts)
        lattice = Lattice(model.vocabulary, index, distinct)
        text_of = np.repeat(some.text_of, per_part)
        own = np.array([lattice.forward(weights)[0] for weights in model.weights])
        any_language = np.logaddexp.reduce(own, axis=0) - np.log(len(own))
        mixed = np.logaddexp(own + np.log1p(-FOREIGN), any_language + np.log(FOREIGN))
        for i, score in enumerate(mixed):
            likely[i] += np.bincount(text_of, score[codes], len(texts))
    clear = np.array([bool(t and LETTER.search(t)) for t in texts], bool)
    best = likely.argmax(axis=0)
    sure = np.where(clear, 1.0 / np.exp(likely - likely.max(axis=0)).sum(axis=0), 0.0)
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, clear, strict=True)], sure
