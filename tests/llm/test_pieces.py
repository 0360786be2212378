import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.llm.language_id import fit, identify
from candlewick.llm.pieces import LONGEST_RUN, Lattice, chunks, sections
from candlewick.llm.segmentation import decode, encode, sample_pieces
from tests.llm.conftest import ODD_TEXTS


def all_cuts(vocabulary, text):
    """Every way to cut a short text into pieces, with its weight."""
    ids = {s.decode(): i for i, s in enumerate(vocabulary.spelled) if vocabulary.prior[i] > 0}
    if not text:
        return {(): 1.0}
    found = {}
    for n in range(1, len(text) + 1):
        if text[:n] in ids:
            i = ids[text[:n]]
            found |= {(i, *rest): vocabulary.prior[i] * w for rest, w in all_cuts(vocabulary, text[n:]).items()}
    return found


def test_forward_sum_equals_enumeration(vocabulary):
    units = [" there", "ation", " a", " unbelieve", "  two"]
    scores, _ = Lattice(vocabulary, pd.Index(vocabulary.edges), units).forward(vocabulary.prior)
    for unit, score in zip(units, scores, strict=True):
        assert math.isclose(math.exp(score), sum(all_cuts(vocabulary, unit).values()), rel_tol=1e-9)


def test_samples_follow_the_weights(vocabulary):
    n, weights = 20_000, all_cuts(vocabulary, " there")
    seeds = np.array([random.Random(i).getrandbits(64) for i in range(n)], np.uint64)
    ids, sizes = sample_pieces(vocabulary, pd.Index(vocabulary.edges), vocabulary.prior, ["there"] * n, seeds)
    ends = np.cumsum(sizes)
    drawn = pd.Series([tuple(ids[e - s:e].tolist()) for s, e in zip(sizes, ends, strict=True)]).value_counts(normalize=True)
    total = sum(weights.values())
    for cut, weight in weights.items():
        assert abs(drawn.get(cut, 0.0) - weight / total) < 0.015


def test_encoding_is_lossless_and_reproducible(spark, odd_docs, vocabulary):
    encoded = encode(odd_docs, vocabulary)
    back = decode(encoded.withColumnRenamed("text", "before"), vocabulary)
    assert back.where(~F.col("text").eqNullSafe(F.col("before"))).count() == 0
    assert back.where("(before is null) != (pieces is null) or (before = '' and size(pieces) > 0)").count() == 0
    rows = lambda df: sorted(map(repr, df.select("doc_id", "text", "pieces").collect()))
    assert rows(encoded) == rows(encode(odd_docs.repartition(5), vocabulary))
    assert rows(encoded) != rows(encode(odd_docs, vocabulary, seed=1))
    assert encode(odd_docs.limit(0), vocabulary).count() == 0


def test_public_library_decodes_the_pieces(vocabulary):
    import os

    from sentencepiece import SentencePieceProcessor

    text = "Sampling pieces, ▁ included:\n  漢字 🙂"
    ids, _ = sample_pieces(vocabulary, pd.Index(vocabulary.edges), vocabulary.prior, [text], np.array([5], np.uint64))
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert model.decode(ids.tolist()).replace("▁", " ") == text.replace("▁", " ")


@pytest.mark.parametrize("limit", [1, 3, 40, 5000])
def test_long_texts_are_cut_without_a_trace(vocabulary, limit):
    index, seeds = pd.Index(vocabulary.edges), np.arange(len(ODD_TEXTS), dtype=np.uint64)
    parts = [[(i, p, part) for i, p, part in zip(some.text_of, some.places, some.parts)] for some in sections(ODD_TEXTS, limit)]
    for i, text in enumerate(ODD_TEXTS):
        assert "".join(part for group in parts for j, _, part in group if i == j) == (" " + text if text else "")
    whole = sample_pieces(vocabulary, index, vocabulary.prior, ODD_TEXTS, seeds)
    cut = sample_pieces(vocabulary, index, vocabulary.prior, ODD_TEXTS, seeds, limit)
    assert all((a == b).all() for a, b in zip(whole, cut, strict=True))


def test_unbroken_runs_are_cut_into_units(vocabulary):
    text = "ab" * LONGEST_RUN + " " * (LONGEST_RUN + 5) + "\nend"
    ids, _ = sample_pieces(vocabulary, pd.Index(vocabulary.edges), vocabulary.prior, [text], np.array([5], np.uint64), limit=LONGEST_RUN)
    assert vocabulary.decode(ids.tolist()) == text


def test_chunks_cover_all_texts():
    texts = ["ab", None, "c" * 50, "", "d"]
    assert [i for a, b in chunks(texts, 3) for i in range(a, b)] == list(range(5))
    assert list(chunks([], 3)) == []


def test_language_of_held_out_texts(spark, data_root, vocabulary):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    model = fit(docs.where("doc_id % 4 != 2"), vocabulary)
    guessed = identify(docs.where("doc_id % 4 = 2").drop("source"), model)
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_rows(spark, odd_docs, vocabulary):
    learnt = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("chat", None)], "text string, lang string")
    model = fit(learnt, vocabulary)
    assert model.languages == ("de", "en")
    rows = identify(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        if not any(c.isalpha() for c in row.text or ""):
            assert (row.lang_pred, row.score) == ("und", 0.0)
        else:
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
    assert {r.lang_pred for r in identify(odd_docs, fit(learnt.limit(0), vocabulary)).collect()} == {"und"}
    assert identify(odd_docs.limit(0), model).count() == 0
