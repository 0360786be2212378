"""What each stage of the corpus pipeline returns on a small table, with columns named like its operators' results."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from candlewick.llm.segmentation import decode

# Extra columns whose names the stages' operators use for their own results.
CLASHING = ["kept", "n_words", "lines_removed", "size", "copies", "component_id", "fingerprint", "host_fail_rate", "target"]
GOOD = "\n".join(f"Line {i} tells of thing {i * 7} and of place {i * 13} here." for i in range(8))
OTHER = "Some wholly different words stand in this text, which nobody else has ever written down before."


@pytest.fixture
def docs(spark):
    rows = [(1, GOOD, "a"), (2, GOOD + "\nnew end", "a"), (3, OTHER, "b"), (4, OTHER, None), (5, "too short", "b"), (6, None, "a"), (7, "", "b"), (3, OTHER, "b")]
    rows = [(i, t, "en", s, len(t or ""), *[f"{c}{n}" for c in CLASHING]) for n, (i, t, s) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING))


def result(stage, spark, docs):
    """The stage's rows as (id, text), after checking that other columns kept their values."""
    out = stage(spark, docs, "")
    assert out.columns == docs.columns and out.select(*CLASHING).exceptAll(docs.select(*CLASHING).distinct().crossJoin(spark.range(2)).drop("id")).count() == 0
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


def test_documents_of_near_duplicate_groups_are_not_broadcast(spark, docs, capsys):
    pipeline.simhash_dedup(spark, docs, "").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_quality_rules_drop_short_texts(spark, docs):
    assert result(pipeline.quality_rules, spark, docs) == sorted([(1, GOOD), (2, GOOD + "\nnew end"), (3, OTHER), (3, OTHER), (4, OTHER)], key=repr)


def test_line_dedup_keeps_every_document(spark, docs):
    got = result(pipeline.line_dedup, spark, docs)
    assert got == sorted([(1, GOOD), (2, "new end"), (3, OTHER), (3, OTHER), (4, ""), (5, "too short"), (6, None), (7, "")], key=repr)
    changed = pipeline.line_dedup(spark, docs, "").where(F.coalesce("n_chars", F.lit(0)) != F.length(F.coalesce("text", F.lit(""))))
    assert changed.count() == 0


def test_near_duplicates_leave_one_document(spark, docs):
    assert result(pipeline.simhash_dedup, spark, docs) in (
        [(1, GOOD), (3, OTHER), (5, "too short"), (6, None)], sorted([(1, GOOD), (2, GOOD + "\nnew end"), (3, OTHER), (5, "too short"), (6, None)], key=repr))


def test_mixing_takes_documents_with_words(spark, docs):
    got = result(pipeline.source_mixing, spark, docs)
    assert got and all(text for _, text in got)
    # Source a may take twice its words, which leaves the other two their full double as well or less.
    before = {r.doc_id: r.text for r in docs.collect()}
    assert all(got.count((i, text)) <= 2 * (2 if i == 3 else 1) and before[i] == text for i, text in got)
    words = lambda texts: sum(len((t or "").split()) for t in texts)
    assert words(t for _, t in got) == pytest.approx(1.5 * words(r.text for r in docs.collect()), rel=0.3)


def test_pieces_replace_the_text(spark, docs, vocabulary):
    out = pipeline.sentencepiece(spark, docs.withColumn("pieces", F.lit("mine")), "")
    assert set(out.columns) == {*docs.columns, "pieces"} - {"text"}
    back = decode(out, vocabulary).select("doc_id", "text")
    assert back.exceptAll(docs.select("doc_id", "text")).count() == 0 and back.count() == docs.count()


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
