import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.line_dedup import remove_repeated_lines
from candlewick.llm.minhash import fingerprint, likeness
from candlewick.llm.mixing import fit_budget, mix_sources
from candlewick.llm.simhash import fingerprints, near_duplicate_groups, similar_pairs, simhash

LONG = "bigint"


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("distance, crowded", [(3, 1000), (3, 2), (5, 3), (1, 1000)])
def test_pairs_equal_brute_force(spark, distance, crowded):
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(6)]
    values = sorted({signed(c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4)))) for c in centres for _ in range(60)})
    got = similar_pairs(spark.createDataFrame([(v,) for v in values], "v long"), distance, crowded).collect()
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert sorted((r.a, r.b) for r in got) == [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if apart(a, b) <= distance]


def test_no_table_of_links_is_broadcast(spark, capsys):
    values = spark.createDataFrame([(i, i << 8 * i) for i in range(7)], "doc_id long, fingerprint long")
    for result in (similar_pairs(values.select("fingerprint")), near_duplicate_groups(values), connected_components(values)):
        result.explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_simhash_of_a_long_text_is_summed_in_blocks():
    text = " ".join(str(i % 977) for i in range(5000))
    assert simhash(text, 3, block=7) == simhash(text, 3) and simhash(text.upper() + " A", 3) == simhash(text + " a", 3)


def test_near_duplicate_groups_of_odd_rows(spark, odd_docs):
    rows = near_duplicate_groups(fingerprints(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.fingerprint == 0} == {-1}
    assert near_duplicate_groups(fingerprints(odd_docs.limit(0))).count() == 0


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 50)], [(5, 4), (4, 5), (7, 7), (9, 8)],
    [(random.Random(i).randint(0, 90), random.Random(-i).randint(0, 90)) for i in range(1, 60)], []])
def test_components_equal_a_plain_search(spark, links):
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in root.items() if any(a != b and x in (a, b) for a, b in links)}


def test_later_passages_go_and_first_ones_stay(spark):
    docs = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "b\n\nc \nd\nq"), (4, "a\nb"), (5, None), (6, ""), (7, "k\nk\nk\nk\nk"), (None, "x\ny\nz"), (8, "x\ny\nz"), (9, "a\nb\nc"), (9, "a\nb\nc")]
    got = sorted(((r.doc_id or 0, r.text, r.lines_removed) for r in remove_repeated_lines(spark.createDataFrame(docs, f"doc_id {LONG}, text string")).collect()), key=repr)
    want = [(1, "a\nb\nc\nd", 0), (2, "x\ny", 4), (3, "q", 3), (4, "a\nb", 0), (5, None, 0), (6, "", 0), (7, "k", 4), (0, "x\ny\nz", 0), (8, "", 3), (9, "", 3), (9, "", 3)]
    assert got == sorted(want, key=repr)


def test_later_copies_of_short_texts_go(spark):
    docs = [(1, "a"), (2, "a "), (3, "a\nb"), (4, "a\n\nb\n"), (5, "a\nb\nc"), (6, "b"), (7, ""), (8, ""), (9, " \n"), (10, None), (11, None), (12, "b\na")]
    rows = remove_repeated_lines(spark.createDataFrame(docs, f"doc_id {LONG}, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in rows} == {i: (t, 0) for i, t in docs} | {2: ("", 1), 4: ("", 2)}


def test_line_removal_equals_a_walk_over_the_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    seen, cut = set(), 0
    for doc_id, text in sorted(docs.collect()):
        lines = re.split(r"\n(?=[^\n]*[^\x20\x09-\x0D])", text)
        drop = set()
        if len(lines) < 3 and text.strip(" \t\n\x0b\x0c\r"):
            whole = (tuple(x.strip(" \t\n\x0b\x0c\r") for x in lines),)
            drop |= set(range(len(lines))) if whole in seen else set()
            seen.add(whole)
        for i in range(len(lines) - 2):
            window = tuple(x.strip(" \t\n\x0b\x0c\r") for x in lines[i:i + 3])
            drop |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        cut += len(drop)
        assert got[doc_id] == "\n".join(x for i, x in enumerate(lines) if i not in drop)
    assert cut


def test_fingerprints_estimate_shingle_similarity(spark):
    draw = random.Random(1)
    words = [str(draw.randint(0, 10**6)) for _ in range(900)]
    rows = [(" ".join(words[:n]), " ".join(words[k:n + k])) for n in (8, 40, 300, 800) for k in (0, 2, 20)]
    errors = []
    for r in spark.createDataFrame(rows, "a string, b string").withColumn("near", likeness(fingerprint("a"), fingerprint("b"))).collect():
        a, b = ({tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in (r.a, r.b))
        errors.append(r.near - len(a & b) / len(a | b))
        assert r.a != r.b or r.near == 1
    assert np.abs(errors).max() < 0.2 and np.sqrt(np.mean(np.square(errors))) < 0.06


def test_fingerprints_of_odd_rows(spark, odd_docs):
    rows = odd_docs.select("text", fingerprint("text").alias("f")).collect()
    for r in rows:
        assert len(r.f) == (256 if (r.text or "").split() else 0)
    blank = spark.createDataFrame([("", None, "a b")], "a string, b string, c string").select(*[fingerprint(c).alias(c) for c in "abc"])
    assert tuple(blank.select(likeness("a", "b"), likeness("a", "c"), likeness("c", "c")).first()) == (1.0, 0.0, 1.0)


def test_budgets_are_met_to_within_the_longest_document():
    draw = random.Random(2)
    for _ in range(40):
        sizes = np.array(sorted(draw.sample(range(2, 60), 5)))
        counts = np.array([draw.randint(0, 4) for _ in sizes])
        sums = {0}
        for s, n in zip(sizes, counts, strict=True):
            sums = {x + k * int(s) for x in sums for k in range(n + 1)}
        budget = draw.randint(0, int((sizes * counts).sum()))
        taken = fit_budget(sizes, counts, budget)
        got = int((taken * sizes).sum())
        assert (taken >= 0).all() and (taken <= counts).all() and got <= budget
        assert got in sums and budget - got <= sizes.max()


def test_mix_of_odd_rows_and_a_hot_length(spark, odd_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.count() == odd_docs.count() and mixed.where("size = 0 and copies > 0").count() == 0
    assert mix_sources(odd_docs.limit(0)).count() == 0
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("source"),
                                    F.when(F.col("id") % 10 > 0, "one two three").otherwise(F.repeat(F.lit("w "), F.col("id").cast("int"))).alias("text"))
    rows = mix_sources(docs, weights=(1, 1))
    for r in rows.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) < 4 and r.most <= 2
    again = mix_sources(docs.repartition(7), weights=(1, 1))
    assert rows.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).count() == 0
