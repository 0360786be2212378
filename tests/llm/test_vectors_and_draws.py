"""Vector groups, the filter audit and importance resampling, against plain Python on small tables."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from candlewick.llm import vector_dedup
from candlewick.llm.filter_audit import audit_filters
from candlewick.llm.importance import feature_hashes, resample_towards
from candlewick.llm.vector_dedup import near_duplicate_vectors, table_plan

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_vectors(seed, centres=12, each=9, length=24):
    """Groups of vectors around random centres, at angles that lie on both sides of the limit."""
    draw = np.random.default_rng(seed)
    middle = draw.standard_normal((centres, length))
    noise = draw.standard_normal((centres, each, length)) * np.linspace(0, 0.6, each)[None, :, None]
    return [v.tolist() for v in (middle[:, None] + noise).reshape(-1, length)]


def linked_by_hand(ids, vectors, cosine):
    def close(a, b):
        usable = all(v and all(x is not None and math.isfinite(x) for x in v) and any(v) for v in (a, b)) and len(a) == len(b)
        return usable and np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= cosine
    links = {i: [j for j, b in zip(ids, vectors) if i != j and close(a, b)] for i, a in zip(ids, vectors)}
    root = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            root[i] = min([root[i], *(root[j] for j in links[i])])
    return {i: (len(links[i]), root[i], root[i] == i) for i in ids}


@pytest.mark.parametrize("part_rows", [vector_dedup.PART_ROWS, 4])
def test_vector_groups_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", part_rows)
    vectors = made_up_vectors(1)
    vectors += [vectors[7], vectors[7], [2.0 * x for x in vectors[20]], None, [], [0.0] * 24, [0.0] * 24, [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]],
                [math.inf, *vectors[0][1:]], [1.0, 2.0], [1.0, 2.1], [1e300, 2e300], [1e-300, 2e-300]]
    ids = random.Random(3).sample(range(-50, 500), len(vectors))
    scaled = [v if not v or None in v or not any(v) or len(v) > 2 else [x / max(v) for x in v] for v in vectors]
    frame = spark.createDataFrame([(i, v, 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, kept int")
    got = near_duplicate_vectors(frame, miss=1e-9).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == linked_by_hand(ids, scaled, 0.9) and len(got) == len(ids)


def test_odd_vector_rows(spark):
    v, w = [1.0, 0.0], [0.0, 1.0]
    rows = [(None, v), (3, v), (3, v), (5, w), (5, [1.0, 1.0]), (None, None), (None, w)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == Counter(
        [(None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (5, 1, 5, True), (5, 0, 5, True), (None, 0, None, True), (None, 1, 5, False)])
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_recall_of_pairs_at_the_limit():
    draw = np.random.default_rng(5)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in draw.standard_normal((2, 4000, 64)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for vectors in (10**3, 10**5, 10**7):
        bits, tables = table_plan(vectors, 0.9, 0.002)
        met = (vector_dedup.sign_keys(a, bits, tables, 0) == vector_dedup.sign_keys(b, bits, tables, 0)).any(axis=1)
        assert met.mean() > 0.99


# Texts made up to fail each filter in turn, and some to fail several.
AUDITED = [" ".join(f"w{i}" for i in range(210)), "few words", "again " * 250, "LOUD TEXT", " ".join(f"w{i}" for i in range(210)) + " #", "", None, "few words",
           "again " * 250 + "|", " \n", " ".join(f"W{i}" for i in range(230))]


def test_filter_audit_equals_applying_the_filters(spark):
    draw = random.Random(2)
    docs = [(i, draw.choice(AUDITED), draw.choice(["en", "de", None, ""])) for i in range(120)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 140, 2)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    first, fails = {}, {}
    for i, text, _ in docs:
        w = SPACED.findall(text or "")
        fails[i] = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""),
                    "D": bool(re.search(r"[#$%&*|]", text or "")), "E": (text or "") in first}
        first.setdefault(text or "", i)
    want, shares = {}, Counter()
    for part in {p or "" for *_, p in docs}:
        ids = [i for i, _, p in docs if (p or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if fails[i][f]}
                alone = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids)
                failing = sum(fails[i][f] for i in ids)
                left -= gone
                shares[part, f] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone, len(gone & good), len(gone & toxic))
    got = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[3:9]) for r in got} == want
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got) and len(got) == len(want)


def test_filter_audit_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(0, 1, 0), (0, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = audit_filters(odd_docs, labels).collect()
    assert len(rows) == 600 and {r.kept + r.removed for r in rows if r.step == 1} == {odd_docs.count()}
    assert audit_filters(odd_docs.limit(0), labels).count() == 0


def features_by_hand(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return w, [crc32(f.encode()) for f in [*w, *(f"{a} {b}" for a, b in zip(w, w[1:]))]]


@pytest.mark.parametrize("size", [1, 7, 1 << 20])
def test_features_of_blocks_are_those_of_the_text(size):
    text = "One, two; DREI vier\x85fünf x 漢字-🙂 9 " * 5
    for longest in (1, 2, 3):
        w = features_by_hand(text)[0]
        want = Counter(crc32(" ".join(w[i:i + n]).encode()) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
        assert Counter(h for hashes in feature_hashes(text.encode(), longest, size) for h in hashes) == want


def test_resampling_equals_plain_python(spark, odd_docs):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["market", "Price", "é", "data", f"w{draw.randrange(300)}"]) for _ in range(draw.randrange(60))) for _ in range(200)]
    docs = [*enumerate(texts), (200, None), (201, ""), (202, "...")]
    target = ["market data price " * 9, None, "the market"]
    s, t = (Counter(h % 10_000 for x in side for h in features_by_hand(x)[1]) for side in ([x for _, x in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want, open_to_draw = {}, []
    for i, text in docs:
        w, features = features_by_hand(text)
        weight = sum(gain(h % 10_000) for h in features) // len(features) if features else 0
        score = weight + math.floor(-1000 * math.log(-math.log((int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296)))
        want[i] = [len(features), weight, score, None]
        open_to_draw += [(-score, i)] if len(w) >= 20 else []
    for rank, (_, i) in enumerate(sorted(open_to_draw)[:25 * len(open_to_draw) // 100], 1):
        want[i][3] = rank
    got = resample_towards(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == want and len(got) == len(docs)
    assert resample_towards(odd_docs, odd_docs.limit(0)).count() == odd_docs.count()
    assert resample_towards(odd_docs.limit(0), odd_docs).count() == 0
