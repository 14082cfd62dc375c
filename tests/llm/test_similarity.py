"""Fingerprints, near duplicates and vector search against brute force."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiffin.llm import top_k
from tiffin.llm.fingerprints import likeness, run_fingerprints, signatures
from tiffin.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes, prefix_length
from tiffin.llm.top_k import exact_top_k


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def edited(words, share, rng):
    return " ".join(w if rng.random() > share else f"new{rng.randrange(10 ** 6)}" for w in words)


def test_signature_likeness_follows_jaccard(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(2000)]
    rows = [(i, " ".join(base), edited(base, share, rng)) for i, share in enumerate([0, 0.01, 0.05, 0.2, 1])]
    frame = spark.createDataFrame(rows, "id int, a string, b string")
    left, right = (signatures(frame.select("id", F.col(c).alias("text")), ["id"]).withColumnRenamed("signature", c)
                   for c in "ab")
    got = dict(left.join(right, "id").select("id", likeness(F.col("a"), F.col("b"))).collect())
    for i, a, b in rows:
        want = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        assert abs(got[i] - want) < 0.16, (i, got[i], want)
    assert got[0] == 1


def test_documents_are_compared_with_their_edited_texts(spark, tmp_path):
    rng = random.Random(2)
    rows = [(7 * i, " ".join(f"w{rng.randrange(50)}é😀"[: rng.randrange(2, 8)] for _ in range(rng.randrange(40))))
            for i in range(60)] + [(1, None), (2, ""), (3, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in run_fingerprints(spark, str(tmp_path)).collect()}
    ordered = [(i, text or "") for i, text in sorted(rows, reverse=True)]
    assert len(got) == len(rows)
    prints = {}
    for (i, text), (after, following) in zip(ordered, ordered[1:] + ordered[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, got[i]["fingerprint"]) == got[i]["fingerprint"]
        assert prints.setdefault(edited, got[i]["edited_fingerprint"]) == got[i]["edited_fingerprint"]
        assert (got[i]["near_next"] == 1) == (got[i]["fingerprint"] == got[after]["fingerprint"])


def test_empty_texts_share_a_signature(texts):
    rows = signatures(texts.select(F.monotonically_increasing_id().alias("n"), "text"), ["n"])
    joined = rows.join(texts.select(F.monotonically_increasing_id().alias("n"), "text"), "n")
    assert joined.count() == texts.count()
    assert joined.filter("trim(coalesce(text, '')) = ''").select("signature").distinct().count() == 1


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for group in range(12):  # made-up groups of exact and near copies
        base = [f"g{group}w{rng.randrange(10 ** 6)}" for _ in range(300)]
        rows += [" ".join(base)] * 3 + [edited(base, 0.01 * k, rng) for k in range(group)]
    rows = [(i, x) for i, x in enumerate(rows)]
    got = {r["doc_id"]: r for r in near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    sets = {i: frozenset(shingles(x)) for i, x in rows}
    first = {}
    for i, s in sets.items():
        first.setdefault(s, i)
    parent = {i: i for i in first.values()}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    links = dict.fromkeys(parent, 0)
    for s, i in first.items():
        for t, j in first.items():
            if i < j and len(s & t) >= 0.8 * len(s | t):
                links[i] += 1
                links[j] += 1
                parent[max(root(i), root(j))] = min(root(i), root(j))
    for i, s in sets.items():
        assert (got[i]["copies_of"], got[i]["class_id"], got[i]["n_links"]) == (
            first[s], root(first[s]), links[first[s]])


def test_hardly_a_pair_near_the_threshold_is_missed(spark):
    rng = random.Random(11)
    rows, linked = [], set()
    for i in range(400):  # made-up pairs of texts with a similarity of 0.8 to 0.84
        base = [f"p{i}w{k}" for k in range(304)]
        other = list(base)
        for at in rng.sample(range(5, 295, 10), rng.choice([5, 6])):
            other[at] = "changed"
        a, b = shingles(" ".join(base)), shingles(" ".join(other))
        assert 0.8 <= len(a & b) / len(a | b) < 0.86
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(other))]
        linked.add((2 * i, 2 * i + 1))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    found = {(r["class_id"], r["doc_id"]) for r in got if r["class_id"] != r["doc_id"]}
    assert found <= linked and len(found) >= 0.97 * len(linked)


def test_one_row_of_each_class_stays_with_its_columns(texts):
    kept = drop_near_duplicates(texts)
    assert kept.columns == texts.columns
    # 1, 2 and 3 are near copies; the null, empty and blank texts are equal; 7 is repeated.
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 4, 7, 8]
    assert drop_near_duplicates(texts.limit(0)).count() == 0


def test_prefixes_shorten_until_the_recall_is_reached():
    assert prefix_length(recall=0.5) > prefix_length(recall=0.995) > prefix_length(recall=0.9999999)


@pytest.mark.parametrize("query_block", [top_k.QUERY_BLOCK, 4])
def test_top_k_equals_brute_force_with_ties_and_bad_vectors(spark, monkeypatch, query_block):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(top_k, "QUERY_BLOCKS_AT_ONCE", 3)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 340)] + [(0, [0.5] * 8), (10, None), (20, [None] * 8),
                                                        (30, [float("nan")] * 8), (None, [1.0] * 8), (40, [1.0, 2.0])]
    got = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5),
                      F.col("vec_id") % 10 == 0, k=5).collect()
    usable = [(i, np.floor(np.array(v) * 256)) for i, v in rows
              if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    want = []
    for a, (i, v) in enumerate(usable):
        if i is not None and i % 10 == 0:
            found = sorted((-int(v @ w), j is None, j or 0, j) for b, (j, w) in enumerate(usable)
                           if a != b and len(v) == len(w))[:5]
            want += [(i, n + 1, j, -s) for n, (s, _, _, j) in enumerate(found)]
    key = [tuple((x is None, x or 0) for x in r) for r in want]
    assert sorted(tuple((x is None, x or 0) for x in r) for r in got) == sorted(key)


def test_vectors_whose_scores_would_not_fit_are_an_error(spark):
    rows = spark.createDataFrame([(0, [1e9]), (1, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError):
        exact_top_k(rows, F.col("vec_id") == 0)


def test_top_k_does_not_broadcast_queries_for_each_slice(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 128)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(20)
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "3m")  # the queries take 0.4 MB, repeated for each of 20 slices 8 MB
    try:
        assert exact_top_k(vectors, F.col("vec_id") >= 0, k=3).count() == 1200
    finally:
        spark.conf.set(limit, before)
