"""Importance resampling against a brute-force version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tiffin.llm import importance
from tiffin.llm.storage import staged


def features(text, most_words):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, most_words):
    found = [(i, *features(text, most_words)) for i, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x, most_words)[1])
    total = [sum(x.values()) for x in (s, t)]
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total[0] + 10_000) / ((s[b] + 1) * (total[1] + 10_000)))) for b in s}
    rows = []
    for i, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(("2024" if i is None else f"2024:{i}").encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((x for x in rows if x[1] >= 20), key=lambda x: (-x[4], x[0] is None, x[0] or 0))
    ranks = Counter((x[0], x[4], k + 1) for k, x in enumerate(order[:percent * len(order) // 100]))
    return rows, ranks


@pytest.mark.parametrize("percent,most_words", [(10, 1), (60, 2)])
def test_resampling_equals_brute_force(spark, sf001, percent, most_words, texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.lit(1).alias("rank"))
    docs = docs.unionByName(texts.select("doc_id", "text", F.lit(1).alias("rank"))).repartition(5)
    target = spark.read.parquet(f"{sf001}/benchmark.parquet")
    got = importance.resample(docs, target, percent, most_words).collect()
    rows, ranks = brute_force([(r[0], r[1]) for r in docs.collect()], [r["text"] for r in target.collect()],
                              percent, most_words)
    assert Counter(tuple(r)[:5] for r in got) == Counter(rows)
    assert Counter((r["doc_id"], r["score"], r["rank"]) for r in got if r["rank"] is not None) == ranks


def test_ranks_with_ties_over_many_segments(spark):
    rows = staged(spark.range(20_000).select("id", (F.col("id") % 3 * F.lit(5)).alias("score")).repartition(7), "ties")
    got = importance.rank_highest(rows, 50, F.col("id") % 2 == 0).filter("rank is not null").orderBy("rank").collect()
    want = sorted(range(0, 20_000, 2), key=lambda i: (-(i % 3), i))[:5000]
    assert [(r["id"], r["rank"]) for r in got] == [(i, k + 1) for k, i in enumerate(want)]


def test_nothing_to_draw(spark, texts):
    empty = texts.limit(0)
    assert importance.resample(empty, empty).collect() == []
    got = importance.resample(texts, empty, percent=0).collect()
    assert len(got) == texts.count() and all(r["rank"] is None for r in got)


def test_long_texts_are_handled_in_bounded_batches():
    import pyarrow as pa

    from tiffin.llm.batches import bounded
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 300, None, "", "y" * 5000, "z" * 10] * 40})
    parts = list(bounded([batch], "text", 1000))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    # No part holds more than the bound and the text that crosses it.
    assert max(sum(len(t or "") for t in p.column(0).to_pylist()) for p in parts) <= 6000
