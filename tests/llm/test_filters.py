"""URL rules, language, toxicity, text likelihood and source mixing on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from frames import assert_same
from pyspark.sql import functions as F

from tiffin.llm import language, lattice_lm, mixing, toxicity, url_rules


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_url_verdicts_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(url_rules.run_url_verdicts(spark, path), url_rules.URL_VERDICTS_SQL, path)


def test_url_rules_on_odd_urls(spark):
    urls = [None, "", "example.com/en/", "HTTP://WWW.Example.COM/en/x?y", "http://example.com", "x://a.example.com/en/",
            "http://example.com.evil.net/es/#", "http://" + "a." * 5000 + "com/" + "b/" * 5000]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "host string, path string, verdict string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.apply_url_rules(pages, rules).collect()}
    assert [got[u] for u in urls] == [
        (None, "allow"), (None, "allow"), (None, "allow"), ("www.example.com/en/", "allow"), (None, "allow"),
        ("example.com/en/", "block"), ("net/es/", "block"), ("com/", "allow")]


def test_languages(spark, sf01, texts):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.fit_language_model(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1").select("lang", language.language_of(spark, "text", model).alias("found"))
    assert held_out.filter("lang = found.lang").count() > 0.97 * held_out.count()
    odd = texts.select("text", language.language_of(spark, "text", model).alias("found")).collect()
    assert all((r["found"]["lang"] == "und") == (not (r["text"] or "").strip()) for r in odd)
    nothing = language.fit_language_model(docs.limit(0))
    assert {r[0]["lang"] for r in texts.select(language.language_of(spark, "text", nothing)).collect()} == {"und"}


def test_toxicity_sees_through_disguises(spark):
    # Made-up texts: "stupid" and "moron" mark the toxic ones.
    plain = ["the weather is fine", "she reads an old book", "we walk to the station", "music fills the small room"]
    rows = [(i, f"{plain[i % 4]} number{i * 7919} {'stupid' if i % 6 == 0 else 'moron' if i % 6 == 3 else 'friend'} ok",
             int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    cases = {"what a stupid plan": 1, "what a stup1d plan": 1, "such a m0r0n": 1, "s t u p i d plan": 1,
             "m.o.r.o.n": 1, "stupiiiid": 1, "such a m o r o n": 1, "m 0 r 0 n": 1, "y o u s 7 u p 1 d": 1, "à m 0 r 0 n": 1,
             f"a m{'o' * 60}ron": 1, f"a s{'.-' * 40}tup1d": 1, f"{'天气' * 30}a.b": 0,
             "t h e b o o k": 0, "1 0 1 7 3": 0, "a fine friend": 0, "room 101 at 10:30": 0, "": 0, None: 0}
    frame = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r[0]: int(r[1]["score"] >= 0.5) for r in frame.select(
        "text", toxicity.toxicity_of(spark, "text", model)).collect()}
    assert got == cases


def test_restoring_keeps_the_words_of_other_scripts():
    letters = np.zeros((27, 27))
    words, codes, bounds = toxicity._with_restored(pa.array(["плохое.a.b слово", "s.o"]), letters)
    found = [words[int(c)].as_py() for c in codes]
    assert (found, bounds.tolist()) == (["плохое.a.b", "слово", "ab", "so"], [0, 3, 4])
    assert toxicity.restore_word("x.y" * 100_000, letters) == "xy" * 100_000


def test_long_words_with_a_common_beginning_are_told_apart(spark):
    # Made-up words: the same first ten bytes, then a toxic or a clean end; texts without blanks are one long word.
    rows = [(i, f"слово{'плохое' if i % 3 == 0 else 'хорошее'} число{i * 7919}е", int(i % 3 == 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    scores = toxicity.score_texts(pa.array(["словоплохое", "словохорошее"]), model).field("score").to_pylist()
    assert scores[0] >= 0.5 > scores[1]
    unbroken = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "toxic": [1, 1], "text": ["今天天气很好我们去公园", "明天下雨所以留在家里"]})
    sketches = next(toxicity._sketches(iter([unbroken]), model.letters)).column("sketch").to_pylist()
    assert len({0, *sketches}) == 3


def test_text_likelihood(spark, texts, tokenizer_file):
    model = lattice_lm.fit_word_model(texts.filter("doc_id < 8"), tokenizer_file)
    training = [(r["text"] or "").split() for r in texts.filter("doc_id < 8").collect()]
    counts, documents = Counter(w.lower() if w.isascii() else w.translate(
        {65 + i: 97 + i for i in range(26)}) for t in training for w in t), len(training)
    assert (model.tokens, model.distinct) == (sum(counts.values()) + documents, len(counts) + 1)
    scored = lattice_lm.score_documents(texts, model)
    assert "kept" not in {r["score"] for r in scored.select("score").collect()}
    empty = scored.filter("doc_id = 5").first()
    assert (empty["n_tokens"], empty["n_known"]) == (1, 1)
    assert empty["base_score"] == pytest.approx(math.log10((documents + 1) / (model.tokens + model.distinct + 1)))
    assert scored.count() == texts.count()
    assert scored.filter("score > 0 or score is null").count() == 0


@pytest.mark.parametrize("frequent_words", [lattice_lm.FREQUENT_WORDS, 20, 0])
def test_document_scores_equal_brute_force(spark, texts, tokenizer_file, frequent_words):
    """The same scores whether a word's count is held by every task or joined."""
    training = texts.filter("doc_id < 7")
    model = lattice_lm.fit_word_model(training, tokenizer_file)
    learned = [re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "").split() for r in training.select("text").collect()]
    counts = Counter(w for words in learned for w in words)
    tokens, distinct = sum(counts.values()) + len(learned), len(counts) + 1

    def word_score(word):
        pieces = lattice_lm.word_scores(pa.array([word]), model.pieces)[0]
        spelled = math.exp(pieces) * lattice_lm.DISCOUNT * len(counts) / tokens
        return math.log10(spelled + max(0, counts[word] - lattice_lm.DISCOUNT) / tokens)

    for row in lattice_lm.score_documents(texts.filter("doc_id <> 8"), model, frequent_words=frequent_words).collect():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "").split()
        base = sum(math.log10((counts[w] + 1) / (tokens + distinct + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base + math.log10((len(learned) + 1) / (tokens + distinct + 1)))
        assert row["score"] == pytest.approx(sum(map(word_score, words)) + math.log10(len(learned) / tokens))
        assert row["n_known"] == sum(w in counts for w in words) + 1


def test_lattice_sums_over_all_segmentations(tokenizer_file):
    import pyarrow as pa

    pieces = lattice_lm.load_pieces(tokenizer_file)
    known = {k: s for k, s in zip(pieces.keys.tolist(), pieces.scores)}

    def score(word):
        hashes = lattice_lm._prefix_hashes(__import__("numpy").array([list(word)], "uint64"))
        return known.get(int(lattice_lm._key(hashes[:, -1], False)[0])), known.get(int(lattice_lm._key(hashes[:, -1], True)[0]))

    def total(word):
        ways = math.exp(score(word)[1]) if score(word)[1] is not None else 0.0
        return ways + sum(math.exp(score(word[:n])[0]) * total(word[n:]) for n in range(1, len(word))
                          if score(word[:n])[0] is not None)

    words = ["the", "xqz", "onthionble", "é,"]
    got = lattice_lm.word_scores(pa.array(words), pieces)
    assert got == pytest.approx([math.log(total(w.encode())) for w in words])


def test_targets_are_capped_and_share_everything():
    targets = mixing.source_targets([10, 100, 1000], [5, 2, 1])
    assert targets[:2] == [30, 300] and sum(targets) == pytest.approx(1110)
    assert mixing.source_targets([], []) == []


def test_mix_meets_its_targets_and_repeats(spark, sf01, texts):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = mixing.run_source_mix(spark, sf01).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all() and len(rows) == docs.count()
    source = rows.merge(docs.select("doc_id", "source").toPandas(), on="doc_id").groupby("source")
    assert ((source["taken"].sum() - source["target"].first()).abs() <= 2 * mixing.BLOCK_WORDS).all()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == rows["taken"].sum()
    small = [sorted(mixing.mix_documents(texts.repartition(n)).select("text").collect()) for n in (1, 5)]
    assert small[0] == small[1]
    assert mixing.mix_documents(texts.limit(0)).count() == 0


def test_mixed_rows_are_unbroken_stretches(spark):
    # Made-up texts of numbered words, so that a gap shows; odd white space must stay.
    texts = {f"{i}": " " + "".join(f"{i}.{k}{' ' if k % 5 else chr(10) * 2}" for k in range(300)) for i in range(30)}
    docs = spark.createDataFrame([(k, t, "abc"[int(k) % 3]) for k, t in texts.items()], "doc_id string, text string, source string")
    rows = mixing.mix_documents(docs, with_places=True, shard_blocks=40).collect()
    assert all(r["text"] in texts[r["doc_id"]] for r in rows)
    assert all(r["text"].split()[0] == f"{r['doc_id']}.{r['first_word']}" for r in rows)
    assert len({r["shard"] for r in rows}) > 1
    _, pieces = mixing.plan_mix(docs, shard_blocks=40)
    planned = {r["shard"]: r["n"] for r in pieces.groupBy("shard").agg(F.sum("n_words").alias("n")).collect()}
    taken = Counter()
    for r in rows:
        taken[r["shard"]] += len(r["text"].split())
    assert taken == planned
    whole = mixing.mix_documents(docs, weights=(1.0,), most_passes=1).collect()
    assert sorted(r["text"] for r in whole) == sorted(texts.values())


def test_mix_joins_blocks_by_shuffle(spark, texts):
    """The slots to fill grow with the corpus, so they are never broadcast."""
    _, pieces = mixing.plan_mix(texts)
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    joined = plan[plan.index("SortMergeJoin [source_no"):]
    assert "MapInArrow" in joined and "BroadcastExchange" not in joined[:joined.index("MapInArrow")]


def test_places_replace_columns_of_the_same_name(spark, texts):
    mixed = mixing.mix_documents(texts.withColumn("shard", F.lit("old")), with_places=True)
    assert mixed.columns == [*texts.columns, *mixing.PLACE_COLUMNS]
    assert dict(mixed.dtypes)["shard"] == "int"
