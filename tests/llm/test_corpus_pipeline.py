"""Stages of the corpus pipeline on small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tiffin.session import new_run_folder


def test_unlabelled_documents_stay_unless_they_have_no_letter(spark):
    docs = spark.createDataFrame([(1, "a red fox", None), (2, "Ünïcode", None), (3, "12 + 30", None), (4, None, None),
                                  (5, "", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_languageless(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_missing_languages_are_filled_in(spark):
    # Made-up sentences in two languages; the last one of each has no label.
    english = ["the fox runs over the hill", "she reads the old book", "they walk with the dog", "the dog and the fox"]
    german = ["der Fuchs springt über den Zaun", "sie liest das alte Buch", "wir gehen mit dem Hund", "der Hund und das Buch"]
    rows = [(i, text, name if i < 3 else None) for name, group in (("en", english), ("de", german))
            for i, text in enumerate(group)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_languageless(spark, docs, "")
    assert {r["text"]: r["lang"] for r in kept.collect()} == {**dict.fromkeys(english, "en"), **dict.fromkeys(german, "de")}


def test_wrong_languages_are_corrected(spark):
    # Made-up sentences; one of the German ones is labelled as English.
    english = ["the fox runs over the hill", "she reads the old book", "they walk with the dog", "the dog and the fox"]
    german = ["der Fuchs springt über den Zaun", "sie liest das alte Buch", "wir gehen mit dem Hund", "der Hund und das Buch"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*english * 3, german[3]])]
                                 + [(50 + i, t, "de") for i, t in enumerate(german * 3)], "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.drop_languageless(spark, docs, "").collect()}
    assert kept == {**dict.fromkeys(range(12), "en"), 12: "de", **dict.fromkeys(range(50, 62), "de")}


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder with made-up documents: toxic ones, copies, and one of each odd kind; and their labels."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("dor", "fin", "gal", "hem", "jat", "kol")]
    rows = []
    for i in range(400):
        text = [rng.choice(words) + str(rng.randrange(50)) for _ in range(40)]
        rows.append((i, " ".join(text[:20] + (["moron"] if i % 8 == 0 else []) + text[20:]), "en", "ab"[i % 2]))
    rows += [(400 + i, rows[2 * i + 1][1], "en", "a") for i in range(30)]  # exact copies of odd, clean documents
    rows += [(500, None, None, None), (501, "", "en", "a"), (502, "12 34", "en", "b"), (503, "long " * 200_000, "en", None)]
    path = new_run_folder(spark, "pipeline-tables")
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), ((F.col("doc_id") < 400) & (F.col("doc_id") % 8 == 0)).cast("int")
                .alias("toxic")).filter("doc_id % 3 != 0").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, corpus)
    assert clean.columns == docs.columns
    toxic = set(range(0, 400, 8))
    assert {r[0] for r in clean.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()} - toxic
    single = corpus_pipeline.drop_copies(spark, docs.filter("doc_id < 500"), corpus)
    assert {r[0] for r in single.select("doc_id").collect()} == set(range(400))
    mixed = corpus_pipeline.mix_sources(spark, docs, corpus)
    assert mixed.columns[:5] == docs.columns
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["text"] in whole[r["doc_id"]] and r["n_chars"] == len(r["text"]) for r in mixed.collect())


def test_run_gives_the_ids_of_the_library(spark, corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert {r["doc_id"] for r in rows} <= set(range(400)) - set(range(0, 400, 8)) | {503}
    short = [r for r in rows if r["doc_id"] != 503 and r["first_word"] == 0]
    assert len(short) > 100
    for r in short[:100]:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids[:len(ids)] and r["n_tokens"] == len(ids)


def test_empty_tables(spark, corpus):
    empty = new_run_folder(spark, "empty-tables")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).collect() == []
