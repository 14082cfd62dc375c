"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, tables_dir) and returns a frame; its result is written
as a Parquet table and read again as the next stage's documents. All stages but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.bpe import bpe_encode
from tiffin.llm.language import UNDETERMINED, fit_language_model, language_of
from tiffin.llm.mixing import PLACE_COLUMNS, mix_documents
from tiffin.llm.near_duplicates import drop_near_duplicates
from tiffin.llm.storage import staged
from tiffin.llm.toxicity import fit_toxicity_model, toxicity_of

#: Documents that score this or more are toxic.
TOXIC = 0.5

#: Words in a block of the mix, about what a training sequence holds, and blocks in an output shard.
BLOCK_WORDS, SHARD_BLOCKS = 2048, 512


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from ``labels``, finds toxic."""
    model = fit_toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.withColumn("_toxicity", toxicity_of(spark, "text", model)).filter(
        F.col("_toxicity.score") < TOXIC).drop("_toxicity")


def drop_languageless(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Predict the language of each whole text; drop those without one, which are null or have no letter.

    The predicted language takes the place of the given one, unless two languages fit the text almost
    alike. Where no document has a language to learn from, all texts with a letter stay as they are.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (docs.withColumn("_language", language_of(spark, "text", model))
            .filter(F.col("_language.lang") != UNDETERMINED)
            .withColumn("lang", F.when(F.col("_language.ambiguous"), F.col("lang")).otherwise(F.col("_language.lang")))
            .drop("_language"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights; each row is an unbroken stretch of a document in its output shard.

    Its shard, the pass over the source and its first word in the document tell how the rows belong together.
    """
    mixed = mix_documents(docs, with_places=True, block_words=BLOCK_WORDS, shard_blocks=SHARD_BLOCKS)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each row's text (little-endian unsigned 32-bit) and their number."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = docs.select("doc_id", "lang", "source", *PLACE_COLUMNS, bpe_encode("text", tokenizer_file).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_languageless),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
