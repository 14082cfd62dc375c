"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit a linear classifier over hashed
byte n-grams tells the languages with a 1 from those with a 0. A text goes to the
language whose codeword loses least against the classifiers' margins, each bit
weighted by how well its classifier knows the language; a near tie is flagged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.batches import bounded, bounds_of, in_runs, runs, segment_sums, split_words

#: Longest n-gram in bytes, and the hash buckets that n-grams share.
LONGEST, BUCKETS = 4, 1 << 15

#: Distinct words whose n-grams are held at once.
WORDS_AT_ONCE = 40_000

UNDETERMINED = "und"

#: Difference of loss between the two nearest languages under which a text is ambiguous.
NEAR_TIE = 0.02


class LanguageModel(NamedTuple):
    """languages; codes (languages x bits, -1 or 1); trust (like codes); weights (buckets x bits); bias (bits)."""

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def word_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte n-grams of each word between blanks, side by side, and their bounds."""
    _, offsets, data = pc.ascii_lower(words).cast(pa.large_string()).buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(words) + 1]
    octets = np.frombuffer(data, np.uint8)[: ends[-1]] if data else np.empty(0, np.uint8)
    text = np.full(len(octets) + len(words) + 1, 32, np.uint64)
    word = np.repeat(np.arange(len(words)), np.diff(ends))
    text[np.arange(len(octets)) + word + 1] = octets
    starts = ends + np.arange(len(ends))  # the blank before each word, and the last one
    owner = np.repeat(np.arange(len(words)), np.diff(starts))
    room = starts[1:][owner] - np.arange(len(owner)) + 1  # bytes up to the blank behind the word
    found, rows = [], []
    value = text[:-1].copy()
    for n in range(2, LONGEST + 1):
        value = value[: len(text) - n + 1] * np.uint64(1_000_003) + text[n - 1:]
        fits = np.flatnonzero(room[: len(value)] >= n)
        found.append(((value[fits] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int32))
        rows.append(owner[fits])
    rows = np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return np.concatenate(found)[order], bounds_of(np.bincount(rows, minlength=len(words)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in bounded(batches, "text"):
        words, codes, bounds = split_words(batch.column("text"))
        languages = batch.column("lang").dictionary_encode()
        word_language = np.repeat(languages.indices.to_numpy(zero_copy_only=False), np.diff(bounds))
        names = languages.dictionary.to_pylist()
        counts = np.stack([np.bincount(codes[word_language == k], minlength=len(words)) for k in range(len(names))]
                          or [np.empty(0)])
        for start in range(0, len(words), WORDS_AT_ONCE):
            ngrams, placed = word_ngrams(words.slice(start, WORDS_AT_ONCE))
            for k, name in enumerate(names):
                totals[name] = totals.get(name, 0) + np.bincount(
                    ngrams, np.repeat(counts[k, start:start + WORDS_AT_ONCE], np.diff(placed)), BUCKETS)
    for name, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used),
                                          pa.array(counts[used].astype(np.int64))], names=["lang", "bucket", "n"])


def codewords(languages: int) -> np.ndarray:
    """Codewords of -1 and 1 in rows: all splits in two for few languages, else random ones."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    bits = np.random.default_rng(0).integers(0, 2, (languages, 10 * math.ceil(math.log2(languages)))) * 2 - 1
    return bits[:, np.abs(bits.sum(axis=0)) < languages]


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a language; n-grams are counted on the cluster.

    What reaches the driver is one count for each language and hash bucket.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = (labelled.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"]] += rows["n"]
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if not codes.size:  # fewer than two languages leave nothing to tell apart
        none = np.zeros((len(languages), 0))
        return LanguageModel(languages, none, none, np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    weights = np.stack([np.log(shares[code > 0].mean(axis=0) / shares[code < 0].mean(axis=0)) for code in codes.T],
                       axis=1)
    margins = shares @ weights
    # Each bit decides half-way between the nearest languages of either side, at a common scale.
    bias = np.array([(m[c > 0].min() + m[c < 0].max()) / 2 for m, c in zip(margins.T, codes.T)])
    trust = np.maximum(codes * (margins - bias), 1e-6)
    scale = trust.mean(axis=0)
    return LanguageModel(languages, codes, trust / scale / (trust / scale).sum(axis=1, keepdims=True),
                         (weights / scale).astype(np.float32), bias / scale)


def predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """lang, score (0 to 1) and ambiguous for each text."""
    words, codes, bounds = split_words(texts)
    margins, sizes = [np.empty((0, len(model.bias)))], [np.empty(0)]
    for start in range(0, len(words), WORDS_AT_ONCE):
        ngrams, placed = word_ngrams(words.slice(start, WORDS_AT_ONCE))
        margins.append(segment_sums(model.weights[ngrams], placed))
        sizes.append(np.diff(placed))
    margins, sizes = np.concatenate(margins), np.concatenate(sizes)
    summed = np.concatenate([np.empty((0, len(model.bias)))] + [
        segment_sums(margins[codes[bounds[a]:bounds[b]]], bounds[a:b + 1] - bounds[a])
        for a, b in runs(np.diff(bounds), 10 * WORDS_AT_ONCE)])
    total = np.maximum(segment_sums(sizes[codes], bounds), 1)[:, None]
    margin = summed / total - model.bias
    losses = (np.logaddexp(0, -2 * margin[:, None, :] * model.codes) * model.trust).sum(axis=2)
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
    if not model.languages:
        letters = pc.and_(letters, False)
        losses = np.zeros((len(texts), 1))
    nearest = np.sort(losses, axis=1)
    chances = np.exp(-10 * (losses - nearest[:, :1]))
    ambiguous = nearest[:, 1] - nearest[:, 0] < NEAR_TIE if losses.shape[1] > 1 else np.zeros(len(texts), bool)
    names = pa.array(model.languages or [UNDETERMINED]).take(pa.array(losses.argmin(axis=1)))
    return pa.StructArray.from_arrays(
        [pc.if_else(letters, names, UNDETERMINED), pc.if_else(letters, pa.array(1 / chances.sum(axis=1)), 0.0),
         pc.and_(letters, pa.array(ambiguous))], names=["lang", "score", "ambiguous"])


def language_of(spark: SparkSession, text: Column | str, model: LanguageModel) -> Column:
    """Column with the language of whole texts: a struct of lang, score (0 to 1) and ambiguous.

    A text that is null or has no letter is "und" with a score of 0, as is every text
    under a model that saw no labelled row.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return in_runs(lambda own: predict_languages(own, shared.value), texts)

    return predict.asNondeterministic()(text)  # evaluated once, also where a filter reads it


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(0))
    model = fit_language_model(docs.filter(third != 1))
    return (docs.select("doc_id", (third == 1).alias("held_out"), language_of(spark, "text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))
