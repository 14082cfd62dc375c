"""Toxicity scores of texts whose offending words may be disguised.

Disguised words (leetspeak, spaced or dotted letters, repeated letters) are restored
first: every character opens the letters it may stand for, and a Viterbi search finds
the likeliest reading under a character language model of the corpus. The restored
text is then scored by its words' beginnings: each beginning carries the share of
toxic documents among those that hold it, drawn towards that of the shorter beginning,
and a document is as toxic as its most telling word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.batches import bounded, bounds_of, in_runs, segment_sums, split_words
from tiffin.llm.storage import checkpointed, staged

#: Letters that a character may stand for in a disguised word.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "(": "c"}

#: Characters that may be strewn between letters.
STREWN = re.compile(r"[.\-_*~'^/\\#]+")

#: A character more than twice in a row reads like one that stands there twice.
REPEATED = re.compile(r"(.)\1{2,}")

#: Stretches of a spelled row that can be restored; letters of other scripts between them stay.
ASCII_STRETCH = re.compile(r"[\x00-\x7F]+")

LETTERS = "abcdefghijklmnopqrstuvwxyz"

#: A token worth restoring: signs between or before letters, or a letter three times in a row.
DISGUISED = (r"(?i)[a-z][^\p{L}\s,;:]+[a-z]|^[0-9@$!|+(]+[a-z]{2}|[a-z][0-9@$|+(]+$|"
             + "|".join(3 * x for x in LETTERS))

#: Single letters, or signs that stand for them, in a row that may spell words.
SPELLED = 3

#: Letters of such a row that are read as a word from each of its letters on, so that long rows stay cheap.
SPELLED_REACH = 64

#: Lengths in bytes of the word beginnings that carry evidence; the whole word counts as well.
BEGINNINGS = range(3, 11)

#: Documents by which a beginning's share is drawn towards that of the shorter one.
DOUBT = 4.0

#: Labelled documents to learn from, at most; the lowest hashes of the ids are taken.
TRAINING_ROWS = 20_000


class ToxicityModel(NamedTuple):
    """letters: log-probability of a letter after another (27 is the word's edge); keys, shares: evidence, by key."""

    letters: np.ndarray
    keys: np.ndarray
    shares: np.ndarray
    base: float


def restore_word(token: str, letters: np.ndarray) -> str:
    """The likeliest word behind a disguised token, by Viterbi search over its character lattice."""
    token = REPEATED.sub(r"\1\1", STREWN.sub("", token.lower().strip(".,;:\"'()")))
    paths = {26: (0.0, None)}  # by last letter: log-probability, letters so far as (those before, letter)
    for char in token:
        options = STANDS_FOR.get(char, char if char in LETTERS else "")
        if not options:
            continue  # the same for all paths
        best: dict[int, tuple[float, tuple | None]] = {}
        for last, (score, text) in paths.items():
            for letter in options:
                code = ord(letter) - 97
                cost = score + letters[last, code] - (0.0 if letter == char else 0.5)
                if code not in best or cost > best[code][0]:
                    best[code] = cost, (text, letter)
                if code == last and (last not in best or score - 1.5 > best[last][0]):
                    best[last] = score - 1.5, text  # one more of the same letter
            if char == "!" and (last not in best or score - 1.0 > best[last][0]):
                best[last] = score - 1.0, text
        paths = best
    text, found = max(paths.items(), key=lambda x: x[1][0] + letters[x[0], 26])[1][1], []
    while text:
        text, letter = text
        found.append(letter)
    return "".join(reversed(found))


def _clean_words(words: pa.Array) -> pa.Array:
    """Lower-cased words without the signs around them."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\p{L}]+|[^\p{L}]+$", "")


def _with_restored(texts: pa.Array, letters: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Clean words of the texts as in ``split_words``, with the restored ones in place of the disguised.

    Words spelled with blanks are added at the end of their text. Where they begin is unknown, so
    every letter of such a row starts a word.
    """
    words, codes, bounds = split_words(texts)
    clean = _clean_words(words)
    odd = np.flatnonzero(pc.match_substring_regex(words, DISGUISED).to_numpy(zero_copy_only=False))
    extra = [restore_word(x, letters) for x in words.take(pa.array(odd)).to_pylist()]
    # A disguised word keeps its own code; its clean form is what it restores to.
    place, restored = np.arange(len(words)), len(words) + np.arange(len(odd))
    place[odd] = restored
    # With letters of other scripts, which restoring leaves out, the word stays and the restored one is added.
    mixed = pc.match_substring_regex(words.take(pa.array(odd)), r"[^\P{L}a-zA-Z]").to_numpy(zero_copy_only=False)
    place[odd[mixed]] = odd[mixed]
    codes = place[codes]
    added = np.full(len(words) + len(odd), -1)
    added[odd[mixed]] = restored[mixed]
    places = np.flatnonzero(added[codes] >= 0)
    letter = pc.equal(pc.utf8_length(clean), 1)
    bare = pc.utf8_trim(words, characters=".,;:\"'")
    signs = pc.if_else(letter, clean, pc.if_else(pc.is_in(bare, pa.array(list(STANDS_FOR), bare.type)), bare, ""))
    none = np.zeros(len(odd), bool)
    alone = np.append(pc.not_equal(signs, "").to_numpy(zero_copy_only=False), none)[codes]
    edge = np.zeros(len(codes) + 1, bool)
    edge[bounds] = True  # letters of different texts do not join
    starts = np.flatnonzero(alone & (edge[:-1] | ~np.append(False, alone)[:-1]))
    ends = np.flatnonzero(alone & (edge[1:] | ~np.append(alone, False)[1:])) + 1
    so_far = bounds_of(np.append(letter.to_numpy(zero_copy_only=False), none)[codes])
    long = (ends - starts >= SPELLED) & (so_far[ends] > so_far[starts])
    spelled, owners = [], []
    for start, end in zip(starts[long], ends[long]):
        row = "".join(signs.take(pa.array(codes[start:end])).to_pylist())
        row = ASCII_STRETCH.sub(lambda part: restore_word(part[0], letters), row)
        found = [row[k:k + SPELLED_REACH] for k in range(max(1, len(row) - 2))]
        spelled += found
        owners += [np.searchsorted(bounds, start, "right") - 1] * len(found)
    owners = np.concatenate([np.searchsorted(bounds, places, "right") - 1, np.array(owners, np.int64)])
    codes = np.insert(codes, bounds[owners + 1],
                      np.concatenate([added[codes[places]], len(words) + len(odd) + np.arange(len(spelled))]))
    bounds = bounds + bounds_of(np.bincount(owners, minlength=len(bounds) - 1))
    return pa.concat_arrays([clean, pa.array(extra + spelled, clean.type)]), codes, bounds


def _beginnings(words: pa.Array) -> np.ndarray:
    """Keys of each word's beginnings, shortest first, and of the whole word; 0 where it is too short."""
    _, offsets, data = words.cast(pa.large_string()).buffers()
    ends = np.frombuffer(offsets, np.int64)[words.offset: words.offset + len(words) + 1]
    octets = np.append(np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), np.uint8(0))
    sizes, key = np.diff(ends), np.full(len(words), 0xCBF29CE484222325, np.uint64)
    keys = np.zeros((len(words), len(BEGINNINGS) + 1), np.uint64)
    for n in range(1, BEGINNINGS[-1] + 1):
        there = sizes >= n
        key = (key ^ octets[np.where(there, ends[:-1] + n - 1, 0)]) * np.uint64(0x100000001B3)
        key ^= key >> np.uint64(29)
        if n in BEGINNINGS:
            keys[:, n - BEGINNINGS[0]] = np.where(there, key, 0)
    # All bytes of a word count, each with its place.
    place = (np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], sizes)).astype(np.uint64)
    mixed = ((place << np.uint64(8)) + octets[ends[0]:ends[-1]] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    keys[:, -1] = segment_sums(mixed ^ (mixed >> np.uint64(29)), ends - ends[0])
    return keys


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring letters in the undisguised words of a partition; 26 is a word's edge."""
    pairs = np.zeros(27 * 27, np.int64)
    for batch in bounded(batches):
        words, codes, _ = split_words(batch.column(0))
        clean = _clean_words(words)
        plain = pc.match_substring_regex(clean, "^[a-z]+$").to_numpy(zero_copy_only=False)
        counts = np.bincount(codes, minlength=len(words))[plain]
        text = np.frombuffer(("{" + "{".join(clean.filter(pa.array(plain)).to_pylist()) + "{").encode(), np.uint8) - 97
        word = np.cumsum(text == 26) - 1
        counts = np.append(counts, 0)
        edge = text[:-1].astype(np.int64) * 27 + text[1:]
        pairs += np.bincount(edge, counts[np.minimum(word[:-1], len(counts) - 1)], 27 * 27).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(27 * 27)), pa.array(pairs)], names=["pair", "n"])


def _sketches(batches: Iterator[pa.RecordBatch], letters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The highest and lowest hash of each text's five-word stretches; near copies mostly share one of them."""
    for batch in bounded(batches, "text"):
        words, codes, bounds = _with_restored(batch.column("text"), letters)
        whole = _beginnings(words)[:, -1]
        found = np.zeros((2, len(batch)), np.int64)
        for row in np.flatnonzero(np.diff(bounds)):
            own = np.append(whole[codes[bounds[row]:bounds[row + 1]]], np.zeros(4, np.uint64))
            stretch = sum(own[k:len(own) - 4 + k] * np.uint64(2 * 7919 ** k + 1) for k in range(5))
            mixed = (stretch ^ (stretch >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
            found[:, row] = np.array([mixed.max(), mixed.min()]) >> np.uint64(1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), *map(pa.array, found)],
                                         names=["doc_id", "toxic", "sketch", "lowest"])


def _training_words(batches: Iterator[pa.RecordBatch], letters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Word beginnings of a batch with the next shorter one, the toxic texts and all texts that hold them."""
    for batch in bounded(batches, "text"):
        words, codes, bounds = _with_restored(batch.column("text"), letters)
        keys = _beginnings(words)
        shorter = np.concatenate([np.zeros((len(keys), 1), np.uint64), keys[:, :-1]], axis=1)
        # The whole word leans on its longest beginning.
        shorter[:, -1] = keys[:, :-1][np.arange(len(keys)), np.maximum((keys[:, :-1] > 0).sum(axis=1) - 1, 0)]
        distinct, first, place = np.unique(keys.ravel(), return_index=True, return_inverse=True)
        place = place.reshape(keys.shape)
        counts = np.zeros((2, len(distinct)), np.int64)
        for row, toxic in enumerate(batch.column("toxic").to_pylist()):
            own = np.unique(place[np.unique(codes[bounds[row]:bounds[row + 1]])])
            counts[1, own] += 1
            counts[0, own] += toxic
        used = np.flatnonzero((distinct > 0) & (counts[1] > 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct[used].view(np.int64)), pa.array(shorter.ravel()[first[used]].view(np.int64)),
             pa.array(counts[0, used]), pa.array(counts[1, used])], names=["key", "shorter", "toxic", "n"])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn letters from all texts of ``docs`` and toxic words from those with a label.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. At most ``most_rows`` labels
    are used. Near copies, told by a common sketch of their words, count once.
    """
    pairs = np.full(27 * 27, 0.5)
    for row in docs.select("text").mapInArrow(_count_letters, "pair long, n long").groupBy("pair").sum("n").collect():
        pairs[row[0]] += row[1]
    pairs = pairs.reshape(27, 27)
    letters = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    chosen = (labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    # At most ``most_rows`` pairs of numbers, so every task can hold them.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    distinct = checkpointed(
        labelled.mapInArrow(lambda batches: _sketches(batches, letters), "doc_id long, toxic int, sketch long, lowest long")
        .groupBy("sketch", "toxic").agg(F.min(F.struct("doc_id", "lowest")).alias("first")).select("first.*", "toxic")
        .groupBy("lowest", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic").distinct())
    seen = staged(
        docs.select("doc_id", "text").join(F.broadcast(distinct), "doc_id").select("text", "toxic")
        .mapInArrow(lambda batches: _training_words(batches, letters), "key long, shorter long, toxic long, n long")
        .groupBy("key").agg(F.min("shorter").alias("shorter"), F.sum("toxic").alias("toxic"), F.sum("n").alias("n")),
        "word-beginnings")
    totals = seen.agg(F.count("*")).first()[0]
    base = min(0.5, max(1e-3, distinct.agg(F.avg("toxic")).first()[0] or 0.0))
    # A beginning is telling if chance would hardly give any of them such a share of toxic texts.
    n, toxic = F.col("n"), F.col("toxic")
    share = toxic / n
    surprise = (toxic * F.ln(F.greatest(share, F.lit(1e-9)) / base)
                + (n - toxic) * F.ln(F.greatest(1 - share, F.lit(1e-9)) / (1 - base)))
    seen = seen.withColumn("telling", (share > base) & (surprise > math.log(totals + 1) + 3))
    shorter = seen.filter("telling").select(
        F.col("key").alias("shorter"), ((toxic + DOUBT * base) / (n + DOUBT)).alias("shorter_share"))
    rows = (seen.join(shorter, "shorter", "left").filter(F.col("telling") | F.col("shorter_share").isNotNull())
            .select("key", ((toxic + DOUBT * F.coalesce("shorter_share", F.lit(base))) / (n + DOUBT)).alias("share"))
            .toPandas().sort_values("key"))
    return ToxicityModel(letters, rows["key"].to_numpy(np.int64), rows["share"].to_numpy(float), base)


def score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    """score (0 to 1) and the most telling word of each text."""
    words, codes, bounds = _with_restored(texts, model.letters)
    shares = np.full(len(words), min(model.base, 0.05))
    for keys in _beginnings(words).T:  # the longest known beginning decides
        keys = keys.view(np.int64) if keys.flags.c_contiguous else np.ascontiguousarray(keys).view(np.int64)
        at = np.minimum(np.searchsorted(model.keys, keys), max(0, len(model.keys) - 1))
        if len(model.keys):
            shares = np.where((model.keys[at] == keys) & (keys != 0), model.shares[at], shares)
    score, word = np.zeros(len(texts)), np.full(len(texts), -1)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        score[full] = np.maximum.reduceat(shares[codes], bounds[full])
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        top = np.flatnonzero(shares[codes] == score[row])
        rows, first = np.unique(row[top], return_index=True)
        word[rows] = codes[top[first]]
    return pa.StructArray.from_arrays([pa.array(score), words.take(pa.array(word, mask=word < 0))],
                                      names=["score", "word"])


def toxicity_of(spark: SparkSession, text: Column | str, model: ToxicityModel) -> Column:
    """Column with the toxicity of whole texts: a struct of score (0 to 1) and the restored word that decided.

    A null text, or one without words, scores 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, word string")
    def score(texts: pa.Array) -> pa.Array:
        return in_runs(lambda own: score_texts(own, shared.value), texts)

    return score.asNondeterministic()(text)  # evaluated once, also where a filter reads it


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    fifth = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(1))
    model = fit_toxicity_model(docs, labels.filter(fifth != 0))
    score = F.col("found.score")
    return (docs.select("doc_id", (fifth == 0).alias("held_out"), toxicity_of(spark, "text", model).alias("found"))
            .select("doc_id", "held_out", score, (score >= 0.5).cast("int").alias("predicted"), "found.word"))
