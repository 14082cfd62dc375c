"""Language-model scores of documents: the likelihood of each word over all its segmentations.

The pieces are those of a public subword vocabulary, whose order gives their first
scores. Expected piece counts over the words of the training texts refine them. A
word's probability is the sum over every way to cut it into pieces, by a forward
recursion in log space over the lattice of pieces; a word of the training texts is also
a piece of its own, weighted by its count. A document's probability is the product over
its words and an end mark. Words are scored once for a batch, however often they occur.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.batches import bounds_of, segment_sums, split_words
from tiffin.llm.bpe import load_bpe
from tiffin.llm.storage import staged

#: Every task holds the counts of words with at least one in this many tokens, so there are no more
#: words than that; the counts of all others are joined.
FREQUENT_WORDS = 1_000_000

#: Words whose lattices are open at once.
WORDS_AT_ONCE = 10_000

#: Passes that refine the piece scores.
REFINEMENTS = 2

#: Expected count that every piece has beside what the texts give.
SMOOTHING = 0.01

#: Taken off each word's count and given to the words that the pieces spell.
DISCOUNT = 0.5

MULTIPLIER = 0x100000001B3


class Pieces(NamedTuple):
    """Sorted keys of the pieces, the log-probability of each and the length of the longest."""

    keys: np.ndarray
    scores: np.ndarray
    longest: int


def _prefix_hashes(octets: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row, from which that of any stretch follows."""
    hashes = np.zeros((octets.shape[0], octets.shape[1] + 1), np.uint64)
    for k in range(octets.shape[1]):
        hashes[:, k + 1] = hashes[:, k] * np.uint64(MULTIPLIER) + octets[:, k] + np.uint64(1)
    return hashes


def _key(hashes: np.ndarray, last: np.ndarray | bool) -> np.ndarray:
    """Key of a stretch; a piece that ends a word differs from one that does not."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ np.where(last, np.uint64(0x5555555555555555), np.uint64(0))


def load_pieces(tokenizer_file: str) -> Pieces:
    """The vocabulary's pieces; the nth has a score in proportion to 1 / n, as word frequencies fall."""
    bpe = load_bpe(tokenizer_file)
    letter = {bpe.names[int(i)].as_py(): b for b, i in enumerate(bpe.byte_ids)}
    keys, longest = [], 1
    for name in bpe.names.to_pylist():
        last = name.endswith("</w>") and len(name) > 4
        octets = [letter.get(x) for x in name.removesuffix("</w>" if last else "")]
        if None in octets or not octets:
            continue
        longest = max(longest, len(octets))
        keys.append(_key(_prefix_hashes(np.array([octets], np.uint64))[:, -1], last)[0])
    order = np.argsort(np.array(keys, np.uint64))
    weights = 1.0 / (order + 10.0)
    return Pieces(np.array(keys, np.uint64)[order], np.log(weights / weights.sum()), longest)


def _lattices(words: pa.Array, pieces: Pieces) -> Iterator[tuple[np.ndarray, ...]]:
    """Groups of words of like length: rows, lengths, piece at [row, end, length - 1] (or -1)."""
    _, offsets, data = words.cast(pa.large_string()).buffers()
    ends = np.frombuffer(offsets, np.int64)[words.offset: words.offset + len(words) + 1]
    octets = np.append(np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), np.uint8(0))
    sizes = np.diff(ends)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    start = 0
    while start < len(order):
        # A group takes about as much memory whether its words are many or long.
        stop = start + max(1, WORDS_AT_ONCE * 8 // int(sizes[order[start]]))
        while stop > start + 1 and sizes[order[min(stop, len(order)) - 1]] > 2 * sizes[order[start]] + 2:
            stop = start + (stop - start) // 2
        rows = order[start:stop]
        length, most = sizes[rows], int(sizes[rows].max())
        at = np.minimum(ends[rows][:, None] + np.arange(most), len(octets) - 1)
        hashes = _prefix_hashes(octets[at].astype(np.uint64))
        spans = np.arange(1, min(pieces.longest, most) + 1)
        powers = np.cumprod(np.full(len(spans), MULTIPLIER, np.uint64))
        found = np.full((len(rows), most + 1, len(spans)), -1, np.int32)
        for n, span in enumerate(spans):
            key = _key(hashes[:, span:] - hashes[:, :-span] * powers[n], np.arange(span, most + 1) == length[:, None])
            place = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
            inside = (pieces.keys[place] == key) & (np.arange(span, most + 1) <= length[:, None])
            found[:, span:, n] = np.where(inside, place, -1)
        yield rows, length, found
        start = stop


def _forward(found: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Log-probability of each word's first bytes, summed over all ways to cut them."""
    total = np.full(found.shape[:2], -np.inf)
    total[:, 0] = 0.0
    for end in range(1, found.shape[1]):
        spans = min(end, found.shape[2])
        paths = total[:, end - spans:end][:, ::-1] + scores[found[:, end, :spans]]
        top = paths.max(axis=1)
        top = np.where(np.isfinite(top), top, 0.0)
        with np.errstate(divide="ignore"):
            total[:, end] = top + np.log(np.exp(paths - top[:, None]).sum(axis=1))
    return total


def word_scores(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Log-probability of each word; 0 for an empty one."""
    result, scores = np.zeros(len(words)), np.append(pieces.scores, -np.inf)
    for rows, length, found in _lattices(words, pieces):
        result[rows] = _forward(found, scores)[np.arange(len(rows)), length]
    return result


def _expected_counts(words: pa.Array, counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often each piece occurs in the words, over all segmentations by their probability."""
    result, scores = np.zeros(len(pieces.keys) + 1), np.append(pieces.scores, -np.inf)
    for rows, length, found in _lattices(words, pieces):
        before = _forward(found, scores)
        whole = before[np.arange(len(rows)), length]
        after = np.full(before.shape, -np.inf)
        after[np.arange(len(rows)), length] = 0.0
        for end in range(found.shape[1] - 1, 0, -1):
            for n in range(min(end, found.shape[2])):
                piece = found[:, end, n]
                path = scores[piece] + after[:, end]
                used = np.flatnonzero(np.isfinite(path))
                start = end - n - 1
                np.add.at(result, piece[used], counts[rows[used]] * np.exp(
                    before[used, start] + path[used] - whole[used]))
                after[used, start] = np.logaddexp(after[used, start], path[used])
    return result[:-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, codes, _ = split_words(pc.ascii_lower(batch.column(0)))
        counts = np.bincount(codes, minlength=len(words))
        used = pa.array(np.flatnonzero(counts))
        yield pa.RecordBatch.from_arrays([words.take(used), pa.array(counts).take(used)], names=["word", "n"])


class WordModel(NamedTuple):
    """Word counts of the training texts as a table (word, n), and the fitted pieces."""

    counts: DataFrame
    documents: int
    tokens: int
    distinct: int
    pieces: Pieces


def fit_word_model(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> WordModel:
    """Count the words of all texts and fit the piece scores to them.

    Words lie between ASCII white space, A-Z lower-cased. Only sums for each piece of the
    vocabulary reach the driver; the counts stay in a table.
    """
    spark = docs.sparkSession
    counts = staged(docs.select(text_col).mapInArrow(_count_words, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    documents = docs.count()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    pieces = load_pieces(tokenizer_file)
    for _ in range(REFINEMENTS):
        shared = spark.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.keys))
            for batch in batches:
                total += _expected_counts(batch.column(0), batch.column(1).to_numpy(), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["piece", "n"])

        weights = np.full(len(pieces.scores), SMOOTHING)
        for row in counts.mapInArrow(expect, "piece long, n double").groupBy("piece").sum("n").toLocalIterator():
            weights[row[0]] += row[1]
        pieces = pieces._replace(scores=np.log(weights / weights.sum()))
    return WordModel(counts, documents, size["tokens"] + documents, size["distinct"] + (documents > 0), pieces)


def score_documents(docs: DataFrame, model: WordModel, text_col: str = "text",
                    frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Add n_tokens, n_known, base_score and score to each document; columns of these names are replaced.

    Tokens are the words and one end; ``n_known`` of them occur in the training texts.
    ``score`` is the log10 probability of the text under the lattice model, ``base_score``
    that of a word unigram with one added to each count. A null text counts as empty. A
    model without training texts spells all words and takes the end as certain.
    """
    spark = docs.sparkSession
    top = model.counts.filter(F.col("n") * frequent_words >= model.tokens).toPandas()
    shared = spark.sparkContext.broadcast((pa.array(top["word"], pa.string()), top["n"].to_numpy(np.int64), model.pieces))
    floor = math.log10(model.tokens + model.distinct + 1)
    documents, tokens = model.documents, max(1, model.tokens)
    spelled = DISCOUNT * (model.distinct - 1) / tokens if model.distinct > 1 else 1.0
    end_score = math.log10(documents / tokens) if documents else 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, frequent_counts, pieces = shared.value
        first = TaskContext.get().partitionId() << 36
        for batch in batches:
            words, codes, bounds = split_words(pc.ascii_lower(batch.column(batch.num_columns - 1)))
            place = pc.fill_null(pc.index_in(words, frequent), -1).to_numpy()
            known = place >= 0
            base = np.where(known, np.log10(np.append(frequent_counts, 0)[place] + 1) - floor, 0.0)
            spelling = word_scores(words, pieces) / math.log(10) + math.log10(spelled)
            own = np.where(known, np.append(frequent_counts, 1)[place] - DISCOUNT, 1.0) / tokens
            full = np.where(known, np.log10(own + 10.0 ** spelling), 0.0)
            values = np.stack([full, base, known], axis=1)
            sums = segment_sums(values[codes], bounds)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            rare = ~known[codes]
            keys, n = np.unique(row[rare] * len(words) + codes[rare], return_counts=True)
            listed = bounds_of(np.bincount(keys // max(1, len(words)), minlength=len(batch)))
            rest = pa.ListArray.from_arrays(pa.array(listed, pa.int32()), pa.StructArray.from_arrays(
                [words.take(pa.array(keys % max(1, len(words)))), pa.array(n),
                 pa.array(spelling[keys % max(1, len(words))])], names=["word", "n", "spelling"]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first + np.arange(len(batch))), pa.array(np.diff(bounds) + 1),
                 pa.array(sums[:, 2].astype(np.int64) + (documents > 0)),
                 pa.array(sums[:, 1] + math.log10(documents + 1) - floor),
                 pa.array(sums[:, 0] + end_score), rest],
                names=["doc", "_row", "n_tokens", "n_known", "base_score", "score", "_rest"])
            first += len(batch)

    kept = [c for c in docs.columns if c not in ("n_tokens", "n_known", "base_score", "score") or c == text_col]
    whole = docs.select(F.struct(*kept).alias("doc"), F.col(text_col).alias("text"))
    scored = staged(whole.mapInArrow(score, f"doc {whole.schema['doc'].dataType.simpleString()}, _row long, "
                                            "n_tokens long, n_known long, base_score double, score double, "
                                            "_rest array<struct<word: string, n: long, spelling: double>>"), "scored")
    # Frequent words are counted above, so no word here has a large share of the rows.
    count = F.coalesce(F.col("_count"), F.lit(0))
    full = F.when(count > 0, F.log10((count - DISCOUNT) / tokens + F.pow(F.lit(10.0), "spelling"))).otherwise(
        F.col("spelling"))
    rest = (scored.select("_row", F.inline("_rest")).join(model.counts.withColumnRenamed("n", "_count"), "word", "left")
            .groupBy("_row").agg(F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("_known"),
                                 F.sum(F.col("n") * (F.log10(count + 1) - floor)).alias("_base"),
                                 F.sum(F.col("n") * full).alias("_full")))
    return (scored.drop("_rest").join(rest, "_row", "left")
            .select(*[F.col("doc")[c].alias(c) for c in kept], "n_tokens",
                    (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("_full", F.lit(0.0))).alias("score")))


def run_text_likelihood(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Score all documents under a model of six sevenths of them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = fit_word_model(docs.filter(~held_out), path)
    marked = docs.select(F.struct("doc_id", held_out.alias("held_out")).alias("key"), "text")
    return score_documents(marked, model).select(
        "key.doc_id", "key.held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
