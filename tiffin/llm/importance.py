"""Draw documents that resemble a target collection (importance resampling).

Words and runs of words are hashed into buckets. A bucket's gain says how much more
common it is in the target than in the corpus, and a document weighs the mean gain of
its features. With random noise added to the weights, the highest scores are a draw
without replacement in proportion to the weights.

Exact ranks come from parallel sorting by regular sampling: every partition sorts its
own run and names regular samples, these give the splitters, each segment between two
splitters is exchanged and sorted by one task, and the numbers of rows in the segments
before it turn places into ranks. Segments behind the last drawn rank are never moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.batches import bounded, split_words
from tiffin.llm.storage import staged

BUCKETS = 10_000

#: Documents with fewer words are never drawn.
LEAST_WORDS = 20

#: Regular samples that each sorted run gives.
RUN_SAMPLES = 64

#: Every byte as a word sees it: A-Z lower-cased, other ASCII signs but digits and a-z blank.
_WORD_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)],
                       np.uint8)

LAST = np.iinfo(np.int64).max


def _plain_texts(texts: pa.Array) -> pa.Array:
    """Texts with A-Z lower-cased and blanks for ASCII signs; null becomes empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    octets = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    return pa.Array.from_buffers(pa.large_string(), len(texts),
                                 [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(_WORD_BYTES[octets])])


def _features(texts: pa.Array, most_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``most_words`` words, the text it stands in, and the texts' numbers of words."""
    words, codes, bounds = split_words(_plain_texts(texts))
    names = words.to_pylist()
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    buckets, owners = [], []
    for n in range(1, most_words + 1):
        starts = np.flatnonzero(np.arange(len(codes)) + n <= bounds[owner + 1])
        runs, place = np.unique(np.stack([codes[starts + k] for k in range(n)], axis=1), axis=0, return_inverse=True) \
            if n > 1 else (np.arange(len(names))[:, None], codes)
        keys = np.array([zlib.crc32(" ".join([names[i] for i in run]).encode()) % BUCKETS for run in runs.tolist()],
                        np.int64)
        buckets.append(keys[place.ravel()])
        owners.append(owner[starts])
    return np.concatenate(buckets), np.concatenate(owners), np.diff(bounds)


def _count_buckets(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in bounded(batches):
        counts += np.bincount(_features(batch.column(0), most_words)[0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame, text_col: str = "text", most_words: int = 1) -> np.ndarray:
    """Features of all texts in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(text_col).mapInArrow(partial(_count_buckets, most_words=most_words), "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target: thousandths of the log ratio of smoothed shares."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray, most_words: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        buckets, owners, n_words = _features(batch.column("text"), most_words)
        n = np.bincount(owners, minlength=len(batch))
        total = np.bincount(owners, gains[buckets], len(batch)).astype(np.int64)  # whole numbers, so exact
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
            names=["id", "n_words", "n_features", "weight"])


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string"))
    digits = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((digits + 0.5) / 2.0 ** 32)))


def _regular_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the run of a partition; return regular samples, each with the number of rows it stands for."""
    rows = list(batches)
    if not sum(map(len, rows)):
        return
    score, key = (np.concatenate([x.column(i).to_numpy() for x in rows]) for i in range(2))
    order = np.lexsort((key, -score))
    taken = order[np.arange(RUN_SAMPLES) * len(order) // RUN_SAMPLES]
    share = np.full(len(taken), len(order) / RUN_SAMPLES)
    yield pa.RecordBatch.from_arrays([pa.array(score[taken]), pa.array(key[taken]), pa.array(share)],
                                     names=["score", "key", "rows"])


def _segments(score: np.ndarray, key: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """The number of splitters (score, key) that a row does not precede."""
    n = len(splitters)
    order = np.lexsort((np.arange(n + len(score)) >= n, np.append(splitters[:, 1], key),
                        -np.append(splitters[:, 0], score)))
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(order < n)
    return found[n:]


def rank_highest(rows: DataFrame, percent: int, eligible: Column) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, ... for the highest scores among the ``eligible`` rows, null for all others.

    ``rows`` has long columns score and id and is read several times, so it should be a
    stored table. floor(percent * eligible rows / 100) rows get a rank; ties go to the smaller id, a
    null id last. The driver sees samples of each partition and one count for each segment.
    """
    spark = rows.sparkSession
    key = F.coalesce("id", F.lit(LAST))
    samples = (rows.filter(eligible).select("score", key.alias("key"))
               .mapInArrow(_regular_samples, "score long, key long, rows double").toPandas())
    samples = samples.sort_values(["score", "key"], ascending=[False, True])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    upto = samples["rows"].cumsum().to_numpy()
    cuts = np.unique(np.searchsorted(upto, np.arange(1, parts) * (upto[-1] / parts))) if len(upto) else []
    splitters = samples[["score", "key"]].to_numpy(np.int64)[cuts].reshape(-1, 2)

    @F.arrow_udf("int")
    def segment_of(score: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(_segments(score.to_numpy(), key.to_numpy(), splitters).astype(np.int32))

    placed = rows.withColumn("segment", F.when(eligible, segment_of("score", key)))
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for row in placed.groupBy("segment").count().filter("segment is not null").collect():
        sizes[row["segment"]] = row["count"]
    before = np.cumsum(sizes) - sizes
    drawn = percent * int(sizes.sum()) // 100
    last = int(np.searchsorted(before, drawn))  # segments from here on start behind the last drawn row
    within = Window.partitionBy("segment").orderBy(F.desc("score"), key)
    place = F.element_at(F.lit(before.tolist()), F.col("segment") + 1) + F.row_number().over(within)
    ranked = (placed.filter(F.col("segment") < last).repartitionById(len(sizes), F.col("segment"))
              .withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    others = placed.filter(F.col("segment").isNull() | (F.col("segment") >= last))
    return ranked.unionByName(others.withColumn("rank", F.lit(None).cast("long"))).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, most_words: int = 1, seed: int = 2024,
             least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of a hundred.

    Returns one row per row of ``docs``: its id, n_words, n_features, weight, score and rank;
    undrawn documents have a null rank. Features are all runs of 1 to ``most_words`` words. A null
    or empty text has no features and weighs 0; an empty target makes rare words count most.
    Repeated rows have equal scores and are drawn one by one. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, most_words), bucket_counts(target, text_col, most_words))
    weighed = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .mapInArrow(partial(_weigh, gains=gains, most_words=most_words),
                           "id long, n_words long, n_features long, weight long"))
    scored = staged(weighed.withColumn("score", F.col("weight") + _noise("id", seed)), "importance-scores")
    return rank_highest(scored, percent, F.col("n_words") >= least_words).withColumnRenamed("id", id_col)


def run_importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of all documents by their likeness to the benchmark's texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    drawn = resample(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
