"""Mix the documents of several sources to target weights.

The words of each source form one stream, cut into blocks of fixed length. Each
source gets as many block slots as its target asks for; a multinomial draw spreads
them over the output shards, and a pseudorandom permutation of the source's blocks,
a new one for each pass over the source, says which block fills which slot. Blocks
and slots then meet in a join on the block number, so a large source is spread over
all tasks like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.storage import staged
from tiffin.operators.numbering import global_row_number

WORD, BLANK = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]"

#: Words in a block, and the mean number of blocks in an output shard.
BLOCK_WORDS, SHARD_BLOCKS = 64, 8192

#: Sources in code-point order take these weights in turn.
WEIGHTS = (5.0, 2.0, 1.0)

#: No source is repeated more often than this.
MOST_PASSES = 3


def source_targets(sizes: Sequence[int], weights: Sequence[float], most_passes: float = MOST_PASSES) -> list[float]:
    """Words that each source gives: shares of the total by weight, at most ``most_passes`` times its size.

    What a capped source cannot give is shared among the others by weight.
    """
    targets, open_to, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_to:
        share = left / sum(weights[i] for i in open_to)
        capped = {i for i in open_to if share * weights[i] > most_passes * sizes[i]}
        for i in capped or open_to:
            targets[i] = float(most_passes * sizes[i]) if capped else share * weights[i]
        if not capped:
            break
        open_to -= capped
        left -= sum(targets[i] for i in capped)
    return targets


def _permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``index`` in a pseudorandom permutation of range(size): a Feistel network, walked until in range."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out, rest = index.astype(np.uint64), np.arange(len(index))
    while len(rest):
        left, right = out[rest] >> half, out[rest] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 8 + turn) & (2 ** 63 - 1))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[rest] = left << half | right
        rest = rest[out[rest] >= size]
    return out.astype(np.int64)


def _shard_counts(shard: int, shards: int, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard's slots of each source and how many lie in the shards before it.

    The multinomial draw over all shards is made by halving: a binomial draw sends
    each source's slots to either half. Every shard follows its own path down, so all
    agree without a common table, and the counts add up to ``slots`` exactly.
    """
    low, high, before = 0, shards, np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        first = np.random.default_rng([seed, low, high]).binomial(slots, (middle - low) / (high - low))
        if shard < middle:
            high, slots = middle, first
        else:
            low, slots, before = middle, slots - first, before + first
    return slots, before


def _fill_shards(batches: Iterator[pa.RecordBatch], shards: int, slots: list[int], blocks: list[int],
                 seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.column(0).to_pylist():
            counts, before = _shard_counts(shard, shards, np.array(slots, np.int64), seed)
            for number in np.flatnonzero(counts):
                turns = np.arange(before[number], before[number] + counts[number])
                passes, places = np.divmod(turns, blocks[number])
                found = np.empty_like(places)
                for turn in np.unique(passes):
                    same = passes == turn
                    found[same] = _permuted(places[same], blocks[number], hash((seed, int(number), int(turn))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(turns), x, np.int32)) for x in (shard, number)]
                    + [pa.array(passes.astype(np.int32)), pa.array(found)],
                    names=["shard", "source_no", "pass", "block"])


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = MOST_PASSES, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
             keep: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide which words of which document go to which output shard.

    Returns (documents, pieces). ``documents`` has one row per input row: ``row`` (a
    number of its own), ``doc`` (a struct of the columns to ``keep``, or of all), ``size``
    (words), ``source_size`` and ``target`` of its source. ``pieces`` has row, shard, pass,
    first_word and n_words of each stretch that the mix takes. Null is a source like any
    other, the last one; a null text has no words. No document gives more than
    ``most_passes`` times its words, and each source meets its target to within two blocks.
    The result depends on rows and seed alone. The list of sources is held on the driver.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct(*(keep or docs.columns)).alias("doc"), F.col(source_col).alias("source"),
                        F.xxhash64(F.lit(seed), id_col, text_col).alias("place"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("place"), F.col("size")]
    numbered = global_row_number(sized, order, lambda name, frame: staged(frame, f"mix-{name}"), name="row",
                                 running_sum="size", running_name="upto")
    totals = sorted(numbered.groupBy("source").agg(F.sum("size").alias("n")).collect(),
                    key=lambda x: (x["source"] is None, (x["source"] or "").encode()))
    sizes = [x["n"] for x in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_passes)
    blocks = [-(-n // block_words) for n in sizes]
    slots = []
    for size, target, n in zip(sizes, targets, blocks):
        whole = min(most_passes, int(target // size)) if size else 0
        slots.append(whole * n + min(n, round((target - whole * size) / block_words)))
    sources = spark.createDataFrame(
        [(i, x["source"], x["n"], targets[i], sum(sizes[:i])) for i, x in enumerate(totals)],
        "source_no int, source string, source_size long, target double, source_start long")
    placed = (numbered.withColumnRenamed("source", "own_source")
              .join(sources, F.col("own_source").eqNullSafe(F.col("source")))
              .withColumn("start", F.col("upto") - F.col("size") - F.col("source_start")))
    documents = placed.select("row", "doc", "size", "source_size", "target")
    shards = max(1, -(-sum(slots) // shard_blocks))
    filled = spark.range(shards).mapInArrow(
        partial(_fill_shards, shards=shards, slots=slots, blocks=blocks, seed=seed),
        "shard int, source_no int, pass int, block long")
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    stretches = (placed.filter("size > 0").select("row", "source_no", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
        .alias("block")).select("row", "source_no", "block", (first - F.col("start")).alias("first_word"),
                                (last - first).alias("n_words")))
    # Both sides grow with the corpus, though the planner takes the made-up slots for few.
    pieces = (filled.hint("merge").join(stretches, ["source_no", "block"])
              .select("row", "shard", "pass", "first_word", "n_words"))
    return documents, pieces


#: Where a row of the mixed corpus belongs: output shard, pass over its source, and first word in its document.
PLACE_COLUMNS = ["shard", "pass", "first_word"]


def mix_documents(docs: DataFrame, text_col: str = "text", with_places: bool = False, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, and ``PLACE_COLUMNS`` if asked for, in place of any so named.

    Each row holds one unbroken stretch of a document that a pass puts in one shard, with
    its white space as it was; words with a gap between them never share a row. The
    stretches of a whole pass over a document, in order, make up its text. Options as in
    ``plan_mix``.
    """
    documents, pieces = plan_mix(docs, text_col=text_col, **options)
    ordered = Window.partitionBy("row", "shard", "pass").orderBy("first_word")
    behind = F.lag(F.col("first_word") + F.col("n_words")).over(ordered)
    cuts = (pieces.repartition("row")  # serves the window, both groupings and the join
            .withColumn("opens", F.when(behind.isNull() | (behind != F.col("first_word")), F.col("first_word")))
            .withColumn("start", F.last("opens", ignorenulls=True).over(ordered))
            .groupBy("row", "shard", "pass", "start").agg(F.sum("n_words").alias("n"))
            .groupBy("row").agg(F.collect_list(F.struct("shard", "pass", "start", "n")).alias("cuts")))
    # A word with the white space behind it; the first one also has what stands before it.
    words = F.regexp_extract_all(F.col("doc")[text_col], F.lit(rf"{BLANK}*{WORD}{BLANK}*"), F.lit(0))
    # The outer transform binds the words, so that they are split once for all cuts.
    stretches = F.flatten(F.transform(F.array(words), lambda own: F.transform("cuts", lambda x: F.struct(
        x["shard"].alias("shard"), x["pass"].alias("pass"), x["start"].alias("first_word"),
        F.array_join(F.slice(own, (x["start"] + 1).cast("int"), x["n"].cast("int")), "").alias("text")))))
    places = PLACE_COLUMNS if with_places else []
    kept = [c for c in docs.columns if c not in places]
    others = [F.col("doc")[c].alias(f"_{i}") for i, c in enumerate(kept) if c != text_col]
    mixed = documents.join(cuts, "row").select(*others, F.explode(stretches).alias("stretch"))
    return mixed.select(*[F.col("stretch.text" if c == text_col else f"_{i}").alias(c) for i, c in enumerate(kept)],
                        *[F.col(f"stretch.{c}") for c in places])


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with the size and target of its source."""
    documents, pieces = plan_mix(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep=["doc_id"])
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
