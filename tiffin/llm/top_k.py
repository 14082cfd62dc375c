"""Exact top-k inner-product search by distributed histogram selection.

All candidates are scored for every query, block against block. Histograms of the
scores, summed over the cluster and refined around each query's kth value, find
that value exactly; a last pass keeps what reaches it and breaks ties by id. Each
block pair reports only its own highest scores, as no others can matter, so what
moves between machines does not grow with the number of scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.storage import checkpointed, staged

#: Vectors in a block of queries and of candidates; a pair of blocks takes 32 MB of scores.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096

#: Query blocks that a task compares with a slice of the candidates.
QUERY_BLOCKS_AT_ONCE = 16

#: Tasks of a pass; beyond that each takes several slices.
MOST_TASKS = 4096

#: Greatest length of a scaled vector; its scores fit the search range.
LONGEST_VECTOR = 2.0 ** 29

#: Bins by which each pass narrows a query's range of scores.
BINS = 4096

LOWEST = np.iinfo(np.int64).min


def _vectors(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype("<i8")


def _candidate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors with the same number of components; each row gets a number of its own."""
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for start in range(0, len(same), CANDIDATE_BLOCK):
                rows = batch.take(pa.array(same[start:start + CANDIDATE_BLOCK]))
                ids, n = rows.column("id"), len(rows)
                bounds = pa.array([0, n], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size], pa.int32()), pa.array([first], pa.int64()),
                     pa.ListArray.from_arrays(bounds, ids),
                     pa.ListArray.from_arrays(bounds, rows.column("is_query")),
                     pa.array([_vectors(rows.column("vector")).tobytes()], pa.binary())],
                    names=["size", "first", "ids", "queries", "vectors"])
                first += n


def _query_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of candidate blocks that are queries."""
    for batch in batches:
        for block in batch.to_pylist():
            at = np.flatnonzero(np.array(block["queries"], bool))
            vectors = np.frombuffer(block["vectors"], "<i8").reshape(len(block["ids"]), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), block["size"], np.int32)), pa.array(block["first"] + at),
                 pa.array([block["ids"][i] for i in at], pa.int64()),
                 pa.array([vectors[i].tobytes() for i in at], pa.binary())],
                names=["size", "row", "query_id", "vector"])


def _query_block(rows: pa.Table) -> pa.Table:
    """One row for all queries of a block."""
    columns = {x: [rows.column(x).to_pylist()] for x in ("row", "low", "width", "above")}
    return pa.table({"block": rows.column("block").slice(0, 1), "size": rows.column("size").slice(0, 1)}
                    | {k: pa.array(v, pa.list_(pa.int64())) for k, v in columns.items()}
                    | {"queries": pa.array([b"".join(rows.column("vector").to_pylist())], pa.binary())})


def _scores(pair: dict) -> tuple[np.ndarray, np.ndarray]:
    """Scores of a block pair, a row for each query, without a query's own row; and the query's row numbers."""
    rows = np.array(pair["row"], np.int64)
    queries = np.frombuffer(pair["queries"], "<i8").reshape(len(rows), -1)
    vectors = np.frombuffer(pair["vectors"], "<i8").reshape(len(pair["ids"]), -1)
    reach = [np.abs(x.astype(float)).max(initial=0) for x in (queries, vectors)]
    if reach[0] * reach[1] * queries.shape[1] < 2.0 ** 53:  # exact in floating point
        found = (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    else:
        found = queries @ vectors.T
    own = rows - pair["first"]
    at = np.flatnonzero((own >= 0) & (own < len(vectors)))
    found[at, own[at]] = LOWEST
    return found, rows


def _compare(score: Callable[..., pa.Table], k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that compares each candidate block of a group with each of its query blocks, one pair at a time."""
    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        blocks = queries.to_pylist()
        return pa.concat_tables([score(None, k)] + [
            score(block | other, k) for other in candidates.to_pylist() for block in blocks])
    return compare


def _histograms(pair: dict | None, k: int) -> pa.Table:
    """Bins of each query's range with the counts of a block's scores, highest k scores at most; none without a pair."""
    rows, keys, counts = np.empty(0, np.int64), np.empty((2, 0), np.int64), np.empty(0, np.int64)
    if pair:
        found, rows = _scores(pair)
        low, width = (np.array(pair[x], np.int64)[:, None] for x in ("low", "width"))
        found[found >= low + BINS * width] = LOWEST
        if found.shape[1] > k:
            found = np.partition(found, found.shape[1] - k, axis=1)[:, -k:]
        at, nth = np.nonzero(found >= np.maximum(low, LOWEST + 1))
        bins = (found[at, nth] - low[at, 0]) // width[at, 0]
        keys, counts = np.unique(np.stack([at, bins]), axis=1, return_counts=True)
    return pa.table({"row": rows[keys[0]], "bin": keys[1], "n": counts})


def _winners(pair: dict | None, k: int) -> pa.Table:
    """Scores that reach the kth value; of a block's equal ones only the k smallest ids; none without a pair."""
    rows, scores, ids = np.empty(0, np.int64), np.empty(0, np.int64), []
    if pair:
        found, rows = _scores(pair)
        low = np.array(pair["low"], np.int64)[:, None]
        at, nth = np.nonzero(found >= np.maximum(low, LOWEST + 1))
        scores = found[at, nth]
        known = np.array([np.iinfo(np.int64).max if x is None else x for x in pair["ids"]], np.int64)[nth]
        order = np.lexsort((known, -scores, at))
        first = np.searchsorted(at[order], at[order])
        order = order[np.arange(len(order)) - first < k]
        rows, scores, ids = rows[at[order]], scores[order], [pair["ids"][i] for i in nth[order]]
    return pa.table({"row": rows, "vec_id": pa.array(ids, pa.int64()), "score": scores})


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The k rows with the highest integer inner product for each query row.

    A component x counts as floor(scale * x). Returns query_id, rank (from 1),
    vec_id and score; equal scores rank by smaller vec_id, a null id last. A query
    is compared with every row but itself, also with its own repeats, and gets
    fewer than k rows if there are fewer. Vectors that are null or hold a null or
    non-finite component take no part; vectors of different lengths do not meet.
    Scores must stay within 2**58 either way; longer vectors raise a ValueError. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.filter(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("size"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    blocks = staged(rows.mapInArrow(_candidate_blocks, "size int, first long, ids array<long>,"
                                                       "queries array<boolean>, vectors binary"), "vector-blocks")
    queries = checkpointed(blocks.mapInArrow(_query_rows, "size int, row long, query_id long, vector binary"))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(query_blocks)))
    # A task gets about one block of candidates and a bounded number of query blocks, however many there are.
    slices, parts = max(1, blocks.count()), math.ceil(query_blocks / QUERY_BLOCKS_AT_ONCE)
    candidates = blocks.select(
        "size", "first", "ids", "vectors", F.pmod(F.xxhash64("first"), F.lit(slices)).alias("slice"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    together = ["size", "part", "slice"]
    candidates = candidates.repartition(min(slices * parts, MOST_TASKS), *together)

    def compared(state: DataFrame, score: Callable[..., pa.Table], schema: str) -> DataFrame:
        grouped = (queries.join(state, "row").select("block", "size", "row", "low", "width", "above", "vector")
                   .groupBy("size", "block").applyInArrow(
                       _query_block, "block long, size int, row array<long>, low array<long>, width array<long>,"
                                     "above array<long>, queries binary"))
        spread = grouped.withColumn("part", F.pmod("block", F.lit(parts)).cast("int")).withColumn(
            "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
        # Not a join: the query blocks, small as stored but repeated for each slice, must not be broadcast.
        return candidates.groupBy(*together).cogroup(spread.groupBy(*together)).applyInArrow(_compare(score, k), schema)

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    if longest > LONGEST_VECTOR:
        raise ValueError(f"a scaled vector is {longest:.3g} long, more than {LONGEST_VECTOR:.3g}")
    reach = int(longest ** 2) + 1
    width = BINS ** next(n for n in range(6) if BINS ** (n + 1) >= 2 * reach + 1)
    state = queries.select("row", F.lit(-reach).cast("long").alias("low"), F.lit(width).cast("long").alias("width"),
                           F.lit(0).cast("long").alias("above"))
    from_top = Window.partitionBy("row").orderBy(F.desc("bin"))
    while True:
        counts = (compared(state, _histograms, "row long, bin long, n long")
                  .groupBy("row", "bin").agg(F.sum("n").alias("n")))
        # The bin that holds the kth value; with fewer than k candidates, the lowest bin with any.
        reached = (counts.join(state, "row")
                   .withColumn("up_to", F.col("above") + F.sum("n").over(from_top))
                   .withColumn("last", F.lead("bin").over(from_top).isNull())
                   .filter((F.col("up_to") - F.col("n") < k) & ((F.col("up_to") >= k) | F.col("last"))))
        state = checkpointed(reached.select(
            "row", (F.col("low") + F.col("bin") * F.col("width")).alias("low"),
            F.greatest(F.expr(f"width div {BINS}"), F.lit(1)).alias("width"),
            (F.col("up_to") - F.col("n")).alias("above")))
        if width == 1:
            break
        width //= BINS
    ranked = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (compared(state, _winners, "row long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .join(queries.select("row", "query_id"), "row")
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    return exact_top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
