"""Near-duplicate texts: a similarity join on word n-grams by MinHash label prefixes.

A text is the set of its five-word shingles. Every tree labels it with a row of MinHash
values; texts with a common label prefix are candidates. The prefix has one length for
all texts, as long as possible while texts at the threshold still meet in some tree with
the target recall. Candidates are verified on their whole shingle sets, in blocks, and each
block reports counts and its connected groups instead of pairs. Texts with equal sets
take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.batches import binary_array, bounded, bounds_of, in_runs, runs, segment_sums, split_words
from tiffin.llm.storage import checkpointed, staged

SHINGLE_WORDS, THRESHOLD = 5, 0.8

#: Trees of the forest, values in a full label, and the share of texts at the threshold that must meet.
TREES, LABEL_LENGTH, RECALL = 24, 12, 0.995

#: Texts of a bucket that are compared with each other or with another block at once.
BLOCK_TEXTS = 512

#: Shingles in a column block of the comparison.
SHINGLES_AT_ONCE = 4096

ODD = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, longest: int = LABEL_LENGTH,
                  recall: float = RECALL) -> int:
    """Shorten the label prefix until texts of this similarity share one in some tree often enough."""
    return next((n for n in range(longest, 1, -1) if 1 - (1 - threshold ** n) ** trees >= recall), 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each lower-cased word without the signs around it; 0 if nothing is left."""
    clean = pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    _, offsets, data = clean.cast(pa.large_string()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[: len(words) + 1]
    octets = np.frombuffer(data, np.uint8)[: bounds[-1]] if data else np.empty(0, np.uint8)
    place = (np.arange(len(octets)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    return _mixed(segment_sums(_mixed((place << np.uint64(8)) + octets + np.uint64(1)), bounds))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: the first row, the sorted distinct 48-bit shingle hashes of its texts, and their bounds.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, codes, bounds = split_words(texts)
    hashes = np.append(_word_hashes(words), np.uint64(0))
    named = hashes[codes] != 0
    codes, bounds = codes[named], bounds_of(named)[bounds]
    for low, high in runs(np.maximum(np.diff(bounds), 32), 1 << 20):
        own = hashes[np.append(codes[bounds[low]:bounds[high]], np.full(SHINGLE_WORDS, len(words)))]
        sizes = np.diff(bounds[low:high + 1])
        row = np.repeat(np.arange(high - low), sizes)
        left = np.repeat(bounds[low + 1:high + 1] - bounds[low], sizes) - np.arange(len(row))
        shingle = np.zeros(len(row), np.uint64)
        for k in range(SHINGLE_WORDS):
            shingle = _mixed(shingle + np.where(left > k, own[k:len(row) + k], np.uint64(0)))
        kept = (left >= SHINGLE_WORDS) | (left == np.repeat(sizes, sizes))
        keys = np.sort((row[kept].astype(np.uint64) << np.uint64(48)) | (shingle[kept] >> np.uint64(16)))
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        yield low, keys & np.uint64((1 << 48) - 1), bounds_of(
            np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=high - low))


def text_keys(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Sixteen bytes that tell shingle sets apart; the same for equal sets."""
    sums = np.stack([segment_sums(_mixed(shingles + x), bounds) for x in (np.uint64(1), ODD)], axis=1)
    return binary_array(sums.ravel(), 2 * np.arange(len(bounds)))


def _labels(shingles: np.ndarray, bounds: np.ndarray, trees: int, length: int) -> np.ndarray:
    """A hash of the label prefix of each text in each tree; texts without shingles have zeros."""
    full = np.flatnonzero(np.diff(bounds))
    labels = np.zeros((len(bounds) - 1, trees), np.uint64)
    seeds = np.random.default_rng(0).integers(1, 1 << 63, (trees, length), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for low, high in runs(np.diff(bounds)[full], 1 << 15):  # small enough to stay in the processor's cache
        rows = full[low:high]
        part = _mixed(shingles[bounds[rows[0]]:bounds[rows[-1] + 1]])
        starts = bounds[rows] - bounds[rows[0]]
        for tree in range(trees):
            label = np.full(len(rows), tree, np.uint64)
            for seed in seeds[tree]:
                label = _mixed(label ^ np.minimum.reduceat(part * seed, starts))
            labels[rows, tree] = label
    return labels


def _describe(batches: Iterator[pa.RecordBatch], trees: int, length: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        for low, shingles, bounds in shingle_sets(batch.column("text")):
            n = len(bounds) - 1
            labels = _labels(shingles, bounds, trees, length).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(low, n), text_keys(shingles, bounds),
                 pa.ListArray.from_arrays(pa.array(trees * np.arange(n + 1), pa.int32()), pa.array(labels),
                                          mask=pa.array(np.diff(bounds) == 0))], names=["id", "text_key", "labels"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        for low, shingles, bounds in shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(low, len(bounds) - 1), text_keys(shingles, bounds),
                 binary_array((shingles >> np.uint64(16)).astype("<u4"), bounds)], names=["id", "text_key", "shingles"])


def _overlaps(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Common shingles of each text of ``first`` with each of ``second``, by matrix products over shared shingles."""
    sizes = np.array([len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    result = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(shared.sum()), SHINGLES_AT_ONCE):
        low, high = np.searchsorted(column, [start, start + SHINGLES_AT_ONCE])
        used = np.zeros((len(sets), min(SHINGLES_AT_ONCE, int(shared.sum()) - start)), np.float32)
        used[row[low:high], column[low:high] - start] = 1
        result += used[first] @ used[second].T
    return result


def _verify(group: pa.Table, threshold: float) -> list[pa.RecordBatch]:
    """Links of each text in a pair of blocks, and the smallest key that it is linked to there."""
    rows = {x["text_key"]: x for x in group.to_pylist()}
    keys = sorted(rows)
    if len(keys) < 2:
        return []
    sets = [np.frombuffer(rows[k]["shingles"], "<u4") for k in keys]
    labels = np.array([rows[k]["labels"] for k in keys])
    block, tree = np.array([rows[k]["block"] for k in keys]), next(iter(rows.values()))["tree"]
    blocks = np.unique(block)
    first = np.flatnonzero(block == blocks[0])
    pair = next(iter(rows.values()))["pair"]
    second = first if pair[0] == pair[1] else np.flatnonzero(block != blocks[0])
    common, sizes = _overlaps(sets, first, second), np.array([len(x) for x in sets])
    a, b = np.nonzero(common >= threshold * (sizes[first][:, None] + sizes[second] - common) - 1e-3)
    a, b = first[a], second[b]
    a, b = (x[(a < b) if pair[0] == pair[1] else slice(None)] for x in (a, b))
    # A pair that also meets in an earlier tree is counted there.
    new = (labels[a] == labels[b]).argmax(axis=1) == tree
    a, b = a[new], b[new]
    if not len(a):
        return []
    links = np.bincount(np.concatenate([a, b]), minlength=len(keys))
    least = np.arange(len(keys))
    np.minimum.at(least, a, b)
    np.minimum.at(least, b, a)
    while True:  # the smallest key of each connected group
        before = least.copy()
        lower = np.minimum(least[a], least[b])
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)
        least = least[least]
        if (least == before).all():
            break
    linked = np.flatnonzero(links)
    return [pa.RecordBatch.from_arrays([pa.array([keys[i] for i in linked], pa.binary()),
                                        pa.array([keys[i] for i in least[linked]], pa.binary()),
                                        pa.array(links[linked])], names=["text_key", "least", "links"])]


def _verify_sorted(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Verify one group of equal ``bucket`` and ``pair`` after another."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        groups = pc.binary_join_element_wise(batch.column("bucket"), pc.cast(pc.list_element(batch.column("pair"), 0),
                                             pa.string()), pc.cast(pc.list_element(batch.column("pair"), 1), pa.string()),
                                             "/").dictionary_encode()
        cuts = [0, *(np.flatnonzero(np.diff(groups.indices.to_numpy())) + 1).tolist(), len(batch)]
        table = pa.Table.from_batches([batch])
        for low, high in zip(cuts[:-1], cuts[1:]):
            name = groups[low].as_py()
            if name != last and held:
                yield from _verify(pa.concat_tables(held), threshold)
                held = []
            held.append(table.slice(low, high - low))
            last = name
    if held:
        yield from _verify(pa.concat_tables(held), threshold)


def connected_groups(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's connected group: (node, least), from edges (node, other).

    Labels spread along edges and then jump to their own labels, so that even long chains
    settle in few rounds.
    """
    edges = checkpointed(edges.union(edges.select("other", "node")).filter("node <> other").distinct())
    labels = checkpointed(edges.groupBy("node").agg(F.min("other").alias("other"))
                          .select("node", F.least("node", "other").alias("least")))
    while True:
        near = (edges.join(labels.select(F.col("node").alias("other"), "least"), "other")
                .groupBy("node").agg(F.min("least").alias("near")))
        spread = labels.join(near, "node").select("node", F.least("least", "near").alias("next"), "least")
        ahead = labels.select(F.col("node").alias("next"), F.col("least").alias("jump"))
        moved = checkpointed(spread.join(ahead, "next").select("node", F.least("next", "jump").alias("next"), "least"))
        if moved.filter("next <> least").isEmpty():
            return labels
        labels = moved.select("node", F.col("next").alias("least"))


def group_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                trees: int = TREES, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Find near-duplicate texts. Returns (documents, texts).

    ``documents`` has id and text_key of every row; rows of equal shingle sets share a
    key. ``texts`` has for each key its group (the smallest key that links lead to) and
    links, the number of other texts with a similarity of ``threshold`` or more. A null
    text counts as empty; texts without words are equal to each other.
    """
    length = prefix_length(threshold, trees, recall=recall)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = staged(source.mapInArrow(partial(_describe, trees=trees, length=length),
                                         f"id {kind}, text_key binary, labels array<long>"), "text-labels")
    texts = described.groupBy("text_key").agg(F.min(F.struct("id", "labels")).alias("first"))
    spread = texts.select("text_key", F.posexplode("first.labels").alias("tree", "label"))
    # The same texts often meet in several trees; their first meeting is enough.
    member = F.xxhash64("text_key")
    buckets = (spread.groupBy("tree", "label")
               .agg(F.count("*").alias("n"), F.bit_xor(member).alias("members"), F.max(member).alias("top"))
               .filter("n > 1").groupBy("members", "top", "n").agg(F.min(F.struct("tree", "label")).alias("at"))
               .select("at.tree", "at.label", "n"))
    met = (spread.join(buckets, ["tree", "label"]).groupBy("text_key")
           .agg(F.collect_list(F.struct("tree", "label", "n")).alias("met")))
    met = texts.join(met, "text_key").select("text_key", "first.id", "first.labels", "met")
    shingles = source.mapInArrow(_shingle_rows, f"id {kind}, text_key binary, shingles binary")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("text_key"), blocks).cast("int")
    compared = (shingles.withColumnRenamed("id", "own_id").join(met, "text_key")
                .filter(F.col("own_id").eqNullSafe(F.col("id")))
                .select("text_key", "shingles", "labels", F.inline("met")).withColumn("block", own)
                .withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.array(
                    F.least("block", other), F.greatest("block", other)))))
                .withColumn("bucket", F.concat_ws("/", "tree", "label")).drop("label", "n")
                .repartition("bucket", "pair").sortWithinPartitions("bucket", "pair"))
    links = staged(compared.mapInArrow(partial(_verify_sorted, threshold=threshold),
                                       "text_key binary, least binary, links long"), "text-links")
    groups = connected_groups(links.select(F.col("text_key").alias("node"), F.col("least").alias("other")))
    counted = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    found = (texts.select("text_key").join(counted, "text_key", "left")
             .join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
             .select("text_key", F.coalesce("least", "text_key").alias("group"),
                     F.coalesce("links", F.lit(0)).alias("links")))
    return described.select("id", "text_key"), found


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Each row's id with its class and links.

    class_id is the smallest id among all documents that links connect, copies_of the
    smallest id of a document with the same words in a row, and n_links the number of
    other texts that are linked to this one. Options as in ``group_texts``.
    """
    documents, texts = group_texts(docs, id_col, **options)
    copies = documents.groupBy("text_key").agg(F.min("id").alias("copies_of"))
    named = checkpointed(texts.join(copies, "text_key"))
    classes = named.groupBy("group").agg(F.min("copies_of").alias("class_id"))
    return (documents.join(named.join(classes, "group"), "text_key")
            .select(F.col("id").alias(id_col), "class_id", "copies_of", F.col("links").alias("n_links")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one row of each near-duplicate class, that with the smallest id; the columns stay as they are."""
    documents, texts = group_texts(docs, id_col, text_col, **options)
    first = documents.groupBy("text_key").agg(F.min("id").alias("id"))
    kept = (texts.join(first, "text_key").groupBy("group")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("best")).select("best.text_key"))

    @F.arrow_udf("binary")
    def key_of(texts: pa.Array) -> pa.Array:
        return in_runs(lambda own: pa.concat_arrays(
            [text_keys(s, b) for _, s, b in shingle_sets(own)] or [pa.array([], pa.binary())]), texts)

    whole = F.struct(F.col(id_col).isNull().alias("_no_id"), F.col(id_col).alias("_id"), F.struct(*docs.columns).alias("doc"))
    return (docs.select(key_of(F.col(text_col)).alias("text_key"), whole.alias("whole")).join(kept, "text_key", "left_semi")
            .groupBy("text_key").agg(F.min("whole").alias("whole")).select("whole.doc.*"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
