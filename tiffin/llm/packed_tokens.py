"""Token ids of a corpus in bit-packed blocks.

A packed table holds the token ids of all documents in ascending order of their
ids, each token in as few bits as the vocabulary needs. One row is one block of
whole documents: their ids, the offset of each document within the block, and
the packed bits. A block decodes on its own, so readers unpack blocks in parallel
and reach a single document through the column statistics of its block. The
table is written and read by Spark, on whatever storage the session can reach.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.llm.batches import binary_array, bounds_of, gather, runs, segment_sums, split_words
from tiffin.session import new_run_folder

#: Tokens after which a block ends; the document that crosses it stays whole.
BLOCK_TOKENS = 1 << 16

#: Encoded words that a Python worker keeps, at most.
KEPT_WORDS = 1_000_000

#: The last token of every document in the corpus table.
END_ID = 1


def bits_for(vocabulary_size: int) -> int:
    """Bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each, lowest bit first."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(octets, axis=1, count=bits, bitorder="little").ravel(),
                       bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a packed block; reads only their bytes."""
    first = start * bits
    octets = np.frombuffer(payload, np.uint8)[first // 8: (stop * bits + 7) // 8]
    flags = np.unpackbits(octets, bitorder="little")[first % 8:][: (stop - start) * bits]
    ids = np.zeros((stop - start, 4), np.uint8)
    packed = np.packbits(flags.reshape(-1, bits), axis=1, bitorder="little")
    ids[:, : packed.shape[1]] = packed
    return ids.view("<u4").ravel()


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(path: str, words: pa.Array, at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    tokenizer, ids, lengths = _tokenizer(path), [], []
    for start in range(0, len(words), at_once):
        found = [x.ids for x in tokenizer.encode_batch_fast(words.slice(start, at_once).to_pylist(),
                                                            add_special_tokens=False)]
        lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter((i for x in found for i in x), np.uint32, lengths[-1].sum()))
    return np.concatenate([np.empty(0, np.uint32), *ids]), bounds_of(np.concatenate([[], *lengths]))


class WordEncoder:
    """Encodes words with the tokenizers library and keeps what it has encoded for later batches."""

    def __init__(self, path: str, most: int = KEPT_WORDS):
        self.path, self.most = path, most
        self.words, self.ids, self.bounds = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each distinct word, side by side, and their bounds."""
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = len(self.words) + np.arange(len(new))
        added = words.take(pa.array(new))
        ids, bounds = _encode(self.path, added)
        all_words, all_ids = pa.concat_arrays([self.words, added]), np.concatenate([self.ids, ids])
        all_bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
        found = gather(all_ids, all_bounds, place)
        if len(all_words) > self.most:  # start again from the latest words
            all_words, (all_ids, all_bounds) = words, found
        if len(all_words) <= self.most:
            self.words, self.ids, self.bounds = all_words, all_ids, all_bounds
        return found


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _pack_documents(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int,
                    block_tokens: int) -> Iterator[pa.RecordBatch]:
    bits = bits_for(max(_tokenizer(tokenizer_file).get_vocab_size(), end_id + 1))
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        doc_ids = batch.column(0)
        words, codes, bounds = split_words(batch.column(1))
        ids, id_bounds = _encoder(tokenizer_file).encode(words)
        sizes = segment_sums(np.diff(id_bounds)[codes], bounds) + 1
        for low, high in runs(sizes, block_tokens):
            found, placed = gather(ids, id_bounds, codes[bounds[low]:bounds[high]])
            ends = placed[bounds[low + 1:high + 1] - bounds[low]]
            found = np.insert(found, ends, end_id)
            block = doc_ids.slice(low, high - low)
            offsets = bounds_of(sizes[low:high])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([len(found)], pa.int64()), pa.array([bits], pa.int32()),
                 block.slice(0, 1), block.slice(len(block) - 1, 1),
                 pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block),
                 pa.array([offsets[:-1]], pa.list_(pa.int64())), pa.array([pack(found, bits)], pa.binary())],
                names=["part", "before", "n_tokens", "bits", "first_id", "last_id", "ids", "offsets", "payload"])
            before += len(found)


def write_packed_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                        text_col: str = "text", end_id: int = END_ID,
                        block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, append ``end_id`` to each and write them as a packed table.

    Texts are cut at ASCII white space, which no token of a white-space-dropping
    tokenizer crosses, and each distinct piece is encoded once for a batch. A null
    or empty text gives the end token alone. Rows with equal ids are kept, ordered
    by text; null ids come first. Other columns are ignored. No rows give a table
    without rows. ``tokenizer_file`` must be readable on every executor.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("bits", T.IntegerType()),
        T.StructField("first_id", kind), T.StructField("last_id", kind),
        T.StructField("ids", T.ArrayType(kind)), T.StructField("offsets", T.ArrayType(T.LongType())),
        T.StructField("payload", T.BinaryType())])
    ordered = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    blocks = ordered.mapInArrow(partial(_pack_documents, tokenizer_file=tokenizer_file, end_id=end_id,
                                        block_tokens=block_tokens), schema)
    blocks.write.mode("errorifexists").parquet(path)


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, size, bits, doc_ids, offsets, payload = (batch.column(k)[row] for k in range(6))
            bounds = np.append(offsets.values.to_numpy(), size.as_py())
            ids = unpack(payload.as_buffer(), bits.as_py(), 0, size.as_py())
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(start.as_py() + bounds[:-1]), pa.array(np.diff(bounds)),
                 binary_array(ids, bounds)], names=["doc_id", "start", "n_tokens", "ids"])


def read_packed_tokens(spark: SparkSession, path: str, doc_id=None) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers. With ``doc_id`` only the
    blocks that can hold that document are read.
    """
    blocks = spark.read.parquet(path)
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(in_order), F.lit(0)).alias("parts_before")))
    if doc_id is not None:
        # Rows without an id come first, so only a block's first id can be null before a known one.
        blocks = blocks.filter((F.col("first_id").isNull() | (F.col("first_id") <= doc_id)) & (F.col("last_id") >= doc_id))
    schema = T.StructType([
        T.StructField("doc_id", blocks.schema["first_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    docs = (blocks.join(parts, "part")
            .select((F.col("parts_before") + F.col("before")).alias("start"), "n_tokens", "bits", "ids",
                    "offsets", "payload")
            .mapInArrow(_unpack_documents, schema))
    return docs if doc_id is None else docs.filter(F.col("doc_id") == doc_id)


def run_token_table(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the token ids of all documents, read the table back and digest each document's ids."""
    path = new_run_folder(spark, "packed-tokens")
    write_packed_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return (read_packed_tokens(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
