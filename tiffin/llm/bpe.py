"""Byte-pair encoding and decoding with a public vocabulary file, in numpy.

The merge table of a ``tokenizers`` JSON file is held as sorted pair keys. The
symbols of many words lie in one flat array; each round looks up the rank of every
neighbouring pair by binary search, finds each word's lowest rank and merges its
occurrences, until no word has a pair left. Only distinct words are merged.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from tiffin.llm.batches import binary_array, bounds_of, gather, in_runs, runs, split_words

#: Words whose token ids are laid out at once.
WORDS_AT_ONCE = 400_000

#: Bytes of text whose distinct words are encoded together.
ENCODED_BYTES = 12 << 20

#: The library's own composition of characters: Python's knows other combining marks.
NFC = normalizers.NFC()

#: Words without one compose alike in both, and Python is faster.
MARK = regex.compile(r"\p{M}")

#: Distinct words that are merged together; their symbols take many times the words' size.
MERGED_WORDS = 1 << 14

NO_RANK = np.int64(1) << 40


class WordBpe:
    """A word-level byte-pair encoder: lower-cased words, an end-of-word mark, no white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        vocabulary, end = dict(model["vocab"]), model["end_of_word_suffix"]
        split = next(x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.pattern = regex.compile(split + r"|\n")
        vocabulary |= {x["content"]: x["id"] for x in added}
        self.special = {x["content"]: x["id"] for x in added}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = np.full(max(vocabulary.values()) + 1, "", dtype=object)
        for name, number in vocabulary.items():
            names[number] = name
        self.names = pa.array(names, pa.string())
        letters = _byte_letters()
        self.byte_ids = np.array([vocabulary[x] for x in letters], np.int64)
        self.last_byte_ids = np.array([vocabulary[x + end] for x in letters], np.int64)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        left, right, whole = (np.array([vocabulary[x] for x in side], np.int64) for side in
                              ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        keys = left << 32 | right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], whole

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, by binary search over the sorted pair keys."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each distinct word, side by side, and their bounds."""
        _, offsets, data = pa.array(words, pa.large_string()).buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offset: words.offset + len(words) + 1]
        octets = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data else np.empty(0, np.uint8)
        bounds = bounds - bounds[0]
        symbols = self.byte_ids[octets]
        ends = bounds[1:] - 1
        symbols[ends] = self.last_byte_ids[octets[ends]]
        word = np.repeat(np.arange(len(words)), np.diff(bounds))
        done_symbols, done_words = [], []
        ranks = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(symbols))
            active = np.repeat(lowest < NO_RANK, sizes)
            done_symbols.append(symbols[~active])
            done_words.append(word[~active])
            lowest = np.repeat(lowest, sizes)[active]
            symbols, word, ranks = symbols[active], word[active], ranks[active]
            hits = np.flatnonzero(ranks == lowest)
            # In a run such as "aaa" pairs overlap: every second one merges, from the left.
            run_start = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, hits, 0))
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            symbols, word, ranks = symbols[kept], word[kept], ranks[kept]
            hits -= np.arange(len(hits))
            touched = np.unique(np.concatenate([hits, hits[hits > 0] - 1]))
            paired = touched[touched + 1 < len(symbols)]
            paired = paired[word[paired] == word[paired + 1]]
            ranks[touched] = NO_RANK
            ranks[paired] = self.rank(symbols[paired], symbols[paired + 1])
        words_done = np.concatenate([np.empty(0, np.int64), *done_words])
        order = np.argsort(words_done, kind="stable")
        return (np.concatenate([np.empty(0, np.int64), *done_symbols])[order].astype(np.uint32),
                bounds_of(np.bincount(words_done, minlength=len(words))))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts without ASCII white space or special tokens."""
        if not pieces:
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        text = "\n".join([x if x.isascii() or (not MARK.search(x) and unicodedata.is_normalized("NFC", x))
                          else NFC.normalize_str(x) for x in pieces])
        # Lower-case each letter by itself: only the final sigma depends on its neighbours.
        found = pa.array(self.pattern.findall(text.replace("Σ", "σ").lower()), pa.string()).dictionary_encode()
        codes, distinct = found.indices.to_numpy(zero_copy_only=False), found.dictionary
        line_break = pc.index(distinct, "\n").as_py()
        breaks = np.flatnonzero(codes == line_break)
        bounds = np.concatenate([[0], breaks - np.arange(len(breaks)), [len(codes) - len(breaks)]])
        ids, id_bounds = self.merge(distinct)
        ids, placed = gather(ids, id_bounds, codes[codes != line_break])
        return ids, placed[bounds]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words without ASCII white space; special tokens may stand within them."""
        if len(words) > MERGED_WORDS:
            parts = [self.encode_words(words.slice(at, MERGED_WORDS)) for at in range(0, len(words), MERGED_WORDS)]
            return (np.concatenate([ids for ids, _ in parts]),
                    bounds_of(np.concatenate([np.diff(bounds) for _, bounds in parts])))
        marked = pc.match_substring_regex(words, "|".join(map(regex.escape, self.special)))
        if not pc.any(marked).as_py():
            return self.encode_pieces(words.to_pylist())
        split = [self.special_pattern.split(x) if m else [x] for x, m in zip(words.to_pylist(), marked.to_pylist())]
        flat = [x for pieces in split for x in pieces]
        special = np.array([self.special.get(x, -1) if len(x) > 2 else -1 for x in flat])
        ids, bounds = self.encode_pieces(["" if s >= 0 else x for x, s in zip(flat, special)])
        places = np.flatnonzero(special >= 0)
        ids = np.insert(ids, bounds[places], special[places].astype(np.uint32))
        bounds = bounds + np.concatenate([[0], np.cumsum(special >= 0)])
        return ids, bounds[bounds_of(np.fromiter(map(len, split), np.int64, len(split)))]


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode_texts(texts: pa.Array, path: str) -> pa.Array:
    """Token ids of each text as little-endian unsigned 32-bit integers."""
    words, codes, bounds = split_words(texts)
    ids, id_bounds = load_bpe(path).encode_words(words)
    parts = []
    for low, high in runs(np.diff(bounds), WORDS_AT_ONCE):
        found, placed = gather(ids, id_bounds, codes[bounds[low]:bounds[high]])
        parts.append(binary_array(found.astype("<u4"), placed[bounds[low:high + 1] - bounds[low]]))
    return pa.concat_arrays(parts or [pa.array([], pa.binary())])


def decode_texts(encoded: pa.Array, path: str) -> pa.Array:
    """The vocabulary's token strings of each value, joined by a blank; null stays null."""
    names = load_bpe(path).names
    sizes = pc.fill_null(pc.binary_length(encoded), 0).to_numpy(zero_copy_only=False) // 4
    parts = []
    for low, high in runs(sizes, 2 * WORDS_AT_ONCE):
        ids = np.frombuffer(b"".join(x for x in encoded.slice(low, high - low).to_pylist() if x), "<u4")
        lists = pa.ListArray.from_arrays(pa.array(bounds_of(sizes[low:high]), pa.int32()),
                                         names.take(pa.array(ids)))
        parts.append(pc.binary_join(lists, " "))
    joined = pa.concat_arrays(parts or [pa.array([], pa.string())])
    return pc.if_else(encoded.is_null(), pa.scalar(None, pa.string()), joined)


def bpe_encode(text: Column | str, tokenizer_file: str) -> Column:
    """Column of token ids (binary, little-endian unsigned 32-bit) of whole texts.

    The ids are those that the ``tokenizers`` library gives without adding special
    tokens; a null or empty text gives no ids. ``tokenizer_file`` must be readable
    on every executor.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return in_runs(lambda own: encode_texts(own, tokenizer_file), texts, ENCODED_BYTES)

    return encode(text)


def bpe_decode(ids: Column | str, tokenizer_file: str) -> Column:
    """Column of texts decoded from ids as ``bpe_encode`` gives them, special tokens included."""
    @F.arrow_udf("string")
    def decode(encoded: pa.Array) -> pa.Array:
        return decode_texts(encoded, tokenizer_file)

    return decode(ids)


def run_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; returns digests of its ids and of the decoded text."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = (spark.read.parquet(f"{tables_dir}/documents.parquet")
               .select("doc_id", bpe_encode("text", path).alias("ids")))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe_decode("ids", path), 256).alias("decoded_sha256"))
