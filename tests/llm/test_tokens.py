"""Token tables and byte-pair encoding against the tokenizers library itself."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tiffin.llm.bpe import bpe_decode, bpe_encode, encode_texts
from tiffin.llm.packed_tokens import END_ID, pack, read_packed_tokens, unpack, write_packed_tokens


def ids_of(value):
    return np.frombuffer(value, "<u4").tolist()


def test_encode_and_decode_as_the_library_does(texts, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    encoded = texts.select("text", bpe_encode("text", tokenizer_file).alias("ids"))
    for row in encoded.select("text", "ids", bpe_decode("ids", tokenizer_file).alias("back")).collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert ids_of(row["ids"]) == want
        assert row["back"] == library.decode(want, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.one_of(st.text(st.characters(codec="utf-8", max_codepoint=0x24F), max_size=40),
                 st.text("ab\u0301\u0327\u1df8\u0f39\u1ab0\u3099かがΣσ천", max_size=12)))
@example("a\u0301\u1df8")
def test_any_text_encodes_alike(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert ids_of(encode_texts(pa.array([text]), path)[0].as_py()) == Tokenizer.from_file(path).encode(
        text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (unpack(packed, bits, 0, 1000) == ids).all()
    assert (unpack(packed, bits, 313, 520) == ids[313:520]).all()


@pytest.mark.parametrize("block_tokens", [50, 1 << 16])
def test_token_table_holds_every_document_in_order(spark, texts, tokenizer_file, block_tokens):
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    write_packed_tokens(texts, path, tokenizer_file, block_tokens=block_tokens)
    library, start = Tokenizer.from_file(tokenizer_file), 0
    got = sorted(read_packed_tokens(spark, path).collect(), key=lambda r: r["start"])
    rows = sorted(texts.select("doc_id", "text").collect(), key=lambda r: (r[0] or -1, r[1] or ""))
    assert len(got) == len(rows)
    for found, (doc_id, text) in zip(got, rows):
        want = library.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert (found["doc_id"], found["start"], found["n_tokens"]) == (doc_id, start, len(want))
        assert ids_of(found["ids"]) == want
        start += len(want)
    assert read_packed_tokens(spark, path, doc_id=8).count() == 1


def test_no_rows(spark, texts, tokenizer_file):
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    write_packed_tokens(texts.limit(0), path, tokenizer_file)
    assert read_packed_tokens(spark, path).count() == 0
