"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martforge.llm import queries
from martforge.llm.training.bpe import ByteBpe, decode_documents, encode_documents
from tests.llm.support import (
    generate_random_words,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_rows

SPACES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0"]
FRAGMENTS = [*SPACES, "'s", "'LL", "'", "<|endoftext|>", "<|endof", "the", "aaa", "7"]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encode_matches_library_and_round_trips(vocabulary, library_tokenizer, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encode_matches_library_across_code_points(vocabulary, library_tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[i : i + 512])
        for i in range(0, len(code_points), 512)
    ]
    expected = [
        encoding.ids
        for encoding in library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids, expected_ids in zip(texts, actual, expected)
        if ids != expected_ids
    ] == []


@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300), max_size=12))
def test_decode_matches_library(vocabulary, library_tokenizer, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_round_trips_edge_case_rows_and_long_words(
    documents, vocabulary, library_tokenizer
):
    words = generate_random_words(random.Random(4), 40_000)
    texts = [
        None,
        "",
        "a" * 128,
        "a" * 129,
        " " * 50_000 + "x",
        "".join(words),
        " ".join(words),
        "漢字" * 500,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    result_df = decode_documents(
        encode_documents(with_conflicting_columns(documents(*rows)), vocabulary),
        vocabulary,
    )
    expected = [
        (i, library_tokenizer.encode(text or "").ids, text or "", "mine")
        for i, text in rows
    ]
    assert_rows(result_df.select("doc_id", "token_ids", "text", "key"), expected)


def test_decode_skips_null_and_unknown_ids(frame, vocabulary):
    ids_df = frame("token_ids array<int>", (None,), ([64, None, -1, 99_999, 65],))
    assert_rows(decode_documents(ids_df, vocabulary).select("text"), [("",), ("ab",)])


def test_sample_corpus_matches_library(spark, sample_dir, library_tokenizer):
    rows = read_sample_rows(sample_dir, "documents")
    encodings = library_tokenizer.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    expected = [
        (
            row["doc_id"],
            len(encoding.ids),
            sha256(",".join(map(str, encoding.ids))),
            sha256(row["text"]),
        )
        for row, encoding in zip(rows, encodings)
    ]
    assert_rows(queries.document_tokens(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(documents):
    assert queries.audit_token_round_trip(documents()).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
