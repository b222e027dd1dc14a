"""Tests for byte-level BPE: parity with the reference encoder and round-trip decoding."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargorisk.llm import bpe, queries
from tests.llm.corpus import to_multiset, documents, random_text

FRAGMENTS = [
    "a",
    "aa",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "0",
    "=",
    "é",
    "😀",
]
ASSIGNED_TEXT = st.text(st.characters(exclude_categories=["Cn", "Cs"]))


def encode_texts(tokenizer, texts) -> list[list[int]]:
    return [
        ids
        for _, batch in tokenizer.encode(enumerate(texts))
        for ids in batch.to_pylist()
    ]


@settings(deadline=None)
@given(st.lists(ASSIGNED_TEXT | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_arbitrary_text_matches_reference_encoder(tokenizer, published_encoder, texts):
    ids = encode_texts(tokenizer, texts)
    assert ids == [published_encoder.encode_ordinary(text) for text in texts]
    decoded = tokenizer.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_concatenated_vocabulary_tokens_match_reference_across_blocks(
    tokenizer, published_encoder, monkeypatch
):
    monkeypatch.setattr(bpe, "_BLOCK_DISTINCT_BYTES", 50_000)
    rng = random.Random(0)
    texts = [
        published_encoder.decode(rng.sample(range(50_256), 100)) for _ in range(150)
    ]
    texts += [texts[0].replace(" ", ""), "a" * 5001, "ab" * 3000, "-" * 777, " " * 300]
    assert encode_texts(tokenizer, texts) == published_encoder.encode_ordinary_batch(
        texts
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    long_text = random_text(random.Random(0), 200_000) + "z" * 500_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>"),
        (3, "again"),
        (3, "again"),
        (4, long_text),
    ]
    encoded_df = bpe.encode(documents(spark, rows), tokenizer)
    encoded_df = encoded_df.union(
        spark.sql("VALUES (5, NULL), (6, array(64, NULL, 65))")
    )
    expected = [(doc_id, (text or "").encode()) for doc_id, text in rows] + [
        (5, b""),
        (6, b"ab"),
    ]
    assert to_multiset(bpe.decode(encoded_df, tokenizer)) == Counter(expected)
    assert bpe.encode(documents(spark, []), tokenizer).isEmpty()


def test_sample_dataset_matches_reference_encoder(spark, sample_dir, published_encoder):
    def build_expected_row(doc):
        ids = published_encoder.encode_ordinary(doc.text)
        texts = " ".join(map(str, ids)), doc.text
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert to_multiset(queries.token_round_trip(spark, sample_dir)) == Counter(
        map(build_expected_row, docs)
    )


def test_rejects_unknown_token_ids_and_invalid_merge_ranks(tokenizer):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        tokenizer.decode(pa.array([[50_256]]))
    with pytest.raises(ValueError, match="nothing leads to"):
        bpe.Tokenizer(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
        )
