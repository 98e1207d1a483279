"""Tests for the byte-level BPE prefix tables and codec, using tiktoken as the reference."""

from __future__ import annotations

import base64
import random
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from foliomill.llm import byte_bpe
from foliomill.llm.queries import BYTE_RANKS
from foliomill.llm.vocabulary import vocabulary_path
from tests.llm.corpora import row_multiset, make_df, make_adversarial_corpus

TEXT_FRAGMENTS = [
    "a",
    "the",
    " ",
    "\n",
    "\t",
    "'s",
    "'",
    "é",
    "漢字",
    "\x1c",
    "\x85",
    "\xa0",
    "1",
    "=",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def rank_path() -> str:
    return vocabulary_path(BYTE_RANKS)


@pytest.fixture(scope="module")
def codec(rank_path) -> byte_bpe.Codec:
    return byte_bpe.load_codec(Path(rank_path).read_bytes())


@pytest.fixture(scope="module")
def expected_ids(rank_path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(rank_path).read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def random_fragment_text(rng: random.Random) -> str:
    return "".join(
        rng.choice(TEXT_FRAGMENTS) * rng.choice([1, 1, 2, 9])
        for _ in range(rng.randrange(25))
    )


def test_batch_and_single_text_encoding_match_tiktoken(codec, expected_ids):
    rng = random.Random(0)
    texts = [random_fragment_text(rng) for _ in range(1000)]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))
    assert [codec.encode(pa.array([text]))[0].as_py() for text in texts[:50]] == list(
        map(expected_ids, texts[:50])
    )


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(
    codec, expected_ids
):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The contraction is a separate pre-token only after a letter, a digit or whitespace.
    texts = [
        "'s".join(assigned_chars[start : start + 500]) + "'s"
        for start in range(0, len(assigned_chars), 500)
    ]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text[0]
        for text, ids in zip(texts, actual, strict=True)
        if ids != expected_ids(text)
    ] == []


def test_prefix_table_stores_last_token_per_prefix_and_extends_incrementally(
    codec, expected_ids
):
    word = "internationalisationsssssaaaaaa"
    prefix_table = []
    for end in range(1, len(word) + 1):
        prefix_table = codec.tokens.extend(prefix_table, word[:end].encode())
        assert prefix_table[-1] == np.frombuffer(expected_ids(word[:end]), "<u4")[-1]
    assert prefix_table == codec.tokens.extend([], word.encode())


@pytest.mark.parametrize("letters", ["-", ".", "abcdefghijklmnop", "漢字日本語"])
def test_long_pretoken_encodes_correctly_in_one_pass_and_incrementally(
    codec, expected_ids, letters
):
    text = "".join(random.Random(2).choices(letters, k=5000))
    assert codec.encode(pa.array([text]))[0].as_py() == expected_ids(text)
    partial_table = codec.tokens.extend([], text.encode()[:1234])
    assert codec.tokens.extend(partial_table, text.encode()) == codec.tokens.extend(
        [], text.encode()
    )


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, rank_path, expected_ids
):
    rows = make_adversarial_corpus()
    encoded_df = byte_bpe.encode_documents(make_df(spark, rows), rank_path)
    expected = Counter(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )
    assert (
        row_multiset(
            encoded_df.withColumn("bytes", byte_bpe.decode_ids("ids", rank_path))
        )
        == expected
    )
    assert byte_bpe.encode_documents(make_df(spark, []), rank_path).count() == 0


def test_splice_ids_matches_reencoding_after_edits_and_appends(
    spark, rank_path, expected_ids
):
    rng = random.Random(1)
    rows = [(None, None, None, "new", expected_ids("new"))]
    rows += [(expected_ids("it"), None, None, "'s", expected_ids("it's"))]
    for text, replacement in (
        (random_fragment_text(rng), random_fragment_text(rng)[:5]) for _ in range(400)
    ):
        start, end = sorted(rng.randint(0, len(text)) for _ in range(2))
        rows.append(
            (
                expected_ids(text),
                start,
                end,
                replacement,
                expected_ids(text[:start] + replacement + text[end:]),
            )
        )
    edits_df = make_df(
        spark, rows, "old binary, start int, end int, new string, expected binary"
    )
    spliced_ids = byte_bpe.splice_ids(
        "old", col("start"), col("end"), col("new"), rank_path
    )
    assert edits_df.filter(spliced_ids == col("expected")).count() == len(rows)


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        byte_bpe.Codec({bytes([value]): value for value in range(256)} | {b"abc": 256})
