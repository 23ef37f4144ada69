"""Test byte-level BPE against tiktoken and a naive reference encoder. All text is synthetic."""

import hashlib
import os
import random
import struct
import unicodedata
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from growthcast.llm import byte_pairs, queries
from growthcast.llm.byte_pairs import SPLIT_PATTERN, BytePairTokenizer
from growthcast.llm.byte_vocabulary import BacktrackingEncoder, ByteVocabulary
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
WHITESPACE_CHARS = " \t\n\r\x1c\x85\xa0   　"
EDGE_CASE_FRAGMENTS = [*WHITESPACE_CHARS, "  ", "'s", "'ll", "'", *"aé1²€あ🙂.\x00"]


def build_tiktoken_encoding(tokenizer: BytePairTokenizer) -> tiktoken.Encoding:
    ranks = tokenizer.vocabulary.ranks
    pattern = tokenizer.pattern
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(piece: bytes, ranks: dict) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        index = min(candidates)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return queries.load_byte_tokenizer()


@pytest.fixture(scope="module")
def expected(tokenizer):
    return build_tiktoken_encoding(tokenizer).encode_ordinary


@pytest.fixture(scope="module")
def encode(tokenizer):
    encode_texts = tokenizer.text_encoder()
    return lambda texts: encode_texts(pa.array(texts, pa.string())).to_pylist()


def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, tokenizer, expected, small_batches
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "<|endoftext|> isn't special"),
    ]
    encoded = tokenizer.encode(
        with_clashing_columns(create_partitioned_df(spark, rows))
    )
    expected_rows = [
        (i, expected(t or ""), len(expected(t or "")), (t or "").encode())
        for i, t in rows
    ]
    assert collect_sorted_tuples(tokenizer.decode(encoded)) == sorted(
        expected_rows, key=repr
    )
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_digest_query_hashes_token_ids_and_decoded_text(spark, expected, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected_rows = sorted(
        (build_expected_row(doc.doc_id, doc.text or "") for doc in docs), key=repr
    )
    assert (
        collect_sorted_tuples(queries.byte_pair_digests(spark, sample_dir))
        == expected_rows
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_chunking_preserves_tokenization(encode, expected, texts):
    assert encode(texts) == list(map(expected, texts))


def test_unicode_character_splitting_matches_tiktoken(encode, expected):
    characters = (chr(code_point) for code_point in range(0x20000))
    assigned_chars = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [f"a{c}'s  {c} 1" for c in assigned_chars]
    assert encode(texts) == list(map(expected, texts))
    whitespace_chars = regex.findall(r"\s", "".join(assigned_chars))
    assert all(byte_pairs._MAY_BE_BLANK[char.encode()[0]] for char in whitespace_chars)


def test_letters_and_numbers_match_tiktoken_across_unicode_versions(encode, expected):
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    newer_chars = [
        c for c in alphanumerics if unicodedata.ucd_3_2_0.category(c) == "Cn"
    ]
    texts = [f"a{c}'s {c}{c}'ll 1{c}2" for c in newer_chars]
    assert [
        c
        for c, ids, text in zip(newer_chars, encode(texts), texts)
        if ids != expected(text)
    ] == []


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_reference_bpe_on_random_vocabularies(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    alphabet = b"abc"[: 2 + seed % 2]
    while len(ranks) < 300:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        ids = reference_bpe_encode(bytes(rng.choices(alphabet, k=40)), ranks)
        left, right = rng.choice(list(pairwise(ids)))
        ranks[tokens_by_rank[left] + tokens_by_rank[right]] = len(ranks)
    encoder = BacktrackingEncoder(ByteVocabulary.from_ranks(ranks))
    for size in range(120):
        piece = bytes(
            rng.choices(alphabet, [size % 7 + 1, 1, 1][: len(alphabet)], k=size)
        )
        assert encoder.encode(piece) == reference_bpe_encode(piece, ranks)


@pytest.mark.parametrize("unit", ["a", " ", "ab", "the", "0", "日本"])
def test_long_word_encoding_scales_linearly(tokenizer, unit):
    encoder = BacktrackingEncoder(tokenizer.vocabulary)

    def count_compatibility_checks(repeats: int) -> int:
        encoder.compatible.cache_clear()
        encoder.encode(unit.encode() * repeats)
        return sum(encoder.compatible.cache_info()[:2])

    assert count_compatibility_checks(40_000) <= 10.1 * count_compatibility_checks(
        4_000
    )
    assert encoder.compatible.cache_info().misses < 100


def test_full_word_cache_does_not_change_token_ids(tokenizer, expected, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MEMO_WORDS", 3)
    texts = [generate_text(seed, 200) for seed in range(3)]
    assert tokenizer.text_encoder()(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_custom_vocabulary_and_pattern_spanning_spaces_match_tiktoken():
    vocabulary = ByteVocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )
    custom_tokenizer = BytePairTokenizer(vocabulary, r"(?s:.{1,7})")
    texts = [generate_text(0, 99), "", "é  b\n"]
    expected_ids = list(
        map(build_tiktoken_encoding(custom_tokenizer).encode_ordinary, texts)
    )
    assert custom_tokenizer.text_encoder()(pa.array(texts)).to_pylist() == expected_ids


def test_token_unreachable_by_merges_only_matches_whole_piece():
    encoder = BacktrackingEncoder(ByteVocabulary.from_ranks(BYTE_RANKS | {b"xyz": 300}))
    assert (encoder.encode(b"xyz"), encoder.encode(b"xyzx")) == ([300], list(b"xyzx"))


def test_rejects_invalid_vocabulary_and_pattern(tokenizer):
    for ranks in (
        {b"a": 0},
        BYTE_RANKS | {b"ab": 7},
        BYTE_RANKS | {b"abc": 256, b"ab": 257},
    ):
        with pytest.raises(ValueError):
            ByteVocabulary.from_ranks(ranks)
    with pytest.raises(ValueError, match="capture"):
        BytePairTokenizer(tokenizer.vocabulary, f"({SPLIT_PATTERN})")


def test_decode_skips_unknown_ids_and_preserves_partial_utf8(spark, tokenizer):
    a_id, lead_byte_id = (
        tokenizer.vocabulary.ranks[token] for token in (b"a", b"\xc3")
    )
    rows = [
        (1, None),
        (2, []),
        (3, [a_id, None, -1, 50_256, 2**31 - 1, a_id]),
        (4, [lead_byte_id]),
    ]
    decoded = tokenizer.decode(
        create_partitioned_df(spark, rows, "doc_id INT, token_ids ARRAY<INT>")
    )
    assert [row[2] for row in collect_sorted_tuples(decoded)] == [
        b"",
        b"",
        b"aa",
        b"\xc3",
    ]


def test_round_trip_replaces_invalid_utf8_without_shuffle(spark, tokenizer):
    docs = spark.range(1).selectExpr("id AS doc_id", "CAST(X'61FF' AS STRING) AS text")
    decoded = tokenizer.decode(tokenizer.encode(docs))
    assert (
        decoded.first().decoded.decode() == "a�"
        and "Exchange" not in get_executed_plan(decoded)
    )
