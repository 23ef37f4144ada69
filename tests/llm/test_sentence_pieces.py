import os
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from growthcast.llm import merge_dropout, sentence_pieces
from growthcast.llm.arrays import mix
from growthcast.llm.piece_vocabulary import pair_key
from growthcast.llm.queries import load_tokenizer
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
)

TEXTS = st.lists(
    st.text() | st.text("the ing\n=é日▁", max_size=200), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file)


def encode_to_lists(tokenizer, texts: list[str]) -> list[list[int]]:
    keys = np.arange(len(texts)) << 32
    return tokenizer.encode_texts(pa.array(texts, pa.string()), keys).to_pylist()


def test_ids_match_sentencepiece_without_dropout(tokenizer, library):
    no_dropout_tokenizer = replace(tokenizer, dropout=0)

    def assert_ids_match(texts: list) -> None:
        texts = [(text or "").replace("▁", "_") for text in texts]
        assert encode_to_lists(no_dropout_tokenizer, texts) == library.encode(texts)

    assert_ids_match(
        [*EDGE_CASE_TEXTS, " " * 777, "internationalisation" * 40, "=" * 64, "-" * 65]
    )
    settings(max_examples=150, deadline=None, derandomize=True)(
        given(TEXTS)(assert_ids_match)
    )()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1.0]))
def test_text_round_trips_with_both_decoders(tokenizer, library, texts, dropout):
    ids = encode_to_lists(replace(tokenizer, dropout=dropout), texts)
    assert (
        tokenizer.decode_ids(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == texts
    )
    assert [library.decode(row) if row else "" for row in ids] == texts


def test_vectorized_merge_matches_per_run_heap_merge(tokenizer, monkeypatch):
    texts = [generate_text(0, 2000), "a  b   é\nthethethethethethe 日本"]
    dropout_tokenizer = replace(tokenizer, dropout=0.3)
    vectorized_ids = encode_to_lists(dropout_tokenizer, texts)
    monkeypatch.setattr(merge_dropout, "_RUN_WIDTHS", (1,))
    assert encode_to_lists(dropout_tokenizer, texts) == vectorized_ids


def test_chunking_long_text_preserves_ids(tokenizer, monkeypatch):
    texts = [generate_text(0, 300), "", "x" * 200, "日本語 " * 40]
    unchunked_ids = encode_to_lists(tokenizer, texts)
    monkeypatch.setattr(sentence_pieces, "_PIECE_BYTES", 50)
    assert encode_to_lists(tokenizer, texts) == unchunked_ids


def test_dropout_token_count_matches_sentencepiece_sampling(tokenizer, library):
    text = generate_text(0, 20_000)
    for dropout in (0.1, 0.4, 1.0):
        reference_ids = library.encode(
            text, enable_sampling=True, alpha=dropout, nbest_size=-1
        )
        actual_ids = encode_to_lists(replace(tokenizer, dropout=dropout), [text])[0]
        assert len(actual_ids) == pytest.approx(len(reference_ids), rel=0.015)


def test_ids_depend_on_seed_and_row_but_not_batching(spark, tokenizer, request):
    texts = [generate_text(0, 100)] * 30
    baseline = collect_sorted_tuples(tokenizer.encode(documents(spark, texts, parts=1)))
    assert len({tuple(row[1]) for row in baseline}) == 30
    request.getfixturevalue("small_batches")
    assert (
        collect_sorted_tuples(tokenizer.encode(documents(spark, texts, parts=2)))
        == baseline
    )
    reseeded = collect_sorted_tuples(
        replace(tokenizer, seed=1).encode(documents(spark, texts))
    )
    assert all(new[1] != old[1] for new, old in zip(reseeded, baseline))


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_text(0, 50))] * 2,
    ]
    encoded_df = tokenizer.encode(
        with_clashing_columns(create_partitioned_df(spark, rows))
    )
    decoded_df = tokenizer.decode(with_clashing_columns(encoded_df))
    assert collect_sorted_tuples(decoded_df) == sorted(
        ((i, text or "") for i, text in rows), key=repr
    )
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids)
        for row in encoded_df.collect()
    )
    assert (
        encoded_df.filter("n_tokens = 0").count() == 2
        and encoded_df.distinct().count() == len(rows) - 1
    )
    assert "hashpartitioning" not in get_executed_plan(decoded_df)
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).count() == 0


def test_handles_invalid_ids_and_malformed_utf8(spark, tokenizer, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (0, None),
        (1, [1, word_id, None, -1, 10**6, word_id, 2]),
        (2, [invalid_byte_id]),
    ]
    decoded_df = tokenizer.decode(
        create_partitioned_df(spark, rows, "doc_id BIGINT, token_ids ARRAY<INT>")
    )
    assert collect_sorted_tuples(decoded_df) == [(0, ""), (1, "the the"), (2, "�")]
    malformed_df = spark.sql("SELECT 'a' AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_sorted_tuples(tokenizer.decode(tokenizer.encode(malformed_df))) == [
        ("a", "a�")
    ]


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_dropout_matches_greedy_bpe_reference(tokenizer, library, dropout):
    def survives_dropout(offset: int, left: str, right: str) -> bool:
        pair = pair_key(library.piece_to_id(left), library.piece_to_id(right))
        return (
            mix(mix(np.array([offset])) ^ np.uint64(pair))[0] >> 32
        ) / 2**32 >= dropout

    text = f"{generate_text(3, 25)} the international {'nation' * 14}"
    pieces = list(enumerate(f" {text}".replace(" ", "▁")))
    while candidates := [
        (-library.get_score(library.piece_to_id(left + right)), index)
        for index, ((offset, left), (_, right)) in enumerate(pairwise(pieces))
        if library.piece_to_id(left + right) and survives_dropout(offset, left, right)
    ]:
        _, index = min(candidates)
        pieces[index : index + 2] = [
            (pieces[index][0], pieces[index][1] + pieces[index + 1][1])
        ]
    expected = [library.piece_to_id(piece) for _, piece in pieces]
    assert encode_to_lists(replace(tokenizer, dropout=dropout), [text]) == [expected]
    assert expected != library.encode(text)
