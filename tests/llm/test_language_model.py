import math
import zlib
from collections import Counter

import numpy as np
import pytest

from growthcast.llm import language_model, queries
from growthcast.llm.arrays import mix
from growthcast.llm.bloom import build_filter, estimate_counts
from growthcast.llm.language_model import LanguageModel, Smoothing
from growthcast.llm.relays import next_hop, relay_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
    words_of,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 80) for seed in range(40)),
    "one",
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    generate_text(99, 300),
    "words never seen",
    "again one again",
]


def tokens_of(text: str | None) -> list:
    """Tokenize the text, adding None as the boundary token at both ends."""
    return [None, *words_of(text), None]


def reference_ngram_scores(
    training_texts: list, scoring_texts: list, order: int
) -> list[tuple]:
    counts = Counter(
        tuple(tokens[end - n : end + 1])
        for tokens in map(tokens_of, training_texts)
        for end in range(1, len(tokens))
        for n in range(min(order, end + 1))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total_tokens = sum(unigram_counts)

    def get_stored_count(ngram: tuple) -> float:
        count = counts[ngram]
        return (
            count
            if len(ngram) == 1 or not count
            else 1.5 * 2 ** (count.bit_length() - 1) - 0.5
        )

    results = []
    for doc_id, tokens in enumerate(map(tokens_of, scoring_texts)):
        n_known = base_score = score = 0
        for end in range(1, len(tokens)):
            count = get_stored_count((tokens[end],))
            prob = (count + 0.1) / (total_tokens + 0.1 * (len(unigram_counts) + 1))
            n_known = n_known + (count > 0)
            base_score = base_score + math.log10(prob)
            for n in range(1, min(order, end + 1)):
                context_count = get_stored_count(tuple(tokens[end - n : end]))
                context_count = min(
                    context_count,
                    *(get_stored_count((word,)) for word in tokens[end - n : end]),
                )
                count = min(
                    count,
                    context_count,
                    get_stored_count(tuple(tokens[end - n : end + 1])),
                )
                prior_weight = Smoothing().strength * math.sqrt(max(context_count, 1))
                prob = (count + prior_weight * prob) / (context_count + prior_weight)
            score += math.log10(prob)
        results.append(
            (doc_id, len(tokens) - 1, n_known, total_tokens, base_score, score)
        )
    return results


@pytest.mark.parametrize("order", [1, 2, 3])
def test_large_bloom_filter_matches_reference_with_and_without_broadcast(spark, order):
    model = LanguageModel.fit(
        with_clashing_columns(documents(spark, TRAINING_TEXTS)), order, 3000
    )
    docs = with_clashing_columns(documents(spark, SCORING_TEXTS))
    for broadcast_bytes in (model.size_bytes, 0):
        scores = sorted(model.score(docs, broadcast_bytes=broadcast_bytes).collect())
        np.testing.assert_allclose(
            scores,
            reference_ngram_scores(TRAINING_TEXTS, SCORING_TEXTS, order),
            rtol=1e-9,
        )


def test_broadcast_and_shuffle_agree_on_false_positives_null_ids_and_duplicates(
    spark, small_batches
):
    model = LanguageModel.fit(documents(spark, TRAINING_TEXTS), bits_per_event=3)
    docs = create_partitioned_df(
        spark, [*enumerate(SCORING_TEXTS), (3, "one"), (None, "one")]
    )
    scores = model.score(docs)
    assert scores.count() == len(SCORING_TEXTS) + 2
    assert_same_rows(scores, model.score(docs, broadcast_bytes=0))


def test_multi_hop_routing_with_many_blocks_preserves_scores(
    spark, small_batches, monkeypatch
):
    # Use tiny shards and blocks so that a frequent word appears in dozens of each.
    monkeypatch.setattr(language_model, "_SHARD_TEXT_BYTES", 1000)
    monkeypatch.setattr(language_model, "PIECE_BYTES", 300)
    training_texts = [f"the {generate_text(seed, 60)}" for seed in range(40)]
    scoring_texts = [
        None,
        *training_texts,
        *(f"the {generate_text(seed, 60)}" for seed in range(40, 160)),
    ]
    model = LanguageModel.fit(
        documents(spark, training_texts).repartition(20), 2, 3000, fan_in=3
    )
    assert len(relay_spans(model.shard_count, 3)) >= 3
    scores = sorted(
        model.score(documents(spark, scoring_texts), broadcast_bytes=0).collect()
    )
    np.testing.assert_allclose(
        scores, reference_ngram_scores(training_texts, scoring_texts, 2), rtol=1e-9
    )


@pytest.mark.parametrize(
    ("destinations", "fan_in"), [(1, 2), (8, 8), (9, 8), (500, 8), (700, 30)]
)
def test_routing_reaches_every_destination_within_fan_in_limit(destinations, fan_in):
    current_nodes, target_nodes = np.divmod(np.arange(destinations**2), destinations)
    for span in relay_spans(destinations, fan_in):
        senders = current_nodes
        current_nodes = next_hop(target_nodes, span, current_nodes)
        links = np.unique(current_nodes << 32 | senders)
        assert np.bincount(links >> 32).max() <= fan_in
        assert np.bincount(links & 0xFFFFFFFF).max() <= fan_in
    assert (current_nodes == target_nodes).all()


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = documents(spark, TRAINING_TEXTS[-9:])
    model = LanguageModel.fit(docs)
    model.save(f"{tmp_path}/model")
    assert_same_rows(
        LanguageModel.load(spark, f"{tmp_path}/model").score(docs), model.score(docs)
    )


def test_bloom_filter_errors_are_one_sided_and_rare():
    keys, absent_keys = np.split(mix(np.arange(200_000)), 2)
    counts = np.random.default_rng(0).zipf(2, len(keys))
    bloom_filter = build_filter(keys, counts, 12)
    filter_bounds = np.zeros(len(keys), int), np.full(len(keys), len(bloom_filter))
    estimates = estimate_counts(bloom_filter, keys, *filter_bounds)
    assert (estimates >= 0.75 * counts).all()
    assert (estimates > 1.5 * counts).mean() < 0.015
    assert (
        0
        < (estimate_counts(bloom_filter, absent_keys, *filter_bounds) > 0).mean()
        < 0.015
    )


def test_model_size_grows_with_corpus(spark):
    texts = [generate_text(seed, 200) for seed in range(100)]
    small_model, large_model = (
        LanguageModel.fit(documents(spark, texts[:n])) for n in (10, 100)
    )
    assert large_model.size_bytes > 3 * small_model.size_bytes


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_handles_empty_training_or_scoring_input(spark, broadcast_bytes):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, ["a b"])
    scores = LanguageModel.fit(empty_df).score(
        single_doc_df, broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted_tuples(scores) == [(0, 3, 0, 0, 0.0, 0.0)]
    assert (
        LanguageModel.fit(single_doc_df)
        .score(empty_df, broadcast_bytes=broadcast_bytes)
        .count()
        == 0
    )


def test_query_trains_on_90_percent_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir
):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    ids = sorted(texts)
    held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in ids]
    training_texts = [
        texts[doc_id] for doc_id, is_held_out in zip(ids, held_out) if not is_held_out
    ]
    expected = np.array(
        reference_ngram_scores(training_texts, [texts[doc_id] for doc_id in ids], 1)
    )

    scores = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(scores.held_out) == held_out
    exact_metrics = scores[["n_tokens", "n_known", "train_tokens", "base_score"]]
    np.testing.assert_allclose(exact_metrics, expected[:, 1:5], rtol=1e-10)
    test_set = scores[scores.held_out]
    assert (test_set.score > test_set.base_score).mean() > 0.8 and (
        scores.score < 0
    ).all()
