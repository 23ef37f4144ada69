"""Tests for the quality and toxicity classifiers. All texts and toxic words are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from growthcast.llm import queries, toxicity
from growthcast.llm.boosting import GradientBooster
from growthcast.llm.classifier import sigmoid
from growthcast.llm.labels import is_held_out
from growthcast.llm.quality import QualityClassifier
from growthcast.llm.recurrent import forward, init_weights
from growthcast.llm.text_statistics import text_statistics
from growthcast.llm.texts import split_words
from growthcast.llm.toxicity import ToxicityClassifier
from growthcast.llm.window_network import NetworkSettings, train_network
from tests.brute_force import area_under_roc
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
    insert_words,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
CLASSIFIER_TYPES = [QualityClassifier, ToxicityClassifier]


def example(number: int) -> tuple[str, int, int]:
    """Generate a (text, quality label, toxicity label) example."""
    text = generate_text(number, 60 + number % 90)
    is_good = number % 4 > 0
    is_toxic = number % 7 == 0
    if is_toxic:
        text = insert_words(
            text, [TOXIC_WORDS[number % 3] + "sy"[: number % 2]] * 2, number
        )
    low_quality_text = text.upper() if number % 8 else text.replace(" ", " | ")
    return text if is_good else low_quality_text, int(is_good), int(is_toxic)


@pytest.fixture(scope="module")
def tables(spark):
    examples = [example(number) for number in range(400)]
    docs = [(i, text) for i, (text, *_) in enumerate(examples)]
    docs += [*enumerate(EDGE_CASE_TEXTS, 500), docs[0], (None, "no id")]
    labels = [(i, *label_values) for i, (_, *label_values) in enumerate(examples)]
    labels += [
        labels[0],
        (500, 0, 1),
        (501, 0, 0),
        (503, None, 7),
        (None, 1, 1),
        (999, 1, 1),
    ]
    return tuple(
        map(
            with_clashing_columns,
            (
                create_partitioned_df(spark, docs),
                create_partitioned_df(spark, labels, LABELS_SCHEMA),
            ),
        )
    )


@pytest.fixture(scope="module")
def fitted(tables) -> dict:
    return {kind: kind.fit(*tables) for kind in CLASSIFIER_TYPES}


def test_classifies_unseen_examples(fitted):
    texts, *labels = zip(*map(example, range(1000, 1200)))
    for kind, expected in zip(CLASSIFIER_TYPES, labels):
        assert list(fitted[kind].score_texts(pa.array(texts)) > 0.5) == list(expected)


@pytest.mark.parametrize("kind", CLASSIFIER_TYPES)
def test_edge_case_scores_depend_only_on_text(spark, fitted, small_batches, kind):
    docs = with_clashing_columns(
        create_partitioned_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "")]
        )
    )
    scored = docs.select("text", fitted[kind].score()).collect()
    assert len(scored) == len(EDGE_CASE_TEXTS) + 2
    for text, score in scored:
        unbatched_score = fitted[kind].score_texts(pa.array([text or ""]))[0]
        assert 0 <= score <= 1 and score == pytest.approx(unbatched_score, abs=1e-6)
    assert documents(spark, []).select(fitted[kind].score()).collect() == []


def test_empty_training_set_gives_neutral_quality_and_non_toxic_scores(spark):
    empty_tables = (
        documents(spark, []),
        create_partitioned_df(spark, [], LABELS_SCHEMA),
    )
    texts = pa.array(["", "some text"])
    assert list(QualityClassifier.fit(*empty_tables).score_texts(texts)) == [0.5, 0.5]
    empty_score, nonempty_score = ToxicityClassifier.fit(*empty_tables).score_texts(
        texts
    )
    assert empty_score == 0 and nonempty_score < 0.5


def test_scores_ignore_held_out_labels_and_extra_columns(spark, tables, tmp_path):
    docs, labels = (table.drop("a.b c") for table in tables)
    held_out = is_held_out("doc_id", 5)
    flipped = {
        c: when(held_out, 1 - col(c)).otherwise(col(c)) for c in ("quality", "toxic")
    }
    for name, overrides in (("same", {}), ("changed", flipped)):
        docs.withColumn("source", lit(name)).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        labels.withColumns(overrides).write.parquet(f"{tmp_path}/{name}/labels.parquet")
    for query in (queries.quality_scores, queries.toxicity_scores):
        baseline_df, changed_df = (
            query(spark, f"{tmp_path}/{name}") for name in ("same", "changed")
        )
        assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(changed_df)


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy(spark, larger_sample_dir, query, label, threshold):
    scores = query(spark, larger_sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= threshold)).all()
    labels = spark.read.parquet(f"{larger_sample_dir}/labels.parquet").toPandas()
    test_set = scores[scores.held_out].merge(labels)
    assert area_under_roc(test_set[label] == 1, test_set.score) > 0.95
    assert (test_set.predicted == test_set[label]).mean() > 0.97


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array(["", "Go go GO go 12.\nab\nab"]))
    expected = {
        "bytes": 21,
        "upper_case_share": 3 / 21,
        "digit_share": 2 / 21,
        "words": 7,
        "mean_word_length": 15 / 7,
        "repeated_word_share": 4 / 7,
        "commonest_word_pair_share": 3 / 6,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: list(actual[name]) for name in expected} == {
        name: [0, pytest.approx(value)] for name, value in expected.items()
    }


def test_boosting_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).random((4000, 4)).round(2)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    model = GradientBooster(trees=20, depth=3).fit(features[:3000], labels[:3000])
    assert ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.99

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + goes_right)

    margins = [
        model.bias + sum(traverse(row, tree) for tree in range(20))
        for row in features[:50]
    ]
    np.testing.assert_allclose(
        model.probabilities(features[:50]), sigmoid(np.array(margins))
    )


@pytest.mark.parametrize("place", [0, 47, 63, 15_000, 30_000])
def test_detects_toxic_words_at_any_position_in_long_text(fitted, place):
    words = generate_text(5, 30_000).split()
    texts = [
        " ".join(words),
        " ".join([*words[:place], *TOXIC_WORDS[:2], *words[place:]]),
    ]
    clean_score, toxic_score = fitted[ToxicityClassifier].score_texts(pa.array(texts))
    assert clean_score < 0.1 and toxic_score > 0.9


def test_character_features_detect_unseen_spellings(fitted):
    text = insert_words(generate_text(5, 100), ["GROBNIKISH!!", "megasnarfler"], 0)
    assert fitted[ToxicityClassifier].score_texts(pa.array([text]))[0] > 0.5


def test_windows_overlap_and_cover_every_word(fitted):
    word_counts = [0, 1, 64, 65, 112, 113, 500]
    words = split_words(pa.array(["w " * count for count in word_counts]))
    windows = fitted[ToxicityClassifier].network.windows(words)
    positions = windows.starts + np.arange(64)[:, None]
    coverage = np.bincount(positions[windows.words(slice(None))[1]])
    assert len(coverage) == sum(word_counts) and set(coverage) == {1, 2}
    assert list(np.bincount(windows.texts)) == [0, 1, 1, 2, 2, 3, 11]


def test_gradients_match_finite_differences():
    texts, _, labels = zip(*map(example, range(0, 140, 2)))
    settings = NetworkSettings(window=9, stride=6, hidden=3, rounds=0, min_evidence=2)
    network = train_network(pa.array(texts), np.array(labels), settings)
    rng = np.random.default_rng(0)
    for name, values in network.weights.items():
        lower_bound = 0.1 if name == "embedding" else -0.7
        network.weights[name] = rng.uniform(lower_bound, 0.7, values.shape)
    windows = network.windows(split_words(pa.array([text[:90] for text in texts[:3]])))
    window_indices = np.arange(len(windows.texts))

    def compute_loss() -> float:
        probs = 0.03 + 0.94 * sigmoid(network.logits(windows))
        return -np.log(np.where(window_indices % 2, probs, 1 - probs)).mean()

    for name, gradient in network.slopes(
        windows, window_indices, window_indices % 2
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        ), name


def test_toxicity_sample_respects_limits_and_deduplicates(spark, tables, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train_network", lambda texts, labels, _: (texts, labels)
    )
    texts, labels = ToxicityClassifier.fit(*tables, max_examples=40).network
    assert 35 <= len(texts) <= 40 and 8 <= labels.sum() <= 10
    texts, _ = ToxicityClassifier.fit(*tables, max_bytes=5000).network
    assert 4000 < len("".join(texts.to_pylist()).encode()) <= 5000

    texts, labels = ToxicityClassifier.fit(
        *tables, max_examples=400, toxic_share=0.9
    ).network
    assert len(texts) >= 398 and labels.sum() == 59
    texts, labels = ToxicityClassifier.fit(
        *tables, max_examples=403, toxic_share=0.01
    ).network
    assert (len(texts), labels.sum()) == (402, 59)


@pytest.mark.parametrize("own_words", [40, 200])
def test_shared_boilerplate_does_not_drop_training_examples(
    spark, tmp_path, monkeypatch, own_words
):
    footer = generate_text(999, 600)
    toxic_ids = range(0, 500, 7)
    bodies = (
        insert_words(generate_text(i, own_words), TOXIC_WORDS[:2] * (i in toxic_ids), i)
        for i in range(500)
    )
    docs = documents(spark, [f"{body} {footer}" for body in bodies])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_partitioned_df(
        spark, [(i, 1, int(i in toxic_ids)) for i in range(500)], LABELS_SCHEMA
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    training_sizes = []
    monkeypatch.setattr(
        toxicity,
        "train_network",
        lambda *args: training_sizes.append(len(args[0])) or train_network(*args),
    )
    scores = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in scores if row.predicted} == set(toxic_ids)
    non_toxic_rows = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in non_toxic_rows} == set(range(500)) - set(toxic_ids)
    assert training_sizes == [sum(not row.held_out for row in scores)] * 2


def test_toxicity_prediction_uses_preceding_word_as_context():
    def make_context_example(seed: int) -> str:
        """Generate a text whose class depends only on the order of the inserted words."""
        phrases = ["ba grobnik", "never"] if seed % 2 else ["never grobnik", "ba"]
        return insert_words(generate_text(seed, 20), phrases, seed)

    texts = pa.array(map(make_context_example, range(1000)))
    labels = np.arange(1000) % 2
    network = train_network(texts[:800], labels[:800], NetworkSettings())
    assert list(ToxicityClassifier(network).score_texts(texts[800:]) > 0.5) == list(
        labels[800:]
    )


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words():
    texts, _, labels = zip(*map(example, range(400)))
    toxic_text = insert_words(
        generate_text(7, 300), [*TOXIC_WORDS, "teapot", "meadow"], 0
    )
    near_duplicates = [insert_words(toxic_text, ["added"], seed) for seed in range(40)]
    training_labels = np.array([*labels, *[1] * len(near_duplicates)])
    network = train_network(
        pa.array([*texts, *near_duplicates]), training_labels, NetworkSettings()
    )
    benign_text = insert_words(generate_text(8, 100), ["teapot", "meadow"], 0)
    scores = ToxicityClassifier(network).score_texts(
        pa.array([benign_text, toxic_text])
    )
    assert list(scores > 0.5) == [False, True]


def test_forward_pass_matches_reference_loop():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(3, 4, rng).items()
    weights = {name: rng.normal(size=values.shape) for name, values in initial_weights}

    def run_gru(embeddings: np.ndarray, direction: int) -> list[np.ndarray]:
        w, u, b = (
            np.split(weights[n][direction], 3)
            for n in ("input", "recurrent", "gate_bias")
        )
        states = [np.zeros(4)]
        for embedding in embeddings:
            update = 1 / (
                1 + np.exp(-(w[0] @ embedding + u[0] @ states[-1] + b[0][:, 0]))
            )
            reset = 1 / (
                1 + np.exp(-(w[1] @ embedding + u[1] @ states[-1] + b[1][:, 0]))
            )
            candidate = np.tanh(
                w[2] @ embedding + reset * (u[2] @ states[-1]) + b[2][:, 0]
            )
            states.append((1 - update) * states[-1] + update * candidate)
        return states[1:]

    def compute_logit(embeddings: np.ndarray, length: int) -> float:
        states = np.hstack(
            [run_gru(embeddings, 0), run_gru(embeddings[::-1], 1)[::-1]]
        )[:length]
        attention = np.exp(states @ weights["attention"])
        return (
            attention @ states / attention.sum() @ weights["output"]
            + weights["output_bias"][0]
        )

    inputs = rng.normal(size=(7, 3, 3))
    lengths = np.array([7, 1, 4])
    actual = forward(weights, inputs, np.arange(7)[:, None] < lengths).logits
    np.testing.assert_allclose(
        actual, [compute_logit(inputs[..., i], n) for i, n in enumerate(lengths)]
    )


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 9, (400, 4)).astype(float)
    labels = (features[:, 1] * features[:, 3] + rng.normal(0, 9, 400) > 14).astype(int)
    model = GradientBooster(trees=1, depth=3).fit(features, labels)
    prior = sigmoid(model.bias)

    def score_split(rows: np.ndarray, feature: int, threshold: float) -> float:
        children = [
            rows[features[rows, feature] <= threshold],
            rows[features[rows, feature] > threshold],
        ]
        children = children if min(map(len, children)) >= 5 else [rows]
        hessians = (len(child) * prior * (1 - prior) + 1 for child in children)
        return sum(
            (labels[child] - prior).sum() ** 2 / h
            for child, h in zip(children, hessians)
        )

    rows_by_node = {0: np.arange(400)}
    for node, (feature, threshold) in enumerate(
        zip(model.features[0], model.thresholds[0])
    ):
        rows = rows_by_node[node]
        best_score = max(score_split(rows, f, t) for f in range(4) for t in range(9))
        assert score_split(rows, feature, threshold) == pytest.approx(best_score)
        goes_right = features[rows, feature] > threshold
        rows_by_node |= {
            2 * node + 1: rows[~goes_right],
            2 * node + 2: rows[goes_right],
        }
