"""Per-stage and end-to-end corpus pipeline tests. All texts and toxic words are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from growthcast.llm.queries import load_tokenizer
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
    insert_words,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(200)}
TOXIC_DOCS = {
    doc_id: insert_words(generate_text(doc_id, 120), TOXIC_WORDS, doc_id)
    for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0].replace(". ", "."),
    301: insert_words(CLEAN_DOCS[1], ["added"], 0),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS
    rows = [
        (i, text, "en", "a" if i % 300 < 50 else "b", len(text))
        for i, text in texts.items()
    ]
    create_partitioned_df(spark, rows, SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(230)]
    create_partitioned_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir)
    decoded_rows = load_tokenizer().decode(encoded_df).collect()
    assert all(CLEAN_DOCS.get(row.doc_id) == row.text for row in decoded_rows)
    # Source mixing should draw 5/7 of the 200 equal-length documents from the first 50.
    doc_counts = Counter(row.doc_id for row in decoded_rows)
    assert {doc_counts[doc_id] for doc_id in range(50)} == {2, 3}
    assert (sum(doc_counts[doc_id] for doc_id in range(50)), doc_counts.total()) == (
        143,
        200,
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("toxicity", [60]),
        ("exact_dedup", [0, 1, 50]),
        ("ngram_jaccard_join", [4]),
        ("source_mixing", None),
        ("sentencepiece_encoding", []),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, dropped):
    rows = [
        (doc_id, text, None, "odd", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        *[(50, CLEAN_DOCS[50], "en", None, 1)] * 2,
        (None, CLEAN_DOCS[51], None, None, None),
    ]
    rows += [
        (60, f"{generate_text(7, 20_000)} {' '.join(TOXIC_WORDS)}", "en", "long", 0)
    ]
    docs = with_clashing_columns(create_partitioned_df(spark, rows, SCHEMA))
    output_df = STAGES[name](spark, docs, data_dir)
    output_rows = collect_sorted_tuples(output_df)
    if dropped is not None:
        assert Counter(row[0] for row in output_rows) == Counter(
            row[0] for row in rows
        ) - Counter(dropped)
    if name != "sentencepiece_encoding":
        assert (
            output_df.dtypes == docs.dtypes
            and output_rows
            and set(output_rows) <= set(collect_sorted_tuples(docs))
        )
    assert (
        STAGES[name](
            spark, create_partitioned_df(spark, [], SCHEMA), data_dir
        ).collect()
        == []
    )
