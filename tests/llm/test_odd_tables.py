"""Run every query and the full pipeline on edge-case and empty tables. All rows are synthetic."""

import pytest

import corpus_pipeline
from growthcast.concurrency import map_concurrently
from growthcast.llm import queries
from growthcast.queries.catalog import discover_queries
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
    insert_words,
)

TEXTS = [
    *(
        insert_words(generate_text(i, 60), TOXIC_WORDS * (i % 4 == 0), i)
        for i in range(80)
    ),
    *EDGE_CASE_TEXTS,
]
TABLES = {
    "documents": (
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
        [
            (i, t, [None, "en"][i % 2], [None, ""][i % 3 > 0], None)
            for i, t in enumerate(TEXTS)
        ],
    ),
    "labels": (
        "doc_id BIGINT, quality INT, toxic INT",
        [
            *((i, i % 2, int(i % 4 == 0)) for i in range(80)),
            (81, None, None),
            (999, 1, 1),
        ],
    ),
    "embeddings": (
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
        [
            (0, [1.0, 2.0]),
            (1, None),
            (2, []),
            (3, [None, 1.0]),
            (4, [1.0]),
            (50, [float("nan")]),
        ],
    ),
    "pages": (
        "page_id BIGINT, url STRING, html STRING",
        [
            (i, [None, "https://example.com/ é"][i % 2], text)
            for i, text in enumerate(TEXTS)
        ],
    ),
}


def run_jobs(spark, data_dir, is_empty: bool) -> dict[str, list]:
    for name, (schema, rows) in TABLES.items():
        df = with_clashing_columns(
            create_partitioned_df(spark, [] if is_empty else rows, schema)
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    jobs = discover_queries(queries) | {"pipeline": corpus_pipeline.run}
    results = map_concurrently(
        spark, lambda job: job(spark, str(data_dir)).collect(), jobs.values()
    )
    return dict(zip(jobs, results))


def test_empty_tables_produce_no_rows(spark, tmp_path):
    results = run_jobs(spark, tmp_path, is_empty=True)
    assert len(results) == 13 and not any(results.values())


@pytest.mark.usefixtures("small_batches")
def test_all_jobs_handle_edge_case_rows(spark, tmp_path):
    results = run_jobs(spark, tmp_path, is_empty=False)
    assert sorted(results.pop("nearest_embeddings")) == [
        (0, 1, 4, 256 * 256),
        (0, 2, 2, 0),
    ]
    assert len(results.pop("filter_interactions")) == 2 * 120 * 5
    encoded = results.pop("pipeline")
    assert encoded and all(
        row.lossless and row.doc_id not in range(0, 80, 4) for row in encoded
    )
    for name, rows in results.items():
        assert sorted(row[0] for row in rows) == list(range(len(TEXTS))), name
