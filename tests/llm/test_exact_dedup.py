import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from growthcast.llm import exact_dedup
from growthcast.llm.exact_dedup import ExactDeduplicator
from growthcast.llm.grace import ContentHashTable, GraceHashDeduplicator
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(EDGE_CASE_TEXTS[-1] + suffix for suffix in (" ", "!", "?")),
    *("twowords", "t w o\twords", "tw o w\nords"),
    *(generate_text(seed % 70, 30) + " " * (seed % 3) for seed in range(200)),
    *["a third of all rows"] * 110,
]
ROWS = [
    *enumerate(TEXTS),
    (3, "one"),
    (3, "other"),
    (None, "one"),
    *[(None, "alone")] * 2,
]


def reference_exact_dedup(rows: list) -> list[tuple]:
    groups, report = defaultdict(list), []
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    for content, members in groups.items():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0] or 0))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            report.append((doc_id, members[0][0], len(members), rank == 0, digest))
    return sorted(report, key=repr)


def records(contents: list[bytes]) -> list[pa.RecordBatch]:
    ones = [1] * len(contents)
    columns = {
        "id": range(len(contents)),
        "length": ones,
        "copies": ones,
        "content": contents,
    }
    return pa.table(columns).to_batches(50)


@pytest.mark.parametrize("table_bytes", [2**26, 600], ids=["in memory", "spilled"])
def test_report_and_deduplicated_rows_match_reference(
    spark, small_batches, table_bytes
):
    docs = with_clashing_columns(create_partitioned_df(spark, ROWS))
    expected = reference_exact_dedup(ROWS)
    deduplicator = ExactDeduplicator(table_bytes=table_bytes)
    assert collect_sorted_tuples(deduplicator.report(docs)) == expected

    deduped_df = deduplicator.drop_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        collect_sorted_tuples(deduped_df)
    ) <= set(collect_sorted_tuples(docs))
    assert [row[0] for row in collect_sorted_tuples(deduped_df)] == [
        row[0] for row in expected if row[3]
    ]


def test_handles_empty_input(spark):
    assert ExactDeduplicator().report(create_partitioned_df(spark, [])).count() == 0
    assert (
        ExactDeduplicator().drop_duplicates(create_partitioned_df(spark, [])).count()
        == 0
    )


def test_supports_custom_normalizer(spark):
    docs = create_partitioned_df(spark, [(1, "a b"), (2, "A B"), (3, "ab")])
    deduped_df = ExactDeduplicator(bytes.lower).drop_duplicates(docs)
    assert collect_sorted_tuples(deduped_df) == [(1, "a b"), (3, "ab")]


def test_hash_collisions_do_not_merge_distinct_contents():
    table = ContentHashTable(2**16, hasher=lambda content: -1)
    groups = [table.group_of(content) for content in (b"a", b"b", b"a", b"", b"b")]
    assert (
        groups[0] is groups[2]
        and groups[1] is groups[4]
        and len(set(map(id, groups))) == 3
    )


@pytest.mark.parametrize("distinct, deepest", [(300, range(3, 20)), (1, [1])])
def test_repartitions_buckets_to_fit_memory_and_removes_spill_files(
    tmp_path, distinct, deepest
):
    contents = [b"%d" % (i % distinct) for i in range(900)]
    depths, retained_ids = [], []
    for batch, groups, keep_mask in GraceHashDeduplicator(
        tmp_path.as_uri(), 3000, 4
    ).settle(records(contents)):
        depths.append(len(list(tmp_path.iterdir())))
        retained_ids += batch["id"].filter(keep_mask).to_pylist()
        assert {group.size for group in groups} == {900 // distinct}
    assert sorted(retained_ids) == list(range(distinct))
    assert max(depths) in deepest and not list(tmp_path.iterdir())


def test_local_dedup_shuffles_hot_key_content_once_and_salts_duplicates(tmp_path):
    deduplicator = GraceHashDeduplicator(tmp_path.as_uri(), 2**20)
    map_output = pa.Table.from_batches(
        exact_dedup._deduplicate_locally(deduplicator, records([b"x"] * 500))
    )
    assert (
        map_output["content"].null_count == 499
        and len(map_output["route"].unique()) == 500
    )
