"""Compare the filter audit with a brute-force run of every filter order. All texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql.functions import col, lit

from growthcast.llm import queries, queries_sql
from growthcast.llm.document_filters import DocumentFilters
from growthcast.llm.filter_audit import FilterAudit
from growthcast.llm.shapley import shapley_weights
from tests.compare import assert_same_rows, get_executed_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def failed_filter_codes(doc_id: int | None, text: str, docs: list) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = {
        t or "" for i, t, _ in docs if None not in (i, doc_id) and i < doc_id
    }
    failure_flags = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(set(text) & set("#$%&*|")),
        text in earlier_texts,
    )
    return {code for code, failed in zip("ABCDE", failure_flags) if failed}


def reference_filter_audit(docs: list, labels: list) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[label_index] == 1} - {None}
        for label_index in (1, 2)
    )
    filter_results = [
        (lang or "", i, failed_filter_codes(i, text or "", docs))
        for i, text, lang in docs
    ]
    steps, totals = [], Counter()
    for group in {group for group, *_ in filter_results}:
        group_docs = [
            (i, failed) for lang, i, failed in filter_results if lang == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, code in enumerate(order, 1):
                removed_ids = [i for i, failed in remaining if code in failed]
                remaining = [
                    (i, failed) for i, failed in remaining if code not in failed
                ]
                redundant = sum(code in failed for _, failed in group_docs) - len(
                    removed_ids
                )
                unique = sum(failed == {code} for _, failed in group_docs)
                removed_by_label = (
                    sum(i in label_ids for i in removed_ids)
                    for label_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                totals[group, code] += len(removed_ids)
    return sorted(
        ((*row, totals[row[0], row[1][row[2] - 1]]) for row in steps), key=repr
    )


def write_tables(spark, data_dir, docs: list, labels: list) -> str:
    for name, rows, schema in (
        ("documents", docs, SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        df = with_clashing_columns(
            create_partitioned_df(spark, rows, schema)
        ).withColumn("part", lit(1))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_query_matches_brute_force_over_all_filter_orders(spark, tmp_path):
    rng = random.Random(0)
    transforms = [
        str,
        str,
        str.upper,
        "{} 5%".format,
        lambda t: t * 3,
        lambda t: f"{t}|".upper(),
    ]
    texts = [
        rng.choice(transforms)(generate_text(i % 40, rng.choice([30, 210])))
        for i in range(150)
    ]
    langs = ["en", "en", "de", "", None]
    docs = [
        (i - 9, text, rng.choice(langs))
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    docs += [
        docs[0],
        docs[140],
        (None, texts[3], "en"),
        (900, generate_text(900, 200), "all kept"),
    ]
    labels = [
        (i, rng.choice([0, 1, 2, None]), rng.choice([0, 1])) for i in range(0, 200, 2)
    ]
    labels += [labels[0], (2, 1, 1), (None, 1, 1)]
    data_dir = write_tables(spark, tmp_path, docs, labels)
    actual_df = queries.filter_interactions(spark, data_dir)
    assert collect_sorted_tuples(actual_df) == reference_filter_audit(docs, labels)
    assert_same_rows(actual_df, run_sql(queries_sql.FILTER_INTERACTIONS_SQL, data_dir))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.filter_interactions(
            spark, write_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )


def test_metric_exactly_at_threshold_passes(spark):
    def make_text(distinct_count: int, word_count: int) -> str:
        return "\v".join(f"w{min(i, distinct_count - 1)}" for i in range(word_count))

    failures_by_text = {
        make_text(100, 200): set(),
        make_text(100, 199): {"short"},
        make_text(99, 200): {"repetitive"},
        f"{make_text(99, 199)} W0": set(),
        "ABC" + "É🙂" * 48 + "a": {"short"},
        "ABC" + "É🙂" * 48: {"short", "shouting"},
    }
    results_df = DocumentFilters().verdicts(
        create_partitioned_df(spark, list(enumerate(failures_by_text)))
    )
    rules = results_df.select("fails.*").columns
    actual = [
        {rule for rule in rules if row.fails[rule]}
        for row in sorted(results_df.collect())
    ]
    assert actual == list(failures_by_text.values())
    assert not re.search("Python|Arrow|Window|Cartesian", get_executed_plan(results_df))


@pytest.mark.parametrize("players", range(1, 8))
def test_least_squares_solution_equals_mean_marginal_contribution(players):
    rng = random.Random(players)
    payoffs = [0, *(rng.randrange(-(10**18), 10**18) for _ in range(2**players - 1))]
    totals = [0] * players
    for order in permutations(range(players)):
        coalition = 0
        for player in order:
            totals[player] += payoffs[coalition | 1 << player] - payoffs[coalition]
            coalition |= 1 << player
    shapley_values = [
        sum(w * value for w, value in zip(row, payoffs))
        for row in shapley_weights(players)
    ]
    assert shapley_values == [Fraction(total, factorial(players)) for total in totals]


def test_supports_custom_filters_and_orders(spark):
    value_col = col("failed")
    df = create_partitioned_df(spark, [*zip(range(1, 13)), (None,)], "failed INT")
    fail_conditions = {"even": value_col % 2 == 0, "it's large": value_col > 8}
    audit = FilterAudit.of(
        df, fail_conditions, lit(None).cast("int"), {"x.lost": value_col % 3 == 0}
    )
    assert collect_sorted_tuples(audit.shares()) == [
        (None, "it's large", 4, 2, 3),
        (None, "even", 6, 4, 5),
    ]
    removals = {tuple(row.filters): row[2:] for row in audit.coalitions().collect()}
    assert removals[()] == (13, 0, 0) and removals["even", "it's large"] == (5, 8, 3)
    assert collect_sorted_tuples(audit.steps([["it's large", "even"]], ", ")) == [
        (None, "it's large, even", 1, 9, 4, 0, 2, 2, 6),
        (None, "it's large, even", 2, 5, 4, 2, 4, 1, 10),
    ]
    with pytest.raises(ValueError, match="name some"):
        audit.steps([["odd"]])
    with pytest.raises(ValueError, match="from 1"):
        FilterAudit.of(df, {}, value_col)


def test_overlaps_match_python_set_operations(spark):
    divisors = {"even": 2, "third": 3, "fourth": 4}
    fail_conditions = {
        name: col("id") % divisor == 0 for name, divisor in divisors.items()
    }
    failed_ids = {
        name: set(range(0, 50, divisor)) for name, divisor in divisors.items()
    }
    expected = [
        (
            "all",
            name,
            other,
            len(failed_ids[name] & failed_ids[other]),
            len(failed_ids[name] - failed_ids[other]),
        )
        for name, other in permutations(divisors, 2)
    ]
    overlaps = FilterAudit.of(spark.range(50), fail_conditions, lit("all")).overlaps()
    assert sorted(overlaps.collect()) == sorted(expected)
