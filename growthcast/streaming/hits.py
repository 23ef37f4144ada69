"""Predict hits from a stream of readings using pretrained classifiers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from growthcast.concurrency import map_concurrently
from growthcast.functions.sql import quoted
from growthcast.operators.columns import is_complete, with_columns
from growthcast.plans.hits import HitClassifier, build_checkpoint_grid
from growthcast.streaming.readings import maintain_rows
from growthcast.streaming.sinks import StreamJob

_DECISION_FIELDS = (
    "hours_observed: INT, last_feature: DOUBLE, probability: DOUBLE, final_hit: BOOLEAN"
)


def _with_decisions(
    classifiers: Sequence[HitClassifier], checked: DataFrame
) -> DataFrame:
    """Add a `decisions` array with one entry per classifier whose checkpoint inputs are present."""
    df = checked.selectExpr(
        "*", f"CAST(array() AS ARRAY<STRUCT<{_DECISION_FIELDS}>>) AS decisions"
    )
    for classifier in classifiers:
        *_, last_feature = classifier.checkpoints.expressions(df).values()
        field_exprs = f"{classifier.hours[-1]}, {last_feature}, probability, final_hit"
        decision_expr = f"CAST(struct({field_exprs}) AS STRUCT<{_DECISION_FIELDS}>)"
        has_inputs = is_complete(df, list(classifier.checkpoints.inputs.values()))
        column_exprs = {
            "decisions": f"IF({has_inputs}, decisions || array({decision_expr}), decisions)"
        }
        df = with_columns(classifier.decide(df), column_exprs).selectExpr(
            *map(quoted, df.columns)
        )
    return df


def alert_on_hits(
    readings: DataFrame,
    classifier_paths: Sequence[str],
    output_dir: str,
    key: str = "video_id",
    every: str | None = None,
) -> StreamJob:
    """Maintain a decision per series and classifier once the observation window has elapsed.

    The table contains the key, hours_observed, last_feature, probability and final_hit. A late
    reading updates a decision, or retracts it if the series becomes invalid. Decisions are
    committed atomically with their source readings, and only the series in a batch are scored.

    Classifiers are loaded at job startup. Each must have a distinct final checkpoint hour.
    """
    spark = readings.sparkSession
    classifiers = map_concurrently(
        spark, partial(HitClassifier.load, spark), classifier_paths
    )
    if not classifiers or len({c.hours[-1] for c in classifiers}) < len(classifiers):
        raise ValueError("Alerts need classifiers that each end at another hour")
    grid = build_checkpoint_grid(
        hour for classifier in classifiers for hour in classifier.hours
    )
    add_decisions = partial(_with_decisions, classifiers)
    matrix_job = maintain_rows(
        readings, output_dir, key, grid, every, extend=add_decisions
    )

    def read_decisions() -> DataFrame:
        return matrix_job.table().selectExpr(quoted(key), "inline(decisions)")

    return StreamJob(matrix_job.queries, read_decisions, matrix_job.quarantine)
