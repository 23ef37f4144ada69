"""Classification job: predict from a video's first hours whether it will be a hit."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from growthcast.concurrency import map_concurrently
from growthcast.functions.sql import double, quoted
from growthcast.grid import HOUR_SEC, Grid
from growthcast.models.regressor import fit_model
from growthcast.models.trees import boosted_classifier
from growthcast.operators import hit_metrics
from growthcast.operators.columns import is_complete, select_finite
from growthcast.operators.enrichers import (
    CHECKPOINT_HOURS,
    CheckpointEnricher,
    Enricher,
    apply_enrichers,
)
from growthcast.operators.hit_metrics import (
    DEFAULT_THRESHOLD,
    FINAL_THRESHOLD,
    HIT_VIEWS_THRESHOLD,
    SWEEP_THRESHOLDS,
)
from growthcast.operators.matrix import build_rows_from_readings
from growthcast.operators.split import TEST_FRACTION, TrainTestSplit, hold_out_latest
from growthcast.reporting import report
from growthcast.sources.filesystem import read_text, write_text
from growthcast.sources.outputs import VersionedOutput
from growthcast.stages import load_stages, param, save_stages
from growthcast.workspace import materialize

_BELOW_ANY_COUNT = -1e300
_RULE_FILE = "rule.json"


def build_checkpoint_grid(hours: Iterable[int]) -> Grid:
    """Build an inference grid that samples only the given hours."""
    ages = [hour * HOUR_SEC for hour in hours]
    return Grid.at_ages(ages, target_sec=max(ages) + 1)


def build_checkpoint_rows(
    readings: DataFrame, hours: Iterable[int], key: str = "video_id"
) -> DataFrame:
    """Build validated rows with each series' counts at the given hours. Requires no classifier."""
    return build_rows_from_readings(
        readings, key, build_checkpoint_grid(hours), training=False
    )


class LowSentinelImputer(Enricher):
    """Imputes nulls with a sentinel below all real values, so a tree split can isolate them.

    MLlib trees don't support missing values, but short series are still worth classifying.
    """

    columns = param("columns", "the columns to fill")

    in_place = True

    def expressions(self, frame: DataFrame) -> dict[str, str]:
        sentinel = double(_BELOW_ANY_COUNT)
        return {
            column: f"coalesce({quoted(column)}, {sentinel})"
            for column in self.get("columns")
        }


@dataclass(frozen=True)
class HitClassifier:
    """A fitted pipeline that predicts each matrix row's probability of exceeding `hit_views`."""

    pipeline: PipelineModel
    final_threshold: float = FINAL_THRESHOLD
    hit_views: float = HIT_VIEWS_THRESHOLD

    @property
    def checkpoints(self) -> CheckpointEnricher:
        return self.pipeline.stages[0]

    @property
    def hours(self) -> list[int]:
        """The checkpoint hours whose counts are the model's inputs."""
        return self.checkpoints.get("hours")

    def save(self, spark: SparkSession, root: str) -> None:
        """Publish the classifier with its hours and threshold, replacing any previous version."""
        thresholds = {
            "final_threshold": self.final_threshold,
            "hit_views": self.hit_views,
        }

        def write_model(model_dir: str) -> None:
            save_stages(spark, [self.pipeline], model_dir)
            write_text(spark, f"{model_dir}/{_RULE_FILE}", json.dumps(thresholds))

        VersionedOutput(spark, root).publish(write_model)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "HitClassifier":
        """Load the latest classifier saved at `root`. Raises if there is none."""
        model_dir = VersionedOutput(spark, root).current()
        if (thresholds_json := read_text(spark, f"{model_dir}/{_RULE_FILE}")) is None:
            raise ValueError(f"What is saved at {root} is no hit classifier")
        return cls(
            PipelineModel(load_stages(spark, model_dir)), **json.loads(thresholds_json)
        )

    def decide(self, rows: DataFrame) -> DataFrame:
        """Add `probability`, `default_hit` (> 0.5) and `final_hit` (>= the final threshold)."""
        return (
            self.pipeline.transform(rows)
            .withColumn("probability", vector_to_array("probability")[1])
            .selectExpr(
                *map(quoted, rows.columns),
                "probability",
                f"{hit_metrics.predicted_hit_expr(DEFAULT_THRESHOLD, strict=True)} AS default_hit",
                f"{hit_metrics.predicted_hit_expr(self.final_threshold)} AS final_hit",
            )
        )

    def decide_readings(self, readings: DataFrame, key: str = "video_id") -> DataFrame:
        """Classify each series in long-format readings.

        Returns the key, `status`, features, `probability` and `final_hit`. `status` is `rejected`
        for an invalid series, `incomplete` for one that ends before the last checkpoint, and
        otherwise `scored`. The columns after `status` are null unless the series is scored.
        """
        return self.decide_checked(
            build_checkpoint_rows(readings, self.hours, key), key
        )

    def decide_checked(self, rows: DataFrame, key: str = "video_id") -> DataFrame:
        """Like `decide_readings`, but for rows already built by `build_checkpoint_rows`."""
        checkpoints = self.checkpoints
        status_expr = f"""CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN {is_complete(rows, list(checkpoints.inputs.values()))} THEN 'scored'
            ELSE 'incomplete'
        END"""
        output_exprs = checkpoints.expressions(rows) | {
            c: c for c in ("probability", "final_hit")
        }
        masked_exprs = (
            f"IF(status = 'scored', {sql}, NULL) AS {c}"
            for c, sql in output_exprs.items()
        )
        predictions = self.decide(rows.selectExpr("*", f"{status_expr} AS status"))
        return predictions.selectExpr(quoted(key), "status", *masked_exprs)


@dataclass(frozen=True)
class HitClassifierRun:
    """A fitted classifier with its test set predictions, class balance and evaluation metrics."""

    classifier: HitClassifier
    decisions: DataFrame
    balance: DataFrame
    scores: DataFrame


def _score_decisions(decisions: DataFrame, final_threshold: float) -> DataFrame:
    """Compute class counts, confusion counts and per-class metrics at each decision threshold."""
    default_counts = hit_metrics.compute_confusion_counts(
        decisions, [DEFAULT_THRESHOLD], strict=True
    )
    sweep_counts = hit_metrics.compute_confusion_counts(
        decisions, sorted({*SWEEP_THRESHOLDS, final_threshold})
    )
    decision_expr = (
        f"IF(threshold = {double(final_threshold)}, 'final', 'sweep') AS decision"
    )
    counts = default_counts.selectExpr("'default' AS decision", "*").union(
        sweep_counts.selectExpr(decision_expr, "*")
    )
    return hit_metrics.with_classification_metrics(
        hit_metrics.with_class_counts(counts)
    )


def _train_on_split(
    split: TrainTestSplit,
    balance: DataFrame,
    classifier: Estimator | None,
    hit_views: float,
    final_threshold: float,
    checkpoints: CheckpointEnricher,
    save_to: str | None,
) -> HitClassifierRun:
    """Fit a classifier on the training set, then evaluate and optionally save it concurrently."""
    spark = split.rows.sparkSession
    key = split.rows.columns[0]
    train_stats = balance.filter("split_name = 'train'").first()
    if not train_stats.hits or not train_stats.misses:
        raise ValueError(
            f"Training needs both classes: {train_stats.hits} hits, {train_stats.misses} misses"
        )

    features = list(checkpoints.expressions(split.rows))
    enrichers = [checkpoints, LowSentinelImputer(columns=features)]
    weight_expr = f"IF(is_hit, {double(train_stats.hit_weight)}, 1D) AS weight"
    weighted = apply_enrichers(split.train, enrichers).selectExpr(
        quoted(key), *features, "double(is_hit) AS label", weight_expr
    )
    classifier = classifier or boosted_classifier()
    estimator = classifier.copy({classifier.weightCol: "weight"})
    model = fit_model(
        estimator,
        weighted,
        features,
        "label",
        "predicted",
        train_stats.hits + train_stats.misses,
    )
    fitted = HitClassifier(
        PipelineModel([*enrichers, model]), final_threshold, hit_views
    )

    # Building the prediction plan sets the model's params, so it must not run during the save.
    output_cols = ("is_hit", "probability", "default_hit", "final_hit")
    predictions = fitted.decide(split.test).select(key, *output_cols)

    def evaluate() -> HitClassifierRun:
        decisions = materialize(predictions)
        metrics = report("Hit decisions", _score_decisions(decisions, final_threshold))
        return HitClassifierRun(fitted, decisions, balance, metrics)

    save_tasks = [partial(fitted.save, spark, save_to)] if save_to else []
    return map_concurrently(spark, call, [evaluate, *save_tasks])[0]


def train_hit_classifiers(
    matrix: DataFrame,
    checkpoints: Sequence[Sequence[int]],
    classifier: Estimator | None = None,
    hit_views: float = HIT_VIEWS_THRESHOLD,
    final_threshold: float = FINAL_THRESHOLD,
    test_share: float = TEST_FRACTION,
    save_to: Sequence[str | None] = (),
) -> list[HitClassifierRun]:
    """Like `train_hit_classifier`, but run concurrently for each list of hours and `save_to` path.

    All classifiers share a single matrix scan, train/test split and class balance report.
    """
    enrichers = [CheckpointEnricher(hours) for hours in checkpoints]
    run_args = list(zip(enrichers, save_to or [None] * len(enrichers), strict=True))
    count_cols = dict.fromkeys(
        column for enricher in enrichers for column in enricher.inputs.values()
    )
    key = matrix.columns[0]
    labelled = hit_metrics.label_hits(matrix, above=hit_views)
    projected = materialize(select_finite(labelled, [key, "ts", *count_cols, "is_hit"]))
    split = hold_out_latest(projected, test_share, key)
    balance = report("Class balance", hit_metrics.compute_class_balance(split.rows))
    train = partial(
        _train_on_split, split, balance, classifier, hit_views, final_threshold
    )
    return map_concurrently(matrix.sparkSession, lambda args: train(*args), run_args)


def train_hit_classifier(
    matrix: DataFrame,
    classifier: Estimator | None = None,
    hit_views: float = HIT_VIEWS_THRESHOLD,
    final_threshold: float = FINAL_THRESHOLD,
    test_share: float = TEST_FRACTION,
    hours: Sequence[int] = CHECKPOINT_HOURS,
    save_to: str | None = None,
) -> HitClassifierRun:
    """Train on the earlier rows of a matrix keyed by its first column, and classify the later rows.

    The features are the successive differences of the counts at `hours`; rows with missing counts
    are included. Hits are weighted to balance the classes. Any MLlib classifier that supports
    weights and probabilities can replace the boosted trees. Raises ValueError if the training set
    lacks either class.

    If `save_to` is set, the classifier is saved there while the test set is being scored.
    """
    settings = classifier, hit_views, final_threshold, test_share
    return train_hit_classifiers(matrix, [hours], *settings, save_to=[save_to])[0]
