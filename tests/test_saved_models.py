"""Test classifier persistence, streaming alerts and promotion of retrained models."""

import pyarrow as pa
import pytest

from growthcast.models import trees
from growthcast.models.forecaster import Forecaster
from growthcast.models.linear import LinearModel, RidgeRegressor
from growthcast.plans.hits import HitClassifier, train_hit_classifier
from growthcast.plans.promotion import retrain_and_promote
from growthcast.queries import series_sql
from growthcast.sources import tables
from growthcast.sources.outputs import ConcurrentWriteError, VersionedOutput
from growthcast.streaming.hits import alert_on_hits
from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.made_up import HOUR, START_TS, to_datetime
from tests.test_streaming import write_input_part, run_with_restarts

HOURS = {"early": [1, 2, 3], "late": [3, 6, 9, 12]}


@pytest.fixture(scope="module")
def saved(spark, odd_dir, tmp_path_factory) -> dict[str, HitClassifier]:
    """Train and save two small classifiers, and return them keyed by save path."""
    model_dir = tmp_path_factory.mktemp("hits")
    matrix_df = tables.read_matrix(spark, odd_dir)
    classifiers = {}
    for name, hours in HOURS.items():
        run = train_hit_classifier(
            matrix_df, trees.boosted_classifier(2), 6e7, 0.8, hours=hours
        )
        run.classifier.save(spark, f"{model_dir}/{name}")
        classifiers[f"{model_dir}/{name}"] = run.classifier
    return classifiers


def test_reloaded_classifier_gives_same_predictions(spark, odd_dir, saved):
    matrix_df = tables.read_matrix(spark, odd_dir)
    for (path, fitted), hours in zip(saved.items(), HOURS.values()):
        loaded = HitClassifier.load(spark, path)
        assert (loaded.hours, loaded.final_threshold, loaded.hit_views) == (
            hours,
            0.8,
            6e7,
        )
        predictions = loaded.decide(matrix_df).toArrow()
        assert_same_rows(predictions, fitted.decide(matrix_df), relative=0, absolute=0)
        assert set(predictions["final_hit"].to_pylist()) == {True, False}


def test_invalid_hours_and_model_paths_raise(spark, odd_dir, saved, tmp_path):
    for hours in ([], [0, 1], [3, 3], [6, 3], [12, 30]):
        with pytest.raises(ValueError):
            train_hit_classifier(tables.read_matrix(spark, odd_dir), hours=hours)
    with pytest.raises(FileNotFoundError):
        HitClassifier.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="another hour"):
        alert_on_hits(
            tables.stream_readings(spark, odd_dir), [*saved][:1] * 2, str(tmp_path)
        )


def test_alerts_match_batch_predictions_across_restarts(
    spark, odd_dir, saved, tmp_path
):
    def start_stream(data_dir, output_dir):
        return alert_on_hits(
            tables.stream_readings(spark, data_dir), list(saved), output_dir
        )

    alerts_df = run_with_restarts(tmp_path, "view_snapshots", start_stream).table()
    inference_df = spark.createDataFrame(run_sql(series_sql.INFERENCE_MATRIX, odd_dir))
    feature_exprs = {
        3: "views_10800 - (views_7200 - views_3600)",
        12: "views_43200 - (views_32400 - (views_21600 - views_10800))",
    }
    for classifier, (hour, feature_expr) in zip(saved.values(), feature_exprs.items()):
        select_exprs = (
            "video_id",
            f"{hour} AS hours_observed",
            f"{feature_expr} AS last_feature",
        )
        expected_df = classifier.decide(inference_df).selectExpr(
            *select_exprs, "probability", "final_hit"
        )
        assert_same_rows(
            alerts_df.filter(f"hours_observed = {hour}"), expected_df.dropna()
        )


def test_late_readings_update_and_retract_alert(spark, saved, tmp_path):
    schema = made_up.build_tables()["view_snapshots"].schema

    def ingest_and_get_alerts(*readings: tuple) -> list[tuple]:
        rows = [
            {"video_id": 1, "observed_at": to_datetime(START_TS + t), "views": v}
            for t, v in readings
        ]
        write_input_part(pa.Table.from_pylist(rows, schema), tmp_path, "view_snapshots")
        stream_df = tables.stream_readings(spark, str(tmp_path))
        job = alert_on_hits(stream_df, list(saved)[:1], f"{tmp_path}/out").wait()
        return job.table().select("hours_observed", "last_feature").collect()

    assert ingest_and_get_alerts((HOUR, 100), (5 * HOUR, 500)) == [(3, 300)]
    assert ingest_and_get_alerts((0, 0)) == [(3, 200)]
    assert ingest_and_get_alerts((900 * HOUR, None)) == []


def line(spark, start: int, stop: int, slope: float, checked: bool = False):
    """Build a synthetic matrix whose target is `slope` times the first-hour views."""
    reason_exprs = ["IF(id = 100, 'no_data', NULL) AS reason"] * checked
    value_exprs = (
        "id AS ts",
        "nullif(double(id), 101) AS views_3600",
        f"id * {slope}D AS views_604800",
    )
    return spark.range(start, stop).selectExpr(
        "id AS file_id", *reason_exprs, *value_exprs
    )


@pytest.fixture
def model_path(spark, tmp_path) -> str:
    Forecaster([], ["views_3600"], LinearModel({"views_3600": 2.0})).save(
        spark, str(tmp_path)
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "arrived, slope, promoted",
    [(12, 3, True), (12, 2, False), (3, 3, True), (0, 3, False)],
)
def test_candidate_is_promoted_only_if_better(
    spark, model_path, arrived, slope, promoted
):
    incoming_df = line(spark, 100, 100 + arrived, slope, checked=True)
    run = retrain_and_promote(
        line(spark, 0, 50, 3), incoming_df, model_path, RidgeRegressor(0)
    )
    expected_splits = {12: ["train"] * 8 + ["test"] * 2, 3: ["test"], 0: []}[arrived]
    rows = sorted(run.outcomes.collect())
    assert [row.status for row in rows] == ["rejected", "incomplete", *expected_splits][
        :arrived
    ]
    assert all((row.actual is None) == (row.status != "test") for row in rows)
    assert {run.promoted, *(row.promoted for row in rows)} == {promoted}
    weight = Forecaster.load(spark, model_path).model.get("weights")["views_3600"]
    assert weight == pytest.approx(3 if promoted else 2)


def test_promotion_fails_if_model_is_replaced_concurrently(spark, model_path):
    concurrent_model = Forecaster([], ["views_3600"], LinearModel({"views_3600": 7.0}))

    class ConcurrentWriteRegressor(RidgeRegressor):
        def _fit(self, dataset):
            concurrent_model.save(spark, model_path)
            return super()._fit(dataset)

    with pytest.raises(ConcurrentWriteError):
        incoming_df = line(spark, 100, 112, 3, checked=True)
        retrain_and_promote(
            line(spark, 0, 50, 3), incoming_df, model_path, ConcurrentWriteRegressor(0)
        )
    assert len(VersionedOutput(spark, model_path).versions()) == 2
    assert Forecaster.load(spark, model_path).model.get("weights") == {
        "views_3600": 7.0
    }
