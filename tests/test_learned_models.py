"""Tree, kernel and ensemble models: holdout accuracy, optimality, and scoring after a reload."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import Binarizer, SQLTransformer
from pyspark.ml.regression import LinearRegression

from growthcast.concurrency import map_concurrently
from growthcast.frames import create_local_df
from growthcast.models import regressor, trees
from growthcast.models.ensemble import EnsembleRegressor
from growthcast.models.forecaster import Forecaster
from growthcast.models.linear import RidgeRegressor
from growthcast.models.presets import create_regressor
from growthcast.models.support_vector import KERNELS, SupportVectorRegressor
from growthcast.operators.enrichers import build_regression_enrichers
from growthcast.plans.forecasting import Recipe, train_and_evaluate, train_and_forecast
from growthcast.plans.hits import train_hit_classifier
from growthcast.plans.training import prepare_examples, train
from growthcast.queries import (
    analysis_sql,
    custom,
    files_sql,
    jobs,
    models,
    series_sql,
    streams,
)
from growthcast.queries.sql_parts import (
    HOUR_COLUMNS,
    MATRIX,
    TARGET_COLUMN,
    VIEW_COLUMNS,
)
from growthcast.sources.tables import read_documents, read_matrix
from growthcast.workspace import new_work_folder
from tests.brute_force import area_under_roc, compute_error_metrics, predict, split
from tests.compare import assert_same_rows, run_sql

# Upper bound on each preset's MAE, relative to a baseline that always predicts the training mean.
MAX_ERROR_RATIOS = {
    "random_forest": 0.5,
    "boosted_leaf_limited": 0.5,
    "boosted_subsampled": 0.5,
    "kernel_regression": 0.7,
    "ensemble": 0.5,
}


def default_job(spark, data_dir):
    matrix_df = read_matrix(spark, data_dir)
    documents_df = read_documents(spark, data_dir)
    return train_and_forecast(
        matrix_df, documents_df, new_work_folder(spark, "test")
    ).forecasts


@pytest.fixture(scope="module")
def full_size(spark, sample_dir) -> dict[str, pd.DataFrame]:
    """Return slow query results by name. The queries mostly block, so they run concurrently."""
    queries = [getattr(models, f"train_{preset}") for preset in MAX_ERROR_RATIOS]
    queries += [
        models.model_comparison,
        jobs.hit_classifier,
        jobs.predict_hits,
        default_job,
    ]
    queries += [streams.stream_hit_alerts]
    results = map_concurrently(
        spark, lambda query: query(spark, sample_dir).toPandas(), queries
    )
    return {query.__name__: result_pdf for query, result_pdf in zip(queries, results)}


def assert_good_file_forecasts(forecasts_pdf: pd.DataFrame, data_dir: str) -> None:
    indexed_pdf = forecasts_pdf.set_index("file_name")
    complete_pdf = run_sql(files_sql.FILE_INFERENCE_ROWS, data_dir).to_pandas().dropna()
    labelled_pdf = run_sql(files_sql.FILE_TRAINING_ROWS, data_dir).to_pandas()
    actual = labelled_pdf.set_index("file_name")[TARGET_COLUMN].reindex(
        indexed_pdf.index
    )
    assert sorted(indexed_pdf.index) == sorted(complete_pdf.file_name)
    assert (
        compute_error_metrics(actual, indexed_pdf.predicted)["mae"]
        < 0.5 * compute_error_metrics(actual, actual.mean())["mae"]
    )


def mean_baseline_mae(forecasts_pdf: pd.DataFrame) -> float:
    actual_by_split = dict(list(forecasts_pdf.groupby("split_name").actual))
    return compute_error_metrics(
        actual_by_split["test"], actual_by_split["train"].mean()
    )["mae"]


@pytest.mark.slow
@pytest.mark.parametrize("preset", MAX_ERROR_RATIOS)
def test_presets_beat_mean_baseline_on_holdout(full_size, sample_dir, preset):
    forecasts_pdf = full_size[f"train_{preset}"]
    test_pdf = forecasts_pdf[forecasts_pdf.split_name == "test"]
    assert (
        np.isfinite(forecasts_pdf.predicted).all() and forecasts_pdf.video_id.is_unique
    )
    max_mae = MAX_ERROR_RATIOS[preset] * mean_baseline_mae(forecasts_pdf)
    assert compute_error_metrics(test_pdf.actual, test_pdf.predicted)["mae"] < max_mae
    assert len(forecasts_pdf) - len(test_pdf) >= 1000
    matrix_pdf = run_sql(f"FROM {MATRIX}", sample_dir).to_pandas()
    grouped_by_features = forecasts_pdf.merge(matrix_pdf).groupby(["ts", *HOUR_COLUMNS])
    assert (
        grouped_by_features.size().max() > 1
        and grouped_by_features.predicted.nunique().max() == 1
    )


@pytest.mark.slow
def test_random_forest_predicts_within_training_target_range(full_size):
    forecasts_pdf = full_size["train_random_forest"]
    train_targets = forecasts_pdf.actual[forecasts_pdf.split_name == "train"]
    assert forecasts_pdf.predicted.between(
        train_targets.min(), train_targets.max()
    ).all()


@pytest.mark.slow
def test_default_job_forecasts_unseen_files(full_size, sample_dir):
    assert_good_file_forecasts(full_size["default_job"], sample_dir)


@pytest.mark.slow
def test_ensemble_predicts_weighted_mean_of_members(full_size):
    pdf = full_size["train_ensemble"]
    expected = (
        0.5 * pdf.leaf_predicted
        + 0.3 * pdf.sampled_predicted
        + 0.2 * pdf.kernel_predicted
    )
    np.testing.assert_allclose(pdf.predicted, expected, rtol=1e-14)


@pytest.mark.slow
def test_model_comparison_ranks_all_presets(full_size):
    ranking_pdf = (
        full_size["model_comparison"].sort_values("mae").set_index("model_name")
    )
    assert (
        list(ranking_pdf.model_rank) == [1, 2, 3, 4, 5, 6]
        and (ranking_pdf.mae <= ranking_pdf.rmse).all()
    )
    for preset, max_ratio in MAX_ERROR_RATIOS.items():
        assert ranking_pdf.mae[preset] < max_ratio * mean_baseline_mae(
            full_size["train_ensemble"]
        )


@pytest.mark.slow
def test_classifier_separates_classes_on_holdout(full_size, sample_dir):
    cleaned_pdf = run_sql(analysis_sql.CLEANED_MATRIX, sample_dir).to_pandas()
    test_pdf = cleaned_pdf.sort_values(["ts", "video_id"]).tail(
        -(-len(cleaned_pdf) // 5)
    )
    result_pdf = full_size["hit_classifier"].set_index("video_id")
    assert dict(result_pdf.is_hit) == dict(
        zip(test_pdf.video_id, test_pdf[TARGET_COLUMN] > 7e7)
    )
    assert area_under_roc(result_pdf.is_hit, result_pdf.probability) > 0.8
    assert (result_pdf.default_hit == (result_pdf.probability > 0.5)).all()
    assert (result_pdf.final_hit == (result_pdf.probability >= 0.9)).all()


@pytest.mark.slow
def test_classifier_scores_tracked_videos(full_size, sample_dir):
    result_pdf = full_size["predict_hits"].set_index("video_id").sort_index()
    first_day_pdf, audit_pdf = (
        run_sql(sql, sample_dir).to_pandas().set_index("video_id").sort_index()
        for sql in (series_sql.INFERENCE_MATRIX, series_sql.TARGET_EXTRAPOLATION_AUDIT)
    )
    assert list(result_pdf.index[result_pdf.status != "rejected"]) == list(
        first_day_pdf.index
    )
    assert (
        result_pdf[result_pdf.status != "scored"]
        .drop(columns="status")
        .isna()
        .all(axis=None)
    )
    expected_d12 = first_day_pdf.eval(
        "views_43200 - views_32400 + views_21600 - views_10800"
    ).dropna()
    assert dict(result_pdf.d12[result_pdf.status == "scored"]) == pytest.approx(
        dict(expected_d12)
    )
    labelled_pdf = result_pdf.join(audit_pdf.interpolated).dropna()
    assert (
        area_under_roc(labelled_pdf.interpolated > 7e7, labelled_pdf.probability) > 0.8
    )


@pytest.mark.slow
def test_streaming_alerts_separate_classes_at_3_and_12_hours(full_size, sample_dir):
    audit_pdf = run_sql(series_sql.TARGET_EXTRAPOLATION_AUDIT, sample_dir).to_pandas()
    alerts_pdf = full_size["stream_hit_alerts"]
    labelled_by_hours = alerts_pdf.merge(
        audit_pdf[["video_id", "interpolated"]].dropna()
    ).groupby("hours_observed")
    assert list(labelled_by_hours.groups) == [3, 12]
    for _, group_pdf in labelled_by_hours:
        assert (
            area_under_roc(group_pdf.interpolated > 7e7, group_pdf.probability) > 0.75
        )
    stream_probabilities = (
        alerts_pdf[alerts_pdf.hours_observed == 12].set_index("video_id").probability
    )
    batch_probabilities = (
        full_size["predict_hits"].set_index("video_id").probability.dropna()
    )
    assert dict(stream_probabilities) == pytest.approx(dict(batch_probabilities))


BOOSTING_PARAMS = {
    "seed": 42,
    "lossType": "squared",
    "subsamplingRate": 1,
    "featureSubsetStrategy": "all",
}
SUBSAMPLED_BOOSTING_PARAMS = BOOSTING_PARAMS | {
    "maxDepth": 6,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
}
TREE_SETTINGS = {
    "random_forest": {
        **{
            "numTrees": 100,
            "maxDepth": 10,
            "minInstancesPerNode": 10,
            "bootstrap": True,
        },
        **{"featureSubsetStrategy": "all", "subsamplingRate": 1, "seed": 42},
    },
    "boosted_leaf_limited": {
        **BOOSTING_PARAMS,
        **{"maxIter": 200, "stepSize": 0.05, "maxDepth": 5, "minInstancesPerNode": 20},
    },
    "boosted_subsampled": SUBSAMPLED_BOOSTING_PARAMS
    | {"maxIter": 150, "stepSize": 0.1, "minInstancesPerNode": 1},
    "classifier": SUBSAMPLED_BOOSTING_PARAMS
    | {"maxIter": 200, "stepSize": 0.05, "lossType": "logistic"},
}


@pytest.mark.parametrize("name", TREE_SETTINGS)
def test_tree_hyperparameters(spark, name):
    estimator = (
        trees.boosted_classifier() if name == "classifier" else create_regressor(name)
    )
    expected = TREE_SETTINGS[name]
    assert {param: estimator.getOrDefault(param) for param in expected} == expected


def test_classifier_balances_class_weights(spark):
    view_exprs = (f"1D AS {column}" for column in HOUR_COLUMNS)
    imbalanced_target_expr = f"IF(id % 10 = 0, 1e9, 0) AS {TARGET_COLUMN}"
    matrix_df = spark.range(500).selectExpr(
        "id AS video_id", "id AS ts", *view_exprs, imbalanced_target_expr
    )
    run = train_hit_classifier(
        matrix_df, trees.boosted_classifier(trees=2, row_share=1.0)
    )
    assert run.decisions.first().probability == pytest.approx(0.5)


def test_subsampled_trees_depend_on_partition_config_not_input_layout(spark, odd_dir):
    def fit_predict(df):
        scored_df = train(
            prepare_examples(df), trees.subsampled_boosting(trees=3)
        ).scored
        return dict(scored_df.select("video_id", "predicted").collect())

    matrix_df = read_matrix(spark, odd_dir)
    other_session = spark.newSession()
    expected = pytest.approx(fit_predict(matrix_df.coalesce(1)), rel=1e-9)
    assert (
        fit_predict(matrix_df.repartition(7).sortWithinPartitions("views_7200"))
        == expected
    )
    other_session.conf.set(regressor.TRAINING_PARTS_SETTING, 2)
    assert fit_predict(read_matrix(other_session, odd_dir)) != expected


def test_tree_members_share_training_set_with_special_characters_in_column_names(
    spark, odd_dir, tmp_path, monkeypatch
):
    build_calls = []
    original_build = regressor._training_set
    monkeypatch.setattr(
        regressor,
        "_training_set",
        lambda *args: build_calls.append(args) or original_build(*args),
    )
    members = {name: (trees.random_forest(trees=2, max_depth=2), 1) for name in "ab"}
    matrix_df = read_matrix(spark, odd_dir).selectExpr(
        "*", "views_3600 / 2 AS `CN.some thing`"
    )
    run = train_and_evaluate(matrix_df, Recipe(EnsembleRegressor(members)))
    assert (
        len(build_calls) == 1
        and "derivative_CN.some thing" in run.training.forecaster.features
    )
    tables = run.publish(str(tmp_path))
    assert tables["coefficients"].isEmpty() and tables["metrics"].count() == 2


def test_fit_raises_when_not_converged(spark, odd_dir):
    with pytest.raises(RuntimeError, match="did not converge in 2 scans"):
        train(
            prepare_examples(read_matrix(spark, odd_dir)),
            SupportVectorRegressor(max_scans=2),
        )


def test_classifier_reports_each_decision_rule_and_requires_both_classes(
    spark, odd_dir
):
    matrix_df = read_matrix(spark, odd_dir)
    run = train_hit_classifier(matrix_df, trees.boosted_classifier(trees=2))
    rules = sorted(
        (row.threshold, row.decision, row.row_count) for row in run.scores.collect()
    )
    sweep_rules = [
        (threshold, "sweep", 140) for threshold in (0.5, 0.55, 0.6, 0.65, 0.7)
    ]
    assert rules == [(0.5, "default", 140), *sweep_rules, (0.9, "final", 140)]
    with pytest.raises(ValueError, match="both classes"):
        train_hit_classifier(matrix_df, hit_views=1e15)


@pytest.mark.parametrize("query", [models.train_ridge, models.model_comparison])
def test_training_fails_without_usable_rows(spark, empty_dir, query):
    with pytest.raises(ValueError, match="usable"):
        query(spark, empty_dir)


def test_preset_lookup_is_case_insensitive_and_rejects_unknown_names(spark):
    assert (
        create_regressor("LightGBM").getMaxIter()
        == Recipe.preset().regressor.getMaxIter()
        == 200
    )
    assert [
        sanitizer.setting for sanitizer in Recipe.preset("Ridge", "Chain").sanitizers
    ] == [1.5, 2.5]
    for names in (("lasso", "iqr"), ("ridge", "median")):
        with pytest.raises(ValueError, match="Unknown"):
            Recipe.preset(*names)


def test_linear_svr_minimizes_objective(spark, odd_dir, reports):
    train_pdf = split(run_sql(f"FROM {MATRIX}", odd_dir).to_pandas())[0][VIEW_COLUMNS]
    train_pdf = (train_pdf - train_pdf.mean()) / train_pdf.std(ddof=0)

    def objective(weights: pd.Series) -> float:
        losses = (
            (train_pdf[TARGET_COLUMN] - predict(weights, train_pdf)).abs() - 0.1
        ).clip(lower=0)
        return (weights[HOUR_COLUMNS] ** 2).sum() / 2 + 1000 * losses.sum()

    # Reference solution: iteratively reweighted least squares, by inverse distance to each hinge.
    design_pdf = train_pdf[HOUR_COLUMNS].assign(intercept=1.0)
    target = train_pdf[TARGET_COLUMN].to_numpy()
    inputs, irls_solution = design_pdf.to_numpy(), np.zeros(25)
    for _ in range(5000):
        w_upper, w_lower = (
            500 / (abs(target - inputs @ irls_solution - hinge) + 1e-9)
            for hinge in (0.1, -0.1)
        )
        normal_matrix = (
            np.diag([1.0] * 24 + [0.0]) + inputs.T * (w_upper + w_lower) @ inputs
        )
        irls_solution = np.linalg.solve(
            normal_matrix,
            inputs.T @ (w_upper * (target - 0.1) + w_lower * (target + 0.1)),
        )

    fitted_weights = pd.Series(
        dict(models.train_linear_insensitive(spark, odd_dir).collect())
    )
    assert objective(fitted_weights) == pytest.approx(
        objective(pd.Series(irls_solution, design_pdf.columns)), rel=0.003
    )
    assert reports("Support vector fit")[0]["objective"] == pytest.approx(
        objective(fitted_weights)
    )


@pytest.mark.parametrize("kernel", KERNELS)
def test_each_kernel_fits_matching_target_function(spark, kernel):
    target_funcs = {
        "rbf": np.cos,
        "linear": np.negative,
        "poly": lambda x: x**3,
        "sigmoid": np.tanh,
    }
    inputs = np.linspace(-3, 3, 400)
    df = create_local_df(
        spark, zip(inputs, target_funcs[kernel](inputs)), "x DOUBLE, label DOUBLE"
    )
    model = SupportVectorRegressor(kernel, epsilon=0.02, feature_cols=["x"]).fit(df)
    scored_pdf = model.transform(df).toPandas()
    assert (
        scored_pdf.predicted - scored_pdf.label
    ).abs().max() < 0.05 * scored_pdf.label.std()


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir):
    matrix_df = read_matrix(spark, odd_dir)
    corrupted_target_expr = f"IF(ts > 1685000000, -7e9, {TARGET_COLUMN}) + 0 * {TARGET_COLUMN} AS {TARGET_COLUMN}"
    scored_dfs = [
        train(prepare_examples(df), SupportVectorRegressor(landmarks=20)).scored
        for df in (
            matrix_df,
            matrix_df.selectExpr(f"* EXCEPT ({TARGET_COLUMN})", corrupted_target_expr),
        )
    ]
    assert_same_rows(*(df.select("video_id", "predicted") for df in scored_dfs))


@pytest.fixture(scope="module")
def small_blend(spark, odd_dir):
    members = {
        "trees": (trees.subsampled_boosting(trees=3), 2),
        "kernel": (SupportVectorRegressor(landmarks=20), 1),
        "line": (RidgeRegressor(), 1),
    }
    examples = prepare_examples(
        read_matrix(spark, odd_dir), build_regression_enrichers()
    )
    return train(examples, EnsembleRegressor(members))


def test_reloaded_model_matches_features_by_name(spark, odd_dir, tmp_path, small_blend):
    small_blend.forecaster.save(spark, str(tmp_path))
    reloaded = Forecaster.load(spark, str(tmp_path))
    assert reloaded.features == list(small_blend.examples.features)

    matrix_df = read_matrix(spark, odd_dir).drop(TARGET_COLUMN)
    reordered_df = matrix_df.selectExpr("7 AS extra", *reversed(matrix_df.columns))
    scored_df = reloaded.predict(reordered_df, allow_incomplete=True).select(
        "video_id", "predicted"
    )
    assert scored_df.count() == matrix_df.count()
    labelled_df = read_matrix(spark, odd_dir).where(f"{TARGET_COLUMN} IS NOT NULL")
    scored_df = scored_df.dropna().join(labelled_df, "video_id", "left_semi")
    assert_same_rows(scored_df, small_blend.scored.select("video_id", "predicted"))


def test_scoring_requires_fitted_model_and_complete_features(
    spark, odd_dir, tmp_path, small_blend
):
    matrix_df = read_matrix(spark, odd_dir)
    with pytest.raises(ValueError, match="not a fitted model"):
        Forecaster([], HOUR_COLUMNS, RidgeRegressor())
    with pytest.raises(FileNotFoundError):
        Forecaster.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Missing columns: views_7200"):
        small_blend.forecaster.predict(matrix_df.drop("views_7200"))
    with pytest.raises(Exception, match="lacks a feature value"):
        small_blend.forecaster.predict(matrix_df).collect()


def with_plain_mllib_stages(spark, data_dir):
    recipe = Recipe(
        regressor=LinearRegression(regParam=1000.0),
        sanitizers=[
            SQLTransformer(statement="SELECT * FROM __THIS__ WHERE views_3600 > 1000")
        ],
        enrichers=[
            Binarizer(threshold=1e6, inputCol="views_3600", outputCol="fast_start")
        ],
    )
    matrix_df = read_matrix(spark, data_dir)
    documents_df = read_documents(spark, data_dir)
    return train_and_forecast(
        matrix_df, documents_df, new_work_folder(spark, "test"), recipe
    ).forecasts


@pytest.mark.parametrize("query", [custom.custom_stages_run, with_plain_mllib_stages])
def test_custom_and_mllib_stages_forecast_unseen_files(spark, odd_dir, query):
    assert_good_file_forecasts(query(spark, odd_dir).toPandas(), odd_dir)
