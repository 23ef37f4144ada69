"""End-to-end CLI tests, from a folder of raw files to forecasts."""

import json

import pytest

from growthcast.cli import main
from growthcast.queries.catalog import get_all_queries
from growthcast.reporting import REPORTS_CONF_KEY, load_report
from growthcast.sources.keyed_table import KeyedTable
from growthcast.sources.matrix_csv import load_matrix, write_csv
from growthcast.sources.outputs import load_table
from growthcast.sources.tables import read_matrix
from tests.compare import assert_same_rows
from tests.made_up import MARCH_5_TS, files, write_files


@pytest.fixture(autouse=True)
def own_report_folder(spark):
    yield
    spark.conf.unset(REPORTS_CONF_KEY)


def load_published(spark, root):
    return load_table(spark, str(root))


def test_build_analyse_train_and_score(spark, tmp_path, reports):
    raw_args = ["--files", write_files(tmp_path / "raw", files())]
    grid_args = ["--steps", "6", "--step-sec", "7200", "--target-sec", "259200"]
    matrix_args = ["--matrix", f"{tmp_path}/built/matrix"]
    model_args = ["--model-path", f"{tmp_path}/run/model"]

    def run_job(job, output, *options):
        main([job, "--output", f"{tmp_path}/{output}", *grid_args, *options])

    run_job("build-matrix", "built", *raw_args)
    run_job("analyse", "study", *matrix_args)
    assert (
        load_matrix(spark, f"{tmp_path}/study/cleaned").columns[-1]
        == "views_36000_deriv"
    )
    assert load_published(spark, tmp_path / "study/ranking").count() == 11

    run_job(
        "forecast",
        "run",
        *raw_args,
        *matrix_args,
        "--model",
        "RIDGE",
        "--sanitizer",
        "iqr",
    )
    assert reports("Training")[0]["target"] == "views_259200"
    forecasts = load_published(spark, tmp_path / "run/forecasts")
    quarantined_df = load_published(spark, tmp_path / "run/scoring/quarantine")
    assert forecasts.count() + quarantined_df.count() == len(files())
    split_counts = load_published(spark, tmp_path / "run/metrics").select(
        "split_name", "row_count"
    )
    histogram_totals = (
        load_published(spark, tmp_path / "run/histogram")
        .groupBy("split_name")
        .sum("row_count")
    )
    assert dict(histogram_totals.collect()) == dict(split_counts.collect())

    run_job("forecast", "rebuilt", *raw_args, "--model", "ridge", "--sanitizer", "iqr")
    assert_same_rows(load_published(spark, tmp_path / "rebuilt/forecasts"), forecasts)

    run_job("score", "again", *raw_args, *model_args)
    run_job("watch-forecasts", "live", *raw_args, *model_args)
    streamed_df = spark.read.parquet(f"{tmp_path}/live/table").filter(
        "outcome = 'accepted'"
    )
    assert_same_rows(load_published(spark, tmp_path / "again/forecasts"), forecasts)
    assert_same_rows(
        *(df.select("file_name", "predicted") for df in (streamed_df, forecasts))
    )


def test_training_on_selected_columns_publishes_all_reports(spark, odd_dir, tmp_path):
    write_csv(read_matrix(spark, odd_dir), f"{tmp_path}/matrix")
    options = "--model ridge --sanitizer Pipeline --features views_3600 ts_hour --target views_7200"
    path_args = ["--matrix", f"{tmp_path}/matrix", "--output", f"{tmp_path}/run"]
    main(["train", *path_args, *options.split()])
    coefficients = load_published(spark, tmp_path / "run/coefficients").collect()
    assert {row.feature for row in coefficients} == {
        "views_3600",
        "ts_hour",
        "intercept",
    }

    assert (tmp_path / "run/reports/training").is_dir()
    assert load_report(spark, "Training").collect() == [
        (["views_3600", "ts_hour"], "views_7200")
    ]
    for title, name in (("Cleaning", "cleaning"), ("Forecast errors", "metrics")):
        table = load_published(spark, tmp_path / "run" / name)
        assert sorted(load_report(spark, title)[table.columns].collect()) == sorted(
            table.collect()
        )
    test_count = (
        load_report(spark, "Forecast errors")
        .filter("split_name = 'test'")
        .first()
        .row_count
    )
    assert load_published(spark, tmp_path / "run/breakdown").count() == 2 * test_count


def test_manifest_irregular_grid_and_retraining(spark, tmp_path, reports):
    pattern = write_files(tmp_path / "raw", files())
    manifest = f"{tmp_path}/listed/manifest"
    raw_args = ["--files", pattern, "--manifest", manifest]
    training_args = ["--matrix", f"{tmp_path}/built/matrix", "--model", "ridge"]
    model_args = ["--model-path", f"{tmp_path}/run/model"]

    def run_job(job, output, *options):
        main([job, "--output", f"{tmp_path}/{output}", *options])

    run_job("list-files", "listed", "--files", pattern)
    run_job("build-matrix", "built", *raw_args, "--ages", "1800", "7200", "86400")
    run_job("train", "run", *training_args)
    assert len(reports("Training")[0]["features"]) == 14

    readings = {"2 p.m. March 5 2024": 1, "14:00 UTC 8Mar2024": 900}
    body = json.dumps(
        {"data": [{"timestamp": t, "views": views} for t, views in readings.items()]}
    )
    free_form_args = [
        "--files",
        write_files(tmp_path / "new", {"human": body}),
        "--free-form-times",
    ]
    run_job("watch-forecasts", "live", *free_form_args, *model_args)
    assert spark.read.parquet(f"{tmp_path}/live/table").first().ts == MARCH_5_TS + 1800
    run_job("retrain", "again", *free_form_args, *training_args, *model_args)
    assert load_published(spark, tmp_path / "again/outcomes").first()[:2] == (
        "human",
        "test",
    )


def test_saved_classifier_gives_same_batch_and_streaming_predictions(
    spark, odd_dir, tmp_path
):
    write_csv(read_matrix(spark, odd_dir), f"{tmp_path}/matrix")
    options = f"--matrix {tmp_path}/matrix --hours 1 2 --trees 2 --threshold 0.6"
    main(["classify", *options.split(), "--output", f"{tmp_path}/run"])
    for job, option in (
        ("score-hits", "--model-path"),
        ("follow-hits", "--classifiers"),
    ):
        path_args = ["--data-dir", odd_dir, "--output", f"{tmp_path}/{job}"]
        main([job, option, f"{tmp_path}/run/model", *path_args])
    batch_df = load_published(spark, tmp_path / "score-hits/decisions").filter(
        "status = 'scored'"
    )
    stored_df = KeyedTable(spark, f"{tmp_path}/follow-hits/table", ["video_id"]).read()
    streamed_df = stored_df.selectExpr("video_id", "inline(decisions)").drop(
        "hours_observed"
    )
    expected = batch_df.selectExpr(
        "video_id", "d2 AS last_feature", "probability", "final_hit"
    )
    assert_same_rows(streamed_df, expected)


def test_points_are_stored_and_resampled(spark, odd_dir, tmp_path):
    main(["store-points", "--data-dir", odd_dir, "--output", str(tmp_path)])
    options = ["--points", f"{tmp_path}/points", "--method", "hold"]
    main(["resample", *options, "--output", str(tmp_path)])
    expected = get_all_queries()["resample_hold"](spark, odd_dir)
    assert_same_rows(load_published(spark, tmp_path / "samples"), expected)


def test_incrementally_added_points_are_resampled(spark, odd_dir, tmp_path):
    for _ in range(2):
        delivery_args = ["--delivery", f"{odd_dir}/view_snapshots.parquet"]
        main(["add-points", *delivery_args, "--output", str(tmp_path)])
    main(["resample", "--points", f"{tmp_path}/points", "--output", str(tmp_path)])
    expected = get_all_queries()["resample_linear"](spark, odd_dir)
    assert_same_rows(load_published(spark, tmp_path / "samples"), expected)


def test_named_query_result_is_published(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "--name",
            "residuals",
            "--data-dir",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        load_published(spark, tmp_path), get_all_queries()["residuals"](spark, odd_dir)
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_all_queries().values())


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "follow-accuracy" in capsys.readouterr().out
