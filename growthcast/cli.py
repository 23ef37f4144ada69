"""Forecast a video's day-7 view count from its first day of data.

Each job publishes its results under --output. Reports are logged and saved to <output>/reports.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from growthcast.grid import DEFAULT_GRID, Grid
from growthcast.models.forecaster import Forecaster
from growthcast.models.presets import (
    DEFAULT_MODEL,
    MODEL_PRESETS,
    MODEL_ALIASES,
    create_regressor,
)
from growthcast.models.trees import boosted_classifier
from growthcast.operators.encoders import MAX_LEVELS
from growthcast.operators.enrichers import CHECKPOINT_HOURS
from growthcast.operators.hit_metrics import FINAL_THRESHOLD, HIT_VIEWS_THRESHOLD
from growthcast.operators.resample import resample_points_by_age
from growthcast.operators.sanitizers import (
    SANITIZER_PRESETS,
    SANITIZER_ALIASES,
    IqrSanitizer,
)
from growthcast.plans import analysis, datasets, forecasting, hits, promotion
from growthcast.plans.refresh import StoredMatrix
from growthcast.queries.catalog import get_all_queries
from growthcast.reporting import REPORTS_CONF_KEY, logger, report
from growthcast.session import create_job_session
from growthcast.sources import folders, stored_points, tables
from growthcast.sources.matrix_csv import load_matrix, open_matrix
from growthcast.sources.outputs import publish_table
from growthcast.streaming import files, monitoring, readings
from growthcast.streaming.hits import alert_on_hits


def list_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new raw files to the manifest in <output>/manifest."""
    folders.update_manifest(spark, args.files, f"{args.output}/manifest")


def build_matrix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the CSV training matrix from raw JSON files, and quarantine invalid files."""
    documents = _read_documents(spark, args)
    datasets.training_set_from_files(
        documents, args.output, _grid_from_args(args), args.free_form_times
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a matrix, then train, evaluate and save a model."""
    matrix = load_matrix(spark, args.matrix, _grid_from_args(args, otherwise=None))
    forecasting.train_and_evaluate(matrix, _recipe_from_args(args)).publish(args.output)


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a matrix, train, evaluate and save a model, then score the raw files.

    Without --matrix, the matrix is first rebuilt from the same files.
    """
    recipe = _recipe_from_args(args, free_form_times=args.free_form_times)
    documents = _read_documents(spark, args)
    if args.matrix:
        run = forecasting.train_and_forecast(
            args.matrix, documents, args.output, recipe
        )
    else:
        run = forecasting.rebuild_and_forecast(documents, args.output, recipe)
    run.publish(args.output)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate forecasts for raw files using a saved model."""
    documents = _read_documents(spark, args)
    model = Forecaster.load(spark, args.model_path)
    scored = forecasting.forecast_files(
        documents,
        model,
        args.output,
        _grid_from_args(args, otherwise=None),
        args.free_form_times,
    )
    publish_table(scored.matrix, f"{args.output}/forecasts")


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new raw files, retrain a saved model, and promote the new model if it performs better."""
    grid = Forecaster.load(spark, args.model_path).grid
    stream = _stream_documents(spark, args)
    ingested = files.ingest_files(
        stream, args.output, grid, None, args.free_form_times
    ).wait()
    historical_df = load_matrix(spark, args.matrix, grid)
    regressor = create_regressor(args.model)
    run = promotion.retrain_and_promote(
        historical_df, ingested.checked(), args.model_path, regressor
    )
    publish_table(run.outcomes, f"{args.output}/outcomes")


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report outliers, write the cleaned matrix, and rank its features against the target."""
    matrix = load_matrix(spark, args.matrix, _grid_from_args(args))
    grid = _grid_from_args(args)
    result = analysis.analyse(matrix, grid)
    result.export(f"{args.output}/cleaned")
    report(
        "Sanitizers",
        analysis.compare_sanitizers(matrix, f"{args.output}/iqr_cleaned", grid),
    )
    publish_table(report("Ranking", result.ranking()), f"{args.output}/ranking")


def classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a hit classifier on the first hours of data, and classify the latest videos."""
    hit_params = {
        "hit_views": args.hit_views,
        "final_threshold": args.threshold,
        "hours": args.hours,
    }
    matrix = open_matrix(spark, args.matrix)
    estimator = boosted_classifier(args.trees)
    run = hits.train_hit_classifier(matrix, estimator, **hit_params)
    run.classifier.save(spark, f"{args.output}/model")
    publish_table(run.decisions, f"{args.output}/decisions")


def score_hits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict whether each video in view_snapshots will be a hit, using a saved classifier."""
    classifier = hits.HitClassifier.load(spark, args.model_path)
    decisions = classifier.decide_readings(tables.read_readings(spark, args.data_dir))
    publish_table(decisions, f"{args.output}/decisions")


def store_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write view_snapshots to <output>/points, so that resampling avoids a large shuffle."""
    stored_points.store_points(
        tables.read_readings(spark, args.data_dir), f"{args.output}/points"
    )


def add_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a batch of readings to <output>/points without rewriting earlier batches."""
    batch_df = tables.snapshots_to_readings(spark.read.parquet(args.delivery))
    stored_points.add_points(batch_df, f"{args.output}/points")


def resample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resample stored points onto an age grid."""
    points = stored_points.load_points(spark, args.points)
    samples = resample_points_by_age(
        points, grid=_grid_from_args(args), method=args.method
    )
    publish_table(samples, f"{args.output}/samples")


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of readings into the stored training matrix."""
    batch_df = tables.snapshots_to_readings(spark.read.parquet(args.delivery))
    StoredMatrix(spark, args.output, _grid_from_args(args), training=True).merge(
        batch_df, args.delivery_id
    )


def watch_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a training row to a matrix table for each incoming raw file."""
    settings = _grid_from_args(args), args.every, args.free_form_times
    files.ingest_files(_stream_documents(spark, args), args.output, *settings).wait()


def watch_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a forecast for each incoming raw file using a saved model."""
    settings = _grid_from_args(args, otherwise=None), args.every, args.free_form_times
    files.forecast_arrivals(
        _stream_documents(spark, args), args.model_path, args.output, *settings
    ).wait()


def watch_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Alert on incoming raw files whose first-day values fall outside a matrix's IQR bounds."""
    stream = _stream_documents(spark, args)
    grid = _grid_from_args(args)
    outlier_model = IqrSanitizer(columns=grid.step_columns).fit(
        load_matrix(spark, args.matrix, grid)
    )
    settings = grid, args.every, args.free_form_times
    files.alert_on_outliers(stream, outlier_model, args.output, *settings).wait()


def follow_hits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each video's hit predictions from the view_snapshots stream, using saved classifiers."""
    stream = tables.stream_readings(spark, args.data_dir)
    alert_on_hits(stream, args.classifiers, args.output, every=args.every).wait()


def follow_first_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each video's first-day row from the view_snapshots stream."""
    stream = tables.stream_readings(spark, args.data_dir)
    readings.maintain_rows(
        stream, args.output, grid=_grid_from_args(args), every=args.every
    ).wait()


def follow_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update <output>/points from the view_snapshots stream."""
    stream = tables.stream_readings(spark, args.data_dir)
    readings.maintain_points(stream, args.output, every=args.every).wait()


def follow_progress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track each video's latest count and readiness from the view_snapshots stream."""
    stream = tables.stream_readings(spark, args.data_dir)
    readings.track_progress(
        stream, args.output, grid=_grid_from_args(args), every=args.every
    ).wait()


def follow_accuracy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each model's daily test error from the forecast_log stream."""
    stream = tables.stream_forecast_log(spark, args.data_dir)
    monitoring.monitor_accuracy(stream, args.output, args.every).wait()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory, and publish the result as Parquet."""
    publish_table(get_all_queries()[args.name](spark, args.data_dir), args.output)


def _grid_from_args(
    args: argparse.Namespace, otherwise: Grid | None = DEFAULT_GRID
) -> Grid | None:
    """Build a grid from the CLI options, or return `otherwise` if no grid option is set."""
    options = {
        name: getattr(args, name) for name in ("steps", "step_sec", "target_sec")
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    if args.ages and overrides.keys() - {"target_sec"}:
        raise ValueError("Give either --ages, or --steps and --step-sec")
    if args.ages:
        return Grid.at_ages(args.ages, **overrides)
    return Grid(**overrides) if overrides else otherwise


def _recipe_from_args(args: argparse.Namespace, **fields) -> forecasting.Recipe:
    fields |= {
        "features": args.features,
        "target": args.target,
        "grid": _grid_from_args(args, None),
    }
    fields["max_levels"] = args.max_levels
    return forecasting.Recipe.preset(args.model, args.sanitizer, **fields)


def _read_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return folders.read_folder(spark, args.files, args.manifest)


def _stream_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.manifest:
        return folders.watch_manifest(spark, args.files, args.manifest)
    rotation = (
        None if args.recent_folders is None else folders.Rotation(args.recent_folders)
    )
    return folders.watch_folder(spark, args.files, rotation, args.forget_after)


_OPTIONS = {
    "output": {"help": "the folder for results, quarantine and checkpoints"},
    "files": {"help": "a pattern for the raw JSON files, like 'raw/*_hourly.json'"},
    "matrix": {
        "help": "a matrix as ;-separated CSV: a published one, a folder or a file"
    },
    "manifest": {
        "help": "text files that name the raw files, so that no folder is listed"
    },
    "model-path": {"help": "the model folder of an earlier run"},
    "classifiers": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "the model folders of classify runs",
    },
    "points": {"help": "the points folder of store-points or add-points runs"},
    "method": {
        "default": "linear",
        "help": "linear, nearest, nearest_up, hold, quadratic, cubic",
    },
    "data-dir": {"help": "the folder of Parquet tables"},
    "delivery": {"help": "Parquet files with video_id, observed_at and views"},
    "delivery-id": {
        "help": "a name for the delivery; one that has been merged is skipped"
    },
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "model": {
        "type": str.lower,
        "choices": [*MODEL_PRESETS, *MODEL_ALIASES],
        "default": DEFAULT_MODEL,
        "metavar": "PRESET",
        "help": "one of %(choices)s",
    },
    "sanitizer": {
        "type": str.lower,
        "choices": [*SANITIZER_PRESETS, *SANITIZER_ALIASES],
        "help": "how to drop outliers",
    },
    "features": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "learn from these instead of all",
    },
    "target": {
        "metavar": "COLUMN",
        "help": "forecast this instead of the grid's target",
    },
    "max-levels": {
        "type": int,
        "default": MAX_LEVELS,
        "help": "the most indicators of a text",
    },
    "recent-folders": {
        "type": int,
        "help": "always list the last so many; older ones in turn",
    },
    "forget-after": {
        "type": int,
        "default": folders.FORGET_AFTER,
        "help": "forget a file that so many listings in a row have lacked",
    },
    "hours": {
        "type": int,
        "nargs": "+",
        "default": CHECKPOINT_HOURS,
        "help": "the checkpoints",
    },
    "trees": {"type": int, "default": 200, "help": "the classifier's number of trees"},
    "free-form-times": {
        "action": "store_true",
        "help": "read timestamps in any human format",
    },
    "hit-views": {
        "type": float,
        "default": HIT_VIEWS_THRESHOLD,
        "help": "a hit has more views than this",
    },
    "threshold": {
        "type": float,
        "default": FINAL_THRESHOLD,
        "help": "the probability of a call",
    },
    "every": {
        "help": "keep running at an interval like '5 minutes'; else stop when caught up"
    },
    "steps": {
        "type": int,
        "help": "the grid's steps; else the matrix's or model's own, or 24",
    },
    "step-sec": {"type": int, "help": "seconds per step, where an hour is usual"},
    "ages": {
        "type": int,
        "nargs": "+",
        "help": "the seconds of uneven steps, instead of both",
    },
    "target-sec": {"type": int, "help": "the age to forecast, where a week is usual"},
}
_GRID_OPTIONS = ["steps", "step-sec", "ages", "target-sec"]
_RECIPE_OPTIONS = [
    "model",
    "sanitizer",
    "features",
    "target",
    "max-levels",
    *_GRID_OPTIONS,
]
_READ_OPTIONS = ["manifest", "free-form-times"]
_STREAM_OPTIONS = ["recent-folders", "forget-after", *_READ_OPTIONS]
_WATCH_OPTIONS = ["every", *_STREAM_OPTIONS, *_GRID_OPTIONS]
# (job, required options, optional options). Every job also requires --output.
_JOBS = (
    (list_files, ["files"], []),
    (build_matrix, ["files"], [*_READ_OPTIONS, *_GRID_OPTIONS]),
    (train, ["matrix"], _RECIPE_OPTIONS),
    (forecast, ["files"], ["matrix", *_READ_OPTIONS, *_RECIPE_OPTIONS]),
    (score, ["files", "model-path"], [*_READ_OPTIONS, *_GRID_OPTIONS]),
    (retrain, ["files", "matrix", "model-path"], ["model", *_STREAM_OPTIONS]),
    (analyse, ["matrix"], _GRID_OPTIONS),
    (classify, ["matrix"], ["hours", "trees", "hit-views", "threshold"]),
    (score_hits, ["data-dir", "model-path"], []),
    (store_points, ["data-dir"], []),
    (add_points, ["delivery"], []),
    (resample, ["points"], ["method", *_GRID_OPTIONS]),
    (refresh, ["delivery", "delivery-id"], _GRID_OPTIONS),
    (watch_ingest, ["files"], _WATCH_OPTIONS),
    (watch_forecasts, ["files", "model-path"], _WATCH_OPTIONS),
    (watch_alerts, ["files", "matrix"], _WATCH_OPTIONS),
    (follow_hits, ["data-dir", "classifiers"], ["every"]),
    (follow_first_day, ["data-dir"], ["every", *_GRID_OPTIONS]),
    (follow_points, ["data-dir"], ["every"]),
    (follow_progress, ["data-dir"], ["every", *_GRID_OPTIONS]),
    (follow_accuracy, ["data-dir"], ["every"]),
    (query, ["name", "data-dir"], []),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("growthcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, required, optional in _JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for name in [*required, "output", *optional]:
            subparser.add_argument(
                f"--{name}", required=name not in optional, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = create_job_session(f"growthcast {args.job.__name__}")
    spark.conf.set(REPORTS_CONF_KEY, f"{args.output}/reports")
    args.job(spark, args)
