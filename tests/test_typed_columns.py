"""Boolean, timestamp and categorical features, from CSV to a reloaded model, on synthetic data."""

import numpy as np
import pandas as pd
import pytest

from growthcast.frames import create_local_df
from growthcast.models.forecaster import Forecaster
from growthcast.models.linear import RidgeRegressor
from growthcast.operators.encoders import ColumnEncoder
from growthcast.plans.forecasting import Recipe, train_and_evaluate, train_and_forecast
from growthcast.plans.training import prepare_examples
from growthcast.queries.models import recalibrate_forecasts
from growthcast.sources.matrix_csv import load_matrix, publish_csv
from growthcast.sources.tables import FILES_SCHEMA
from tests.brute_force import predict, ridge, split
from tests.compare import assert_same_rows, get_executed_plan
from tests.made_up import DAY, START_TS, write_files

GENRES = ["", "NEWS", "it's `a.b` \\", "music", "news"]


@pytest.fixture(scope="module")
def videos() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    ids = np.arange(150)
    pdf = pd.DataFrame({"video_id": ids, "ts": START_TS + ids * 977})
    pdf["views_3600"] = rng.uniform(200, 900, 150).round(3)
    pdf["genre"], pdf["is_live"] = rng.choice(GENRES, 150), rng.random(150) < 0.1
    pdf["joined"] = pd.to_datetime(rng.integers(0, 9, 150), unit="D")
    pdf["title"] = [f"Video {video_id}" for video_id in ids]
    lift = 1000 * pdf.genre.map(GENRES.index) + 5000 * pdf.is_live
    return pdf.assign(views_604800=3 * pdf.views_3600 + lift)


@pytest.mark.parametrize("keyed", [True, False])
def test_reloaded_model_matches_one_hot_reference_fit(spark, videos, tmp_path, keyed):
    unkeyed_pdf = videos.drop(columns="video_id").rename(columns={"ts": "timestamp"})
    (videos if keyed else unkeyed_pdf).to_csv(
        tmp_path / "out.csv", sep=";", index=False
    )
    matrix_df = load_matrix(spark, f"{tmp_path}/out.csv", grid=None)
    run = train_and_evaluate(matrix_df, Recipe(RidgeRegressor(0.5), enrichers=()))
    run.training.forecaster.save(spark, f"{tmp_path}/model")
    model = Forecaster.load(spark, f"{tmp_path}/model")

    genre_columns = [*(f"genre={genre}" for genre in GENRES[:4]), "genre=news__2"]
    encoded_columns = {
        name: videos.genre == genre for name, genre in zip(genre_columns, GENRES)
    }
    encoded_columns["is_live=true"] = videos.is_live
    encoded_columns["joined (seconds)"] = (videos.joined.dt.day - 1) * DAY
    encoded_pdf = videos.assign(**encoded_columns)
    features = ["views_3600", *encoded_columns]
    expected_coefs = ridge(encoded_pdf[:120], features, "views_604800", 0.5)
    assert model.features == features
    assert dict(model.coefficients(spark).collect()) == pytest.approx(
        dict(expected_coefs)
    )
    scored_pdf = model.predict(matrix_df).orderBy("ts").select("predicted").toPandas()
    np.testing.assert_allclose(
        scored_pdf.predicted, predict(expected_coefs, encoded_pdf)
    )


def test_infers_column_types_by_majority_and_reports_mismatches(
    spark, tmp_path, reports
):
    lines = [
        "timestamp;count;flag;code;blank;views60",
        "1;5;TRUE;a;;1",
        "2;7;false;7;n/a;1",
    ]
    write_files(
        tmp_path, {"a.csv": "\n".join([*lines, "3;1,5;maybe;NA;;1", "4;n/a;;b"])}
    )
    df = load_matrix(spark, str(tmp_path), grid=None).drop("row_id", "views_60")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert sorted(df.collect()) == [
        (1, 5, True, "a", None),
        (2, 7, False, "7", None),
        (3, None, None, "NA", None),
        (4, None, None, "b", None),
    ]
    assert reports("Extra columns")[0]["misfits"] == [1, 1, 0, 0]


def test_csv_round_trip_preserves_booleans_timestamps_and_special_characters(
    spark, tmp_path
):
    matrix_df = spark.range(4).selectExpr(
        "id AS video_id",
        "id AS ts",
        r"""IF(id = 0, NULL, 'a;"b"\n' || id) AS note""",
        "id / 3 AS share",
        "nullif(id, 1) > 1 AS is_live",
        "timestamp_seconds(nullif(id, 2) * 99999) AS joined",
    )
    publish_csv(matrix_df, str(tmp_path))
    assert_same_rows(load_matrix(spark, str(tmp_path)), matrix_df)


def test_encoder_uses_most_frequent_categories_and_keeps_rows_with_unseen_values(spark):
    expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 60 THEN string(id % 4) ELSE 'own' || id END"
    encoding = ColumnEncoder(["tag"], 3).fit(
        spark.range(30_000).selectExpr(f"{expr} AS tag")
    )
    assert encoding.outputs_of("tag") == ["tag=0", "tag=1", "tag=hot"]
    encoded_df = encoding.transform(
        create_local_df(spark, [["1"], ["new"], [None]], "tag STRING")
    )
    assert encoded_df.collect() == [("1", 0, 1, 0), ("new", 0, 0, 0), (None, 0, 0, 0)]
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_unusable_feature_columns_raise_descriptive_errors(spark):
    df = spark.range(3).selectExpr("id AS video_id", "id AS ts", "string(id) AS title")
    df = df.selectExpr(
        "*", "array(1) AS tags", "1D AS views_3600", "2D AS views_604800"
    )
    with pytest.raises(ValueError, match="type of tags"):
        prepare_examples(df, features=["tags"])
    with pytest.raises(ValueError, match="at least one feature"):
        prepare_examples(df, features=["title"])
    with pytest.raises(ValueError, match="Raw files don't give title"):
        train_and_forecast(df, create_local_df(spark, [], FILES_SCHEMA), "unused")


def test_recalibrated_forecasts_match_reference_fit(spark, sample_dir):
    log_pdf = pd.read_parquet(f"{sample_dir}/forecast_log.parquet")
    indicators = pd.get_dummies(log_pdf[["model_name", "split_name"]])
    indicators = indicators.loc[:, indicators.sum() >= 2]
    pdf = log_pdf[["forecast_id", "actual", "predicted"]].replace(
        [np.inf, -np.inf], np.nan
    )
    pdf = pdf.join(indicators).assign(ts=log_pdf.scored_at.dt.floor("s"))
    expected_coefs = ridge(
        split(pdf, "forecast_id")[0], ["predicted", *indicators], "actual", 60
    )
    result_pdf = (
        recalibrate_forecasts(spark, sample_dir).orderBy("forecast_id").toPandas()
    )
    expected = predict(expected_coefs, pdf.dropna().sort_values("forecast_id"))
    np.testing.assert_allclose(result_pdf.predicted, expected, rtol=1e-9, atol=0.01)
