"""The partition count for tree training depends on the row count, not on the Spark master."""

import pytest

from growthcast.models import regressor, trees
from growthcast.queries import jobs, models, streams
from growthcast.workspace import get_shared_folder
from tests.test_learned_models import default_job

TREE_JOBS = [
    models.train_boosted_leaf_limited,
    models.train_boosted_subsampled,
    models.train_ensemble,
    models.train_random_forest,
    models.model_comparison,
    jobs.hit_classifier,
    jobs.predict_hits,
    streams.stream_hit_alerts,
    default_job,
]


class StopWithPartitionCount(Exception):
    """Raised to abort a job before fitting and report its training set's partition count."""


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return the local session with its master patched to a fake cluster URL."""
    get_shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    return spark


@pytest.mark.parametrize("job", TREE_JOBS)
def test_small_training_set_uses_few_partitions_on_cluster(
    cluster, odd_dir, monkeypatch, job
):
    build_training_set = regressor._training_set

    def raise_partition_count(*args):
        raise StopWithPartitionCount(build_training_set(*args).rdd.getNumPartitions())

    monkeypatch.setattr(regressor, "_training_set", raise_partition_count)
    with pytest.raises(StopWithPartitionCount) as exc_info:
        job(cluster, odd_dir)
    assert exc_info.value.args == (4,)


@pytest.mark.parametrize(
    "rows, parts", [(0, 4), (4_000_000, 4), (4_000_001, 5), (30_000_000, 30)]
)
def test_partition_count_scales_with_row_count(spark, rows, parts):
    assert regressor.training_parts(spark.range(rows)) == parts


def test_random_forest_predictions_match_locally_and_on_cluster(spark, request):
    df = spark.range(300).selectExpr("double(id) AS x", "double(id * id % 101) AS y")

    def fit_and_predict():
        model = regressor.fit_model(
            trees.random_forest(trees=2, max_depth=2), df, ["x"], "y"
        )
        return dict(model.transform(df).select("x", "predicted").collect())

    local_predictions = fit_and_predict()
    request.getfixturevalue("cluster")
    assert fit_and_predict() == local_predictions
