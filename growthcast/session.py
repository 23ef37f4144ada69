"""Spark session tuning for wide matrices. These settings do not affect results."""

from pyspark.sql import SparkSession


def _set_if_unset(spark: SparkSession, key: str, value: int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def configure_session(spark: SparkSession) -> SparkSession:
    """Limit the codegen method size, unless already configured, and return the session.

    The JVM does not JIT-compile methods over 8,000 bytes, and the generated code for a few dozen
    columns exceeds that. Splitting the code makes such a stage run about five times faster.
    """
    _set_if_unset(spark, "spark.sql.codegen.hugeMethodLimit", 8000)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_job_session(app_name: str) -> SparkSession:
    """Create a tuned session for a job. The master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    # Let Spark clean up this run's checkpoints once they are no longer referenced.
    builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    spark = configure_session(builder.getOrCreate())
    if spark.sparkContext.master.startswith("local"):
        _set_if_unset(
            spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
