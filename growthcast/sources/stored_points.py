"""Persist the points of all series in a table bucketed for resampling.

Resampling shuffles readings twice: to aggregate them per second, and to sort them by series and
time block. Stored points are already bucketed that way, so later queries shuffle only one summary
row per block, regardless of method, grid or session.

Each batch of new or late-arriving readings adds a layer with the same bucketing. A task reads its
bucket from every layer, so deduplicating timestamps across layers needs no shuffle either.

When buckets grow too large for one task each, all layers are compacted into one with at least twice
as many buckets. The store doubles between these steps, so in total they rewrite it about twice.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from growthcast.functions.sql import quoted, text
from growthcast.operators.points import time_block_expr, to_points
from growthcast.session import get_shuffle_partitions
from growthcast.sources.filesystem import qualify_path, read_text, write_text
from growthcast.sources.layers import LayerStore
from growthcast.sources.outputs import VersionedOutput, Version

# A task can sort this many points (about 200 MB in memory) without spilling.
POINTS_PER_BUCKET = 2**22

_LAYOUT_FILE = "_layout.json"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark only tracks bucketing in its catalog.

    The table is dropped on exit, which leaves the data files intact.
    """
    table_name = f"growthcast_points_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class _Layout:
    """Schema and bucketing metadata shared by all layers of a store. Each layer stores a copy."""

    key: str
    buckets: int
    columns: str
    counter: str = "views"

    @classmethod
    def of(
        cls, readings: DataFrame, key: str, counter: str, buckets: int | None
    ) -> "_Layout":
        schema_ddl = (
            _to_points_with_block(readings, key, counter).schema.toNullable().toDDL()
        )
        return cls(
            key,
            buckets or get_shuffle_partitions(readings.sparkSession),
            schema_ddl,
            counter,
        )

    @classmethod
    def open(cls, spark: SparkSession, layer: Version) -> "_Layout":
        return cls(**json.loads(read_text(spark, f"{layer.path}/{_LAYOUT_FILE}")))

    def points_of(self, readings: DataFrame) -> DataFrame:
        """Convert readings to points with the stored key and ts types, which bucketing depends on."""
        key, ts, *_ = StructType.fromDDL(self.columns)
        casts = {
            field.name: col(quoted(field.name)).cast(field.dataType)
            for field in (key, ts)
        }
        return _to_points_with_block(
            readings.withColumns(casts), self.key, self.counter
        )

    def write(self, points: DataFrame, folder: str) -> None:
        spark = points.sparkSession
        bucket_columns = (self.key, "block")
        # Repartitioning uses the same hash as bucketing, so each task writes one file.
        writer = points.repartition(self.buckets, *bucket_columns).write.bucketBy(
            self.buckets, *bucket_columns
        )
        with _temporary_table(spark) as table_name:
            writer.sortBy(*bucket_columns, "ts").saveAsTable(
                table_name, "parquet", path=qualify_path(spark, folder)
            )
        write_text(spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(asdict(self)))

    def read(self, spark: SparkSession, layers: Sequence[Version]) -> DataFrame:
        """Read the layers as one bucketed table, keeping the maximum value per key and second."""
        parents, _, names = zip(*(layer.path.rpartition("/") for layer in layers))
        folder_glob = "{" + ",".join(names) + "}" if len(layers) > 1 else names[0]
        with _temporary_table(spark) as table_name:
            spark.sql(f"""
                CREATE TABLE {table_name} ({self.columns}) USING parquet
                CLUSTERED BY ({quoted(self.key)}, block) INTO {self.buckets} BUCKETS
                LOCATION {text(f"{qualify_path(spark, parents[0])}/{folder_glob}")}""")
            points = spark.table(table_name)
        if len(layers) == 1:
            return points
        grouped = points.groupBy(quoted(self.key), "block", "ts")
        return grouped.agg(F.max("value").alias("value")).select(
            *map(quoted, points.columns)
        )

    def merge(
        self,
        spark: SparkSession,
        target_layout: "_Layout",
        layers: Sequence[Version],
        folder: str,
    ) -> None:
        target_layout.write(self.read(spark, layers), folder)


def _to_points_with_block(readings: DataFrame, key: str, counter: str) -> DataFrame:
    return to_points(readings, key, counter).selectExpr(
        "*", f"{time_block_expr('ts')} AS block"
    )


def store_points(
    readings: DataFrame,
    root: str,
    key: str = "video_id",
    counter: str = "views",
    buckets: int | None = None,
) -> None:
    """Replace the output at `root` with the points of these readings.

    Each bucket is read by one task. `buckets` defaults to the session's shuffle partition count.
    """
    layout = _Layout.of(readings, key, counter, buckets)
    VersionedOutput(readings.sparkSession, root).publish(
        partial(layout.write, layout.points_of(readings))
    )


class PointWriter:
    """Upserts batches into the point store at `root`, at amortized cost proportional to batch size.

    Writes are idempotent and order-independent: the result equals a full load of all readings so
    far. The first batch creates the store, and later ones fail if they use a different key or
    counter. The store is rebucketed once buckets average more than `bucket_points` points.
    If two writers conflict, the later one fails cleanly.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str = "video_id",
        counter: str = "views",
        fan_in: int = 8,
        bucket_points: int = POINTS_PER_BUCKET,
    ) -> None:
        if bucket_points < 1:
            raise ValueError("A bucket needs room for at least one point")
        self.output = VersionedOutput(spark, root)
        self.key = key
        self.counter = counter
        self.bucket_points, self._layers = bucket_points, LayerStore(
            self.output, fan_in
        )
        # Counting reads only the Parquet footers, and is safe to cache because layers are immutable.
        self._count = lru_cache(
            lambda path: spark.read.schema("ts BIGINT").parquet(path).count()
        )

    def add(self, readings: DataFrame) -> None:
        spark = self.output.spark
        head = self.output.settled()
        key_and_counter = (self.key, self.counter)
        layout = (
            _Layout.open(spark, head)
            if head
            else _Layout.of(readings, *key_and_counter, None)
        )
        if (layout.key, layout.counter) != key_and_counter:
            stored = f"{layout.counter} by {layout.key}"
            raise ValueError(f"The points in {self.output.root} are {stored}")
        write = partial(layout.write, layout.points_of(readings))
        head = self._layers.add(
            head, "delivery", write, partial(layout.merge, spark, layout)
        )

        layers = self._layers.live(head)
        avg_bucket_size = (
            sum(self._count(layer.path) for layer in layers) / layout.buckets
        )
        if avg_bucket_size > self.bucket_points:
            doublings = math.ceil(math.log2(avg_bucket_size / self.bucket_points))
            target_layout = replace(layout, buckets=layout.buckets * 2**doublings)
            self._layers.combine(layers, partial(layout.merge, spark, target_layout))

    def expire(self, grace: int = 16) -> None:
        """Delete layers written by this writer and compacted at least `grace` versions ago."""
        self._layers.expire(grace)


def add_points(
    readings: DataFrame,
    root: str,
    key: str = "video_id",
    counter: str = "views",
    fan_in: int = 8,
) -> None:
    """Upsert one batch of readings into the point store at `root`. See `PointWriter`."""
    PointWriter(readings.sparkSession, root, key, counter, fan_in).add(readings)


def load_points(spark: SparkSession, root: str) -> DataFrame:
    """Load the key, ts, value and block for `resample_points_by_age` and `resample_points_at`."""
    output = VersionedOutput(spark, root)
    if head := output.latest():
        return _Layout.open(spark, head).read(spark, LayerStore(output).live(head))
    raise FileNotFoundError(f"No points have been stored in {root}")
