"""A Parquet table with one row per key, maintained through upserts."""

from collections.abc import Callable, Sequence
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from growthcast.frames import create_local_df, union_all
from growthcast.functions.sql import over
from growthcast.sources.filesystem import list_names
from growthcast.sources.key_buckets import BUCKET, KeyBuckets, Lookup, BucketSizing
from growthcast.sources.layers import LayerStore
from growthcast.sources.outputs import VersionedOutput, Version

Reader = Callable[[DataFrame | None], DataFrame]


class KeyedTable:
    """A merge-on-read table: upserts write only their own rows, and reads take the latest per key.

    Upserts are atomic, and their cost is proportional to the size of the change. To keep reads
    cheap, a `LayerStore` compacts the versions, `fan_in` at a time.

    Each version is a `KeyBuckets` folder whose bucket count scales with its size, so lookup cost is
    proportional to the number of keys. If two writers conflict, the later one fails cleanly.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        fan_in: int = 8,
        sizing: BucketSizing = BucketSizing(),
    ) -> None:
        """Open the table at `root`. A new table needs a schema; an existing one must match it."""
        self.output = VersionedOutput(spark, root)
        self.keys = list(keys)
        self.sizing = sizing
        self._layers = LayerStore(self.output, fan_in)
        self._open = lru_cache(partial(KeyBuckets.open, spark))
        stored_schema = self._stored_schema()
        self.schema = schema or stored_schema
        if not self.schema:
            raise FileNotFoundError(f"No rows have been published in {root}")
        if stored_schema and stored_schema.names != self.schema.names:
            raise ValueError(
                f"The table in {root} has other columns than {schema.names}"
            )

    def live_versions(self) -> list[Version]:
        """Return the versions that haven't been compacted into a later one."""
        return self._layers.live(self.output.latest())

    def superseded_versions(self) -> list[Version]:
        """Return the versions replaced by compaction. New readers don't need their folders."""
        versions = self.output.versions()
        return sorted(
            set(versions) - set(self._layers.live(max(versions, default=None)))
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in `only`."""
        return self._latest_rows(self.live_versions(), only)

    def has_applied(self, change_id: str) -> bool:
        """Return whether an upsert with this change ID has been committed."""
        return self._layers.has_applied(change_id)

    def upsert(self, df: DataFrame, change_id: str) -> None:
        """Insert new rows and replace existing ones by key. `df` must be unique by key."""
        self._commit(self.output.settled(), df, change_id)

    def update(self, update_fn: Callable[[Reader], DataFrame], change_id: str) -> None:
        """Call `update_fn` with a snapshot reader and upsert the result. Idempotent by change ID."""
        head = self.output.settled()
        if not self.has_applied(change_id):
            read_snapshot = partial(self._latest_rows, self._layers.live(head))
            self._commit(head, update_fn(read_snapshot), change_id)

    def expire(self, grace: int = 16) -> None:
        """Delete folders that this instance wrote and that were compacted `grace` versions ago.

        The grace period lets in-flight reads finish. Folders from earlier runs are never deleted;
        use `superseded_versions` to find them.
        """
        self._layers.expire(grace)

    def _stored_schema(self) -> StructType | None:
        """Return the schema of the latest non-empty version, if any."""
        spark = self.output.spark
        for version in reversed(self.live_versions()):
            if any(
                not name.startswith("_") for name in list_names(spark, version.path)
            ):
                return spark.read.parquet(version.path).drop(BUCKET).schema
        return None

    def _commit(self, head: Version | None, df: DataFrame, change_id: str) -> None:
        self._layers.add(head, change_id, partial(self._write, df), self._merge)

    def _merge(self, versions: Sequence[Version], path: str) -> None:
        folders = [self._open(version.path) for version in versions]
        max_rows = (
            sum(folder.rows for folder in folders)
            if all(f.buckets for f in folders)
            else 0
        )
        self._write(self._latest_rows(versions), path, max_rows)

    def _write(self, df: DataFrame, path: str, max_rows: int = 0) -> None:
        typed_df = self._with_stored_keys(df.select(*self.schema.names))
        KeyBuckets.write(typed_df, self.keys, path, self.sizing, max_rows)

    def _with_stored_keys(self, df: DataFrame) -> DataFrame:
        """Cast the key columns to the table's types, since key hashes depend on the data type."""
        return df.withColumns(
            {k: col(k).cast(self.schema[k].dataType) for k in self.keys}
        )

    def _latest_rows(
        self, versions: Sequence[Version], only: DataFrame | None = None
    ) -> DataFrame:
        spark = self.output.spark
        schema_ddl = self.schema.toNullable().toDDL()
        if not versions:
            return create_local_df(spark, [], schema_ddl)
        folders, lookup = {v.number: self._open(v.path) for v in versions}, None
        keys_df = (
            None if only is None else self._with_stored_keys(only.select(*self.keys))
        )
        # If every version is a single file, a full scan is faster than building a lookup.
        if keys_df is not None and any(
            folder.buckets != 1 for folder in folders.values()
        ):
            lookup = Lookup.of(
                keys_df, max(1, *(folder.buckets for folder in folders.values()))
            )
        df = union_all(
            folder.scan(spark, schema_ddl, lookup).selectExpr(
                "*", f"{number} AS version"
            )
            for number, folder in folders.items()
        )
        if keys_df is not None:
            df = df.join(
                lookup.keys if lookup else keys_df.distinct(), self.keys, "left_semi"
            )
        if len(versions) > 1:
            row_number_sql = (
                f"row_number() {over(self.keys, 'version DESC')} AS recency"
            )
            df = df.selectExpr("*", row_number_sql).filter("recency = 1")
        return df.select(*self.schema.names)
