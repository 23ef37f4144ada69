"""Batch and streaming readers that load folders of text files as (file_name, body) rows.

Spark's built-in file sources silently skip names with a leading underscore, which video IDs can
have, and they hold the entire listing in one process. This module lists and reads files in tasks
using Arrow file systems instead: local or mounted folders, HDFS, S3, GCS and Azure.

Patterns are globs such as `raw/*.json` or `raw/2024-*/*.json`. file_name is the path from the
first wildcard level onward, so it is unique. Matching folders are listed in parallel, and names
are emitted in bounded batches.

None of these file systems can list a single folder in parallel, so very large flat folders are
read via a *manifest*: text files with one file_name per line, produced by the collector, an object
store inventory or `update_manifest`. Its lines are spread across tasks; the folder is never listed.

body is null if the file is not valid UTF-8, is missing or access is denied. A missing or
inaccessible subfolder yields one such row, with a trailing slash in file_name. Any other error
fails the task so that Spark retries it.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial
from io import BufferedReader
from itertools import batched
from zlib import crc32

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthcast.reporting import logger
from growthcast.session import get_shuffle_partitions
from growthcast.sources.filesystem import create_folder, resolve_arrow_path, to_uri
from growthcast.sources.sightings import deduplicate_listings
from growthcast.sources.tables import FILES_SCHEMA

Batches = Iterator[pa.RecordBatch]

_WILDCARD = re.compile(r"[*?[]")
_BATCH_BYTES = 16 * 2**20
_BATCH_NAMES = 10_000
_COMPRESSED = (".gz", ".bz2", ".zst")
_UNREADABLE = (
    FileNotFoundError,
    NotADirectoryError,
    PermissionError,
    UnicodeDecodeError,
)
# By default, evict a file from state once it is missing from this many consecutive listings.
FORGET_AFTER = 100


@dataclass(frozen=True)
class Rotation:
    """Select which folders (e.g. daily partitions) a stream lists at the first wildcard level.

    Each micro-batch lists the last `recent` folders by name plus a rotating subset of older ones,
    so a late-arriving file in an old folder is still found within `turns` micro-batches.
    """

    recent: int
    turns: int = 60

    def __post_init__(self) -> None:
        if min(self.recent, self.turns) < 1:
            raise ValueError("A rotation needs at least one recent folder and one turn")

    def __call__(self, folders: Iterator[str], tick: int) -> list[str]:
        folders = sorted(folders)
        due = (
            f
            for f in folders[: -self.recent]
            if (crc32(f.encode()) + tick) % self.turns == 0
        )
        return [*due, *folders[-self.recent :]]


def _split_pattern(spark: SparkSession, pattern: str) -> tuple[str, list[str]]:
    """Split a glob pattern into the URI of its base folder and the remaining path levels."""
    levels = pattern.split("/")
    wildcard_depths = [
        depth for depth, level in enumerate(levels) if _WILDCARD.search(level)
    ]
    base_depth = min(wildcard_depths, default=len(levels) - 1)
    return to_uri(spark, "/".join([*levels[:base_depth], "."])), levels[base_depth:]


def _matches_glob(name: str, level: str) -> bool:
    """Match using shell glob rules: hidden names match only if the pattern starts with a dot."""
    return fnmatchcase(name, level) and (
        level.startswith(".") or not name.startswith(".")
    )


def _entries(filesystem: FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield (name, is_file) for each entry in a folder."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.name, not entry.is_dir()) for entry in entries)
    else:
        entries = filesystem.get_file_info(FileSelector(folder))
        yield from ((entry.base_name, entry.is_file) for entry in entries)


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _list_level(
    root: str, level: str, is_final: bool, rotation: Rotation | None, folders: Batches
) -> Batches:
    filesystem, base = resolve_arrow_path(root)
    for folder in _rows(folders):
        names = (
            f"{folder['file_name']}{name}{'' if is_final else '/'}"
            for name, is_file in _entries(filesystem, f"{base}/{folder['file_name']}")
            if is_file == is_final and _matches_glob(name, level)
        )
        tick = folder["tick"]
        try:
            for batch in batched(
                rotation(names, tick) if rotation else names, _BATCH_NAMES
            ):
                yield pa.record_batch({"file_name": batch, "tick": [tick] * len(batch)})
        except _UNREADABLE:
            if not folder["file_name"]:
                raise
            yield pa.record_batch({"file_name": [folder["file_name"]], "tick": [tick]})


def _list_files(
    ticks_df: DataFrame, root: str, levels: list[str], rotation: Rotation | None = None
) -> DataFrame:
    """List the matching files for each tick as (file_name, tick), partitioned by file_name."""
    names_df = ticks_df.toDF("tick").selectExpr("'' AS file_name", "tick")
    num_partitions = get_shuffle_partitions(ticks_df.sparkSession)
    for depth, level in enumerate(levels, start=1):
        list_fn = partial(_list_level, root, level, depth == len(levels), rotation)
        # Use a fixed partition count, since the size of the names doesn't reflect the workload.
        names_df = names_df.mapInArrow(list_fn, "file_name STRING, tick BIGINT")
        names_df = names_df.repartition(num_partitions, "file_name")
        rotation = None
    return names_df


def _named_in(lines: DataFrame, levels: list[str]) -> DataFrame:
    """Return the manifest entries that match the glob, evenly partitioned by file_name."""

    def is_match(name: str) -> bool:
        parts = name.split("/")
        is_valid_path = len(parts) == len(levels) and {"", ".", ".."}.isdisjoint(parts)
        return is_valid_path and all(map(_matches_glob, parts, levels))

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(
                pa.array(map(is_match, batch["file_name"].to_pylist()), pa.bool_())
            )

    names_df = lines.toDF("file_name").mapInArrow(filter_batches, "file_name STRING")
    return names_df.repartition(get_shuffle_partitions(lines.sparkSession), "file_name")


def _list_once(
    spark: SparkSession, root: str, levels: list[str], manifest: str | None = None
) -> DataFrame:
    # Use an RDD so that the optimizer treats the size as unknown. Otherwise it would estimate the
    # size of all the files from a literal row or the manifest, and broadcast them in a join.
    if manifest is None:
        ticks_df = spark.sparkContext.parallelize([(0,)], 1).toDF("tick BIGINT")
        return _list_files(ticks_df, root, levels).drop("tick")
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "value STRING"
    )
    lines = spark.read.text(manifest, recursiveFileLookup=True).union(unknown_size_df)
    return _named_in(lines, levels).distinct()


def _read_files(
    rows: DataFrame, root: str, read_fn: Callable, schema: str
) -> DataFrame:
    """Call `read_fn(filesystem, path, row)` per row and return its records, each with a `body`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def try_read(filesystem: FileSystem, path: str, row: dict) -> Iterator[dict]:
        try:
            if path.endswith("/"):
                raise FileNotFoundError("The folder could not be listed")
            yield from read_fn(filesystem, path, row)
        except _UNREADABLE as error:
            logger.warning("Can't read %s: %s", path, error)
            yield row | {"body": None}

    def read_batches(batches: Batches) -> Batches:
        filesystem, base = resolve_arrow_path(root)
        records, size = [], 0
        for row in _rows(batches):
            for record in try_read(filesystem, f"{base}/{row['file_name']}", row):
                records.append(record)
                size += len(record["body"] or "")
                if size >= _BATCH_BYTES or len(records) >= _BATCH_NAMES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return rows.mapInArrow(read_batches, schema)


def _read_whole_file(filesystem: FileSystem, path: str, row: dict) -> Iterator[dict]:
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield row | {"body": stream.read().decode()}


def _read_split(
    split_bytes: int, filesystem: FileSystem, path: str, row: dict
) -> Iterator[dict]:
    """Read the header plus the data lines that begin within `split_bytes` after the row's `start`.

    Compressed files are not seekable, so the first split reads and yields all of the splits.
    """

    def build_record(start: int, lines: bytes) -> dict:
        return row | {"start": start, "body": (header + lines).decode(errors="replace")}

    start, is_compressed = row["start"], path.endswith(_COMPRESSED)
    if is_compressed and start:
        return
    open_fn = (
        filesystem.open_input_stream if is_compressed else filesystem.open_input_file
    )
    with BufferedReader(open_fn(path)) as file:
        header = next((line for line in file if line not in (b"\n", b"\r\n")), b"")
        if not split_bytes:
            yield build_record(start, b"")
        elif is_compressed:
            while lines := file.read(split_bytes) + file.readline():
                yield build_record(start, lines)
                start += len(lines)
        else:
            if start >= file.tell():
                file.seek(start)
                file.readline()
            if (remaining_bytes := start + split_bytes - file.tell()) >= 0:
                yield build_record(start, file.read(remaining_bytes) + file.readline())


def read_folder(
    spark: SparkSession, pattern: str, manifest: str | None = None
) -> DataFrame:
    """Read matching files as (file_name, body) rows, including names with a leading underscore.

    With a `manifest` (a file or folder), read only the matching files it lists, deduplicated.
    """
    root, levels = _split_pattern(spark, pattern)
    return _read_files(
        _list_once(spark, root, levels, manifest), root, _read_whole_file, FILES_SCHEMA
    )


def update_manifest(spark: SparkSession, pattern: str, manifest: str) -> None:
    """List the files matching a pattern and append any new names to the manifest folder.

    One listing then serves every job that reads or watches the manifest. Do not run concurrently.
    """
    root, levels = _split_pattern(spark, pattern)
    create_folder(spark, manifest)
    existing_df = spark.read.text(manifest, recursiveFileLookup=True).toDF("file_name")
    listing_df = _list_once(spark, root, levels).where("NOT endswith(file_name, '/')")
    error_sql = (
        "raise_error('A manifest has no room for the line break in ' || file_name)"
    )
    line_sql = rf"IF(file_name RLIKE r'[\r\n]', {error_sql}, file_name) AS line"
    new_df = (
        listing_df.join(existing_df, "file_name", "left_anti")
        .selectExpr(line_sql)
        .hint("rebalance")
    )
    new_df.write.mode("append").text(manifest)


def read_first_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the first non-empty line of each matching file as (file_name, body) rows."""
    root, levels = _split_pattern(spark, pattern)
    names_df = _list_once(spark, root, levels).selectExpr("*", "0 AS start")
    return _read_files(names_df, root, partial(_read_split, 0), FILES_SCHEMA)


def read_in_splits(
    spark: SparkSession, pattern: str, split_bytes: int, manifest: str | None = None
) -> DataFrame:
    """Read files of any size that have a header line as (file_name, start, body) splits.

    Each body holds the file's first non-empty line followed by about `split_bytes` of complete
    lines, so splits can be parsed independently and large files are read in parallel.
    """
    root, levels = _split_pattern(spark, pattern)

    def add_file_sizes(batches: Batches) -> Batches:
        filesystem, base = resolve_arrow_path(root)
        for batch in batches:
            paths = [f"{base}/{name}" for name in batch["file_name"].to_pylist()]
            sizes = [entry.size for entry in filesystem.get_file_info(paths)]
            yield batch.append_column("size", pa.array(sizes, pa.int64()))

    offsets_sql = f"explode(sequence(0, greatest(size - 1, 0), {split_bytes})) AS start"
    listing_df = _list_once(spark, root, levels, manifest)
    sizes_df = listing_df.mapInArrow(add_file_sizes, "file_name STRING, size BIGINT")
    splits_df = sizes_df.selectExpr("*", offsets_sql).repartition(
        get_shuffle_partitions(spark), "file_name", "start"
    )
    schema = "file_name STRING, start BIGINT, body STRING"
    return _read_files(splits_df, root, partial(_read_split, split_bytes), schema)


def watch_folder(
    spark: SparkSession,
    pattern: str,
    rotation: Rotation | None = None,
    forget_after: int = FORGET_AFTER,
) -> DataFrame:
    """Stream files like `read_folder`, emitting each once regardless of its modification time.

    Every micro-batch lists the pattern again, or only part of it with a `rotation`. The state
    stores a fingerprint per file and evicts it once the file is missing from `forget_after`
    listings, so state size is bounded by the folder's current contents rather than its history.

    As with Spark's built-in file streams, files must appear atomically: write them elsewhere, or
    under a hidden name, and then move them into place.
    """
    root, levels = _split_pattern(spark, pattern)
    if rotation and len(levels) < 2:
        raise ValueError("A rotation needs a wildcard for folders, as in raw/*/*.json")
    if forget_after < 1:
        raise ValueError(
            "A file must be absent from at least one listing to be forgotten"
        )
    ticks_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    listing_df = _list_files(ticks_df.select("value"), root, levels, rotation)
    # Extend state retention, since a rotation lists each old folder only once per cycle.
    new_names_df = deduplicate_listings(
        listing_df, forget_after + (rotation.turns if rotation else 0)
    )
    return _read_files(new_names_df, root, _read_whole_file, FILES_SCHEMA)


def watch_manifest(spark: SparkSession, pattern: str, manifest: str) -> DataFrame:
    """Stream the files listed in each new manifest file, with the same schema as `read_folder`.

    Only the manifest files are listed and tracked, so the data folder can grow without bound.
    Add each file to the manifest once, after it has landed, as `update_manifest` does.
    """
    root, levels = _split_pattern(spark, pattern)
    # By default, Spark would skip manifest files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    lines = reader.text(manifest, recursiveFileLookup=True)
    return _read_files(_named_in(lines, levels), root, _read_whole_file, FILES_SCHEMA)
