"""Utilities for any file system that Spark can access."""

import os
import uuid
from contextlib import closing

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.{class_name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, as Spark would resolve it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {hadoop_path.toString()}")
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. The path does not have to exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it doesn't exist and return its fully qualified URI."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return to_uri(spark, path)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `to_uri` result to an Arrow file system and path, for use inside Python tasks."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch one `{path,path}` string. A Py4J call per entry would slow down long-running streams.
    paths = _get_java_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = _get_java_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    prefix = f"{filesystem.makeQualified(hadoop_path).toString()}/"
    return [entry[:-1] for entry in listing.split(prefix)[1:]]


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file. Fails if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_if_absent(spark: SparkSession, path: str, content: str) -> bool:
    """Atomically create a small file if it is absent. Only one concurrent caller gets True.

    This holds on local and mounted file systems and wherever renames are atomic, such as HDFS. On
    an object store without atomic renames, two concurrent callers may both succeed.
    """
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, content)
    (filesystem, source), (_, target) = _resolve_hadoop_path(
        spark, temp_path
    ), _resolve_hadoop_path(spark, path)
    try:
        if filesystem.getUri().getScheme() != "file":
            return filesystem.rename(source, target)
        _create_hard_link(
            *(filesystem.makeQualified(p).toUri().getPath() for p in (source, target))
        )
        return True
    except FileExistsError:
        return False
    finally:
        filesystem.delete(source, False)


def _create_hard_link(source: str, target: str) -> None:
    """Create a hard link, which unlike a local rename never overwrites the target."""
    try:
        os.link(source, target)
    except OSError:
        # Some mounts don't support hard links. Creation is still exclusive, but the copy isn't atomic.
        with open(source, "rb") as source_file, open(target, "xb") as target_file:
            target_file.write(source_file.read())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Succeeds even if another process has already created it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created in this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)
