"""Versioned outputs that reruns replace atomically and interrupted runs leave unchanged.

Each version is written to its own directory under `data/`. The writer then exclusively claims the
next version number under `claims/` and makes it visible with an empty marker under `commits/`.
No data is renamed, so the protocol also suits object stores and never affects readers of earlier
versions. The owner is responsible for expiring old versions.

Claims are numbered consecutively, so the latest is found by binary search, and each label has a
marker under `labels/`. Neither reads nor writes need to list the version history.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from growthcast.reporting import logger
from growthcast.sources.filesystem import (
    create_if_absent,
    create_marker,
    exists,
    list_names,
    read_text,
    remove_folder,
)

_VERSION_NAME = re.compile(r"(?P<number>\d{10})-[0-9a-f]{8}-(?P<label>[\w.+-]+)")


class ConcurrentWriteError(RuntimeError):
    """Another writer published first. This attempt was rolled back and is safe to retry."""


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedOutput:
    """An output with optimistic concurrency: if two writers share a base version, the later fails."""

    spark: SparkSession
    root: str

    def versions(self) -> list[Version]:
        """Return committed versions, oldest first. Lists the full history, so use for maintenance."""
        names = list_names(self.spark, f"{self.root}/commits")
        return sorted(map(self._version, filter(_VERSION_NAME.fullmatch, names)))

    def version(self, number: int) -> Version | None:
        """Return the version with this number, or None if it isn't committed."""
        if number < 1:
            return None
        name = read_text(self.spark, self._claim(number))
        if name is None:
            return next(
                (version for version in self.versions() if version.number == number),
                None,
            )
        is_committed = name and exists(self.spark, f"{self.root}/commits/{name}")
        return self._version(name) if is_committed else None

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        last = self._last_number()
        return self.version(last) or self.version(last - 1)

    def settled(self) -> Version | None:
        """Return the latest version for a writer, adding markers an interrupted commit missed."""
        last = self._last_number()
        name = read_text(self.spark, self._claim(last))
        head = (
            self._version(name)
            if name
            else self.version(last) or self.version(last - 1)
        )
        if head and not all(
            exists(self.spark, marker) for marker in self._markers(head)
        ):
            for version in [*self.versions(), head]:
                self._mark(version)
        return head

    def has_label(self, label: str) -> bool:
        """Check whether a version with this label was committed. Writers call `settled` first."""
        return exists(self.spark, self._label_marker(label))

    def current(self) -> str:
        """Return the path of the latest committed version. Fails if there is none."""
        if version := self.latest():
            return version.path
        raise FileNotFoundError(f"Nothing has been published in {self.root}")

    def publish(self, write: Callable[[str], object], label: str = "full") -> str:
        """Call `write` on a new directory, commit it as the next version and return its path."""
        return self.publish_after(self.settled(), write, label).path

    def publish_after(
        self, head: Version | None, write: Callable[[str], object], label: str = "full"
    ) -> Version:
        """Publish a new version based on `head`. Fails if a later version already exists."""
        number = head.number + 1 if head else 1
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}-{label}"
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"A label takes only letters, digits and _.+- but got {label!r}"
            )
        version = self._version(name)
        write(version.path)
        if not create_if_absent(self.spark, self._claim(number), name):
            remove_folder(self.spark, version.path)
            raise ConcurrentWriteError(
                f"Another writer published version {number} of {self.root}"
            )
        self._mark(version)
        logger.info("Published %s", version.path)
        return version

    def _last_number(self) -> int:
        """Return the highest version number in use, or 0. Lists outputs that predate claims."""

        def is_unclaimed(number: int) -> bool:
            return not exists(self.spark, self._claim(number))

        lower_bound = (
            max((version.number for version in self.versions()), default=0)
            if is_unclaimed(1)
            else 1
        )
        stride = 1
        while not is_unclaimed(lower_bound + stride):
            lower_bound = lower_bound + stride
            stride = 2 * stride
        return lower_bound + bisect_left(
            range(lower_bound + 1, lower_bound + stride), True, key=is_unclaimed
        )

    def _mark(self, version: Version) -> None:
        for marker in self._markers(version):
            if not exists(self.spark, marker):
                create_marker(self.spark, marker)

    def _markers(self, version: Version) -> tuple[str, str]:
        name = version.path.rpartition("/")[2]
        return f"{self.root}/commits/{name}", self._label_marker(version.label)

    def _label_marker(self, label: str) -> str:
        return f"{self.root}/labels/{label}.seen"

    def _claim(self, number: int) -> str:
        return f"{self.root}/claims/{number:010d}"

    def _version(self, name: str) -> Version:
        parts = _VERSION_NAME.fullmatch(name)
        return Version(int(parts["number"]), parts["label"], f"{self.root}/data/{name}")


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Publish `df` as a new Parquet version of the output at `root` and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        VersionedOutput(spark, root).publish(df.write.parquet)
    )


def load_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version that `publish_table` committed at `root`."""
    return spark.read.parquet(VersionedOutput(spark, root).current())
