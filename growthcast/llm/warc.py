"""Archive web pages as WARC records in seekable Zstandard bundles.

An archive is a folder with `bundles/*.warc.zst` and a Parquet `index` that maps each record id to
its bundle, frame and offset within the frame. Reading one record decompresses only one frame, and
many tasks can read a large bundle in parallel.

Every task attempt writes bundles under unique names, and Spark commits only the successful
attempt's index rows. Readers use the index, so they never see files orphaned by a lost executor.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, floor, sha2, unhex

from growthcast.llm.columns import arrow_schema, with_group_minimum
from growthcast.llm.seekable import SeekableReader, SeekableWriter
from growthcast.llm.texts import Batches, split_batches, text_or_empty
from growthcast.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    record_id,
)
from growthcast.operators.joins import broadcast_if_small
from growthcast.session import get_shuffle_partitions
from growthcast.sources.filesystem import create_folder, resolve_arrow_path, to_uri
from growthcast.workspace import materialize

_INDEX_SCHEMA = "record_id STRING, page_id BIGINT, bundle STRING, frame INT, offset INT"
# Assign adjacent frames to the same task so it opens their bundle only once.
_FRAMES_PER_READ = 8


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive stored in a folder accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        captured_at: datetime | None = None,
        frame_bytes: int = 2**18,
        bundle_bytes: int = 2**27,
    ) -> None:
        """Write one record per page. Fails if the folder already contains an archive.

        Payloads are deduplicated: the page with the smallest id gets the response record and its
        duplicates get revisit records. `frame_bytes` is the target uncompressed frame size, and
        `bundle_bytes` is the target compressed bundle size.

        Null HTML becomes an empty payload, and a large payload gets its own frame. URLs are
        percent-encoded as needed and default to `about:blank`. Duplicate rows are all written,
        under the same record id. A page without an id is always a response and is never referenced
        by a revisit. Empty input produces an empty archive, and other columns are ignored.
        """
        uri = create_folder(self.spark, f"{self.folder}/bundles")
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = arrow_schema(_INDEX_SCHEMA)

        def write_bundles(batches: Batches) -> Iterator[pa.RecordBatch]:
            filesystem, folder = resolve_arrow_path(uri)
            rows = chain.from_iterable(
                batch.to_pylist() for batch in split_batches(batches)
            )
            for first_row in rows:
                bundle_name = f"{uuid.uuid4().hex}.warc.zst"
                index_entries = []
                with filesystem.open_output_stream(
                    f"{folder}/{bundle_name}", compression=None
                ) as stream:
                    writer = SeekableWriter(stream, frame_bytes)
                    for row in chain([first_row], rows):
                        page = itemgetter("id", "url", "text", "original")(row)
                        position = writer.append(format_record(*page, warc_date))
                        index_entries.append(
                            (record_id(row["id"]), row["id"], bundle_name, *position)
                        )
                        if stream.tell() >= bundle_bytes:
                            break
                    writer.finish()
                yield pa.record_batch(list(zip(*index_entries)), schema)

        payload = text_or_empty(html_col).cast("binary")
        projected = pages.select(col(id_col).cast("bigint"), url_col, payload)
        with_originals = _with_original_ids(projected.toDF("id", "url", "text"))
        with_originals.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )

    def index(self) -> DataFrame:
        """Read the index: record_id, page_id, bundle, frame and offset in the decompressed frame."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self) -> DataFrame:
        """Read all records with the columns of `WarcRecord`, verifying each payload's digest."""
        return self._records_at(self.index())

    def fetch(self, keys_df: DataFrame, key_col: str = "record_id") -> DataFrame:
        """Look up records by `record_id` or `page_id`, reading only the frames that contain them."""
        return self._records_at(
            self.index().join(keys_df.select(key_col).distinct(), key_col, "left_semi")
        )

    def _records_at(self, index_entries: DataFrame) -> DataFrame:
        uri = to_uri(self.spark, f"{self.folder}/bundles")
        schema = arrow_schema(RECORD_SCHEMA)

        def read_frames(batches: Batches) -> Iterator[pa.RecordBatch]:
            filesystem, folder = resolve_arrow_path(uri)
            requested_frames = chain.from_iterable(
                batch.to_pylist() for batch in batches
            )
            for bundle_name, frames in groupby(requested_frames, itemgetter("bundle")):
                with filesystem.open_input_file(f"{folder}/{bundle_name}") as file:
                    reader = SeekableReader(file)
                    for frame in frames:
                        data = reader.frame(frame["frame"])
                        records = [
                            parse_record(data, offset) for offset in frame["offsets"]
                        ]
                        yield pa.record_batch(list(zip(*records)), schema)

        # Index rows are tiny compared with the frames they point to, so set the partition count
        # explicitly to keep AQE from coalescing them.
        with_read_groups = index_entries.withColumn(
            "stretch", floor(col("frame") / _FRAMES_PER_READ)
        )
        repartitioned = with_read_groups.repartition(
            get_shuffle_partitions(self.spark), "bundle", "stretch"
        )
        offsets = collect_list("offset").alias("offsets")
        frames = repartitioned.groupBy("bundle", "stretch", "frame").agg(offsets)
        return frames.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_frames, RECORD_SCHEMA
        )


def _with_original_ids(pages: DataFrame) -> DataFrame:
    """Add `original`: the smallest id with the same payload, or null if that is the page's own id.

    Payloads are matched by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    hashed_pages = pages.withColumn("digest", unhex(sha2("text", 256)))
    digests = materialize(hashed_pages.select("id", "digest"))
    with_min_ids = with_group_minimum(digests, "digest", "id", "original")
    revisits = with_min_ids.filter("original < id").distinct()
    return hashed_pages.join(
        broadcast_if_small(revisits), ["id", "digest"], "left"
    ).drop("digest")
