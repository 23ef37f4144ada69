"""Exact deduplication using Grace hashing. Texts are compared by full content, not just by hash.

Each task first deduplicates locally and emits one representative row, the *leader*, per distinct
content. The shuffle acts as the top level of hash partitioning, after which the leaders are
deduplicated globally. This avoids skew: even a text that makes up a third of the corpus reaches
its reducer once per input partition rather than once per duplicate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, struct
from pyspark.sql.types import StructType

from growthcast.llm.arrays import as_bytes, hash_strings, mix
from growthcast.llm.grace import GraceHashDeduplicator
from growthcast.llm.texts import WHITE_SPACE, Batches, text_slices
from growthcast.sources.filesystem import to_uri
from growthcast.workspace import get_shared_folder

# Leaders carry the content and duplicate count. Other rows only reference theirs via `ticket`.
_LEADER_REF_SCHEMA = "id BIGINT, ticket STRUCT<leader: BIGINT, hash: BIGINT>"
_ROUTED_SCHEMA = (
    f"{_LEADER_REF_SCHEMA}, route BIGINT, length BIGINT, copies BIGINT, content BINARY"
)
_RESULT_SCHEMA = (
    f"{_LEADER_REF_SCHEMA}, kept BOOLEAN, "
    "verdict STRUCT<keep_id: BIGINT, group_size: BIGINT, text_sha256: STRING>"
)
_RESULT_TYPE = pa.struct(
    {"keep_id": pa.int64(), "group_size": pa.int64(), "text_sha256": pa.string()}
)


def without_white_space(text: bytes) -> bytes:
    return text.translate(None, WHITE_SPACE)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds texts that are identical after applying `normalise` to their UTF-8 bytes.

    Each duplicate group keeps the row whose original text has the most code points, breaking ties
    by smallest id, nulls last. Each task holds about `table_bytes` of content in memory and spills
    the rest to the shared folder.

    Null texts are treated as empty, and long texts are not truncated. Identical rows count as
    ordinary duplicates, so only one is kept. Empty input produces empty output, and other columns
    may have any name.
    """

    normalise: Callable[[bytes], bytes] = without_white_space
    table_bytes: int = 64 * 2**20
    id_col: str = "doc_id"
    text_col: str = "text"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, keep_id, group_size, kept and text_sha256 (after normalising)."""
        deduper = self._grace(docs)

        def combine(batches: Batches) -> Iterator[pa.RecordBatch]:
            return _deduplicate_locally(
                deduper, self._records(batches, with_rows=False)
            )

        keyed = docs.select(self.id_col, self.text_col).mapInArrow(
            combine, _ROUTED_SCHEMA
        )
        results = keyed.repartition("route").mapInArrow(
            lambda b: _resolve_leaders(deduper, b), _RESULT_SCHEMA
        )
        # Rows sharing a `ticket` come from one input partition, so window partitions stay small.
        leader_result = first("verdict", ignorenulls=True).over(
            Window.partitionBy("ticket")
        )
        return results.withColumn("verdict", leader_result).select(
            col("id").alias(self.id_col),
            "verdict.keep_id",
            "verdict.group_size",
            "kept",
            "verdict.text_sha256",
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the deduplicated rows with all their columns, using one shuffle and no joins."""
        deduper = self._grace(docs)
        schema = StructType().add("row", docs.schema.toNullable()).add("route", "long")

        def deduplicate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            rows = (pa.RecordBatch.from_struct_array(batch["row"]) for batch in batches)
            for records, _, keep_mask in deduper.settle(
                self._records(rows, with_rows=True)
            ):
                deduped = records.filter(keep_mask)
                shuffle_keys = hash_strings(deduped["content"]).view(np.int64)
                yield pa.record_batch({"row": deduped["row"], "route": shuffle_keys})

        leaders = docs.select(struct("*").alias("row")).mapInArrow(
            deduplicate_partition, schema
        )
        return (
            leaders.repartition("route")
            .mapInArrow(deduplicate_partition, schema)
            .select("row.*")
        )

    def _grace(self, docs: DataFrame) -> GraceHashDeduplicator:
        spark = docs.sparkSession
        return GraceHashDeduplicator(
            to_uri(spark, get_shared_folder(spark)), self.table_bytes
        )

    def _records(self, batches: Batches, with_rows: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[self.text_col].fill_null("")
            for rows in text_slices(texts):
                columns = {
                    "id": batch[self.id_col][rows].cast(pa.int64()),
                    "length": pc.utf8_length(texts[rows]).cast(pa.int64()),
                    "copies": np.ones(rows.stop - rows.start, np.int64),
                    "content": pa.array(
                        map(self.normalise, as_bytes(texts[rows])), pa.binary()
                    ),
                }
                if with_rows:
                    columns["row"] = batch[rows].to_struct_array()
                yield pa.record_batch(columns)


def _deduplicate_locally(
    deduper: GraceHashDeduplicator, records: Batches
) -> Iterator[pa.RecordBatch]:
    """Key leaders by content hash. Null out the content of other rows and salt their keys by id."""
    for batch, groups, is_leader in deduper.settle(records):
        hashes = hash_strings(batch["content"])
        leader_ids = pa.array([group.keep_id for group in groups], pa.int64())
        keys = np.where(
            is_leader, hashes, hashes ^ mix(batch["id"].fill_null(0).to_numpy())
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "ticket": pa.StructArray.from_arrays(
                    [leader_ids, hashes.view(np.int64)], ["leader", "hash"]
                ),
                "route": keys.view(np.int64),
                "length": batch["length"],
                "copies": pa.array([group.size for group in groups], pa.int64()),
                "content": batch["content"].take(
                    pa.array(np.arange(len(is_leader)), mask=~is_leader)
                ),
            }
        )


def _resolve_leaders(
    deduper: GraceHashDeduplicator, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the leaders after the shuffle. Other rows pass through with a null `verdict`."""
    sub_batches = (
        batch[rows] for batch in batches for rows in text_slices(batch["content"])
    )
    for batch, groups, keep_mask in deduper.settle(sub_batches):
        results = [
            g and (g.keep_id, g.size, sha256(g.content).hexdigest()) for g in groups
        ]
        flagged = batch.select(["id", "ticket"]).append_column(
            "kept", pa.array(keep_mask)
        )
        yield flagged.append_column("verdict", pa.array(results, _RESULT_TYPE))
