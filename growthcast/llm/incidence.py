"""Build the sparse document-by-shingle incidence matrix, compressed for computing pairwise overlaps.

A shingle that occurs in only one document contributes to no overlap, so it is only counted. Shingles
that occur in exactly the same documents are merged into one column, weighted by their count. A
passage repeated in a million documents then becomes one column, and the overlaps are unchanged.

Each row block exchanges one packed request and response with each column block. A row block sends
each distinct shingle once, with the id of its posting list (`holder`): the block's documents that
contain it. The posting lists themselves are stored in the block metadata (`roster`), so a column
block never receives the full document list of a frequent shingle.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthcast.llm.arrays import (
    factorize,
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
    concat_ranges,
)
from growthcast.llm.columns import arrow_schema
from growthcast.llm.parcels import group_by_address, pack, make_records, unpack
from growthcast.llm.texts import (
    Batches,
    Words,
    corpus_bytes,
    split_batches,
    split_words,
    text_or_empty,
)
from growthcast.session import get_shuffle_partitions

ENTRY_DTYPE = np.dtype([("column", "i8"), ("weight", "i4")])
_POSTING_DTYPE = np.dtype([("holder", "i4"), ("docs", "i4"), ("shingles", "i4")])
_RESPONSE_DTYPE = np.dtype(
    [("holder", "i4"), ("weight", "i4"), ("column", "i8"), ("frequency", "i8")]
)
_MEMBER_DTYPE = np.dtype([("holder", "i4"), ("doc", "i4")])

_BLOCK_METADATA_FIELD = (
    "roster STRUCT<ids: ARRAY<BIGINT>, sizes: ARRAY<BIGINT>, members: BINARY>"
)
_REQUEST_SCHEMA = f"column_block BIGINT, row_block BIGINT, shingles BINARY, holdings BINARY, {_BLOCK_METADATA_FIELD}"
_RESPONSE_SCHEMA = f"row_block BIGINT, answers BINARY, {_BLOCK_METADATA_FIELD}"
_ROW_SCHEMA = "id BIGINT, size BIGINT, shared BIGINT, prefix BIGINT, entries BINARY"
# Input text per column block: about a million shingles, and four million in the worst case.
_COLUMN_BLOCK_BYTES = 8 * 2**20


def build_incidence_rows(
    docs: DataFrame, shingle_words: int, threshold: Fraction, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per document with id, size, shared, prefix and entries.

    `size` is the number of distinct shingles, and `shared` the number that also occur in other
    documents. `entries` holds the packed columns and weights, rarest first. A match needs an overlap
    of `threshold * size`, so it must include one of the first `prefix` entries (prefix filtering).
    If no match is possible, `prefix` is 0 and `entries` is empty.
    """
    num_column_blocks = _num_column_blocks(docs, text_col)
    request_schema = arrow_schema(_REQUEST_SCHEMA)
    response_schema = arrow_schema(_RESPONSE_SCHEMA)

    def emit_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for row_block, batch in enumerate(split_batches(batches), first_block):
            yield from _build_requests(
                batch, row_block, shingle_words, num_column_blocks, request_schema
            )

    # Sort within partitions so that a retried task produces the same row blocks.
    texts = docs.select(col(id_col).cast("bigint"), text_or_empty(text_col)).toDF(
        "id", "text"
    )
    requests = texts.sortWithinPartitions("id", "text").mapInArrow(
        emit_requests, _REQUEST_SCHEMA
    )
    by_column_block = group_by_address(requests, "column_block")
    responses = by_column_block.applyInArrow(
        lambda table: _build_responses(table, response_schema), _RESPONSE_SCHEMA
    )
    return responses.groupBy("row_block").applyInArrow(
        lambda table: _rows(table, threshold), _ROW_SCHEMA
    )


def _num_column_blocks(docs: DataFrame, text_col: str) -> int:
    """Return a block count that bounds block size, uses all cores and divides evenly among tasks."""
    spark = docs.sparkSession
    target_blocks = math.ceil(corpus_bytes(docs, text_col) / _COLUMN_BLOCK_BYTES)
    target_blocks = max(target_blocks, spark.sparkContext.defaultParallelism)
    num_tasks = min(get_shuffle_partitions(spark), target_blocks)
    return round(target_blocks / num_tasks) * num_tasks


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and document index. A text shorter than a shingle counts as one."""
    offsets = lengths_to_offsets(words.counts + shingle_words)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = mix(hashes + padded[shift : shift + len(hashes)])
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return hashes[concat_ranges(offsets[:-1], shingle_counts)], lengths_to_row_indices(
        shingle_counts
    )


def _build_requests(
    batch: pa.RecordBatch,
    row_block: int,
    shingle_words: int,
    num_column_blocks: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield a row block's requests to the column blocks, and its metadata, routed through one of them."""
    hashes, doc_indices = _hash_shingles(split_words(batch["text"]), shingle_words)
    shingles, shingle_indices = factorize(hashes)
    cells = np.sort(shingle_indices.astype(np.int64) << 32 | doc_indices)
    cells = cells[find_runs(cells)[0]]
    doc_indices = cells & 0xFFFFFFFF
    starts, doc_freqs = find_runs(cells >> 32)

    posting_hashes, posting_ids = factorize(np.add.reduceat(mix(doc_indices), starts))
    representatives = np.empty(len(posting_hashes), np.int64)
    representatives[posting_ids] = np.arange(len(posting_ids))
    posting_sizes = doc_freqs[representatives]
    members = make_records(
        _MEMBER_DTYPE,
        holder=lengths_to_row_indices(posting_sizes),
        doc=doc_indices[concat_ranges(starts[representatives], posting_sizes)],
    )
    sizes = np.bincount(doc_indices, minlength=batch.num_rows)
    metadata = {
        "ids": batch["id"].to_pylist(),
        "sizes": sizes,
        "members": members.tobytes(),
    }
    metadata_block = int(mix(np.array([row_block]))[0]) % num_column_blocks
    yield pa.RecordBatch.from_pylist(
        [{"column_block": metadata_block, "row_block": row_block, "roster": metadata}],
        schema,
    )

    sort_keys = (shingles % num_column_blocks).astype(np.int64) << 32 | posting_ids
    order = np.argsort(sort_keys)
    starts, lengths = find_runs(sort_keys[order])
    column_blocks, posting_ids = np.divmod(sort_keys[order[starts]], 2**32)
    postings = make_records(
        _POSTING_DTYPE,
        holder=posting_ids,
        docs=posting_sizes[posting_ids],
        shingles=lengths,
    )
    block_starts, block_lengths = find_runs(column_blocks)
    payloads = pack(shingles[order], np.add.reduceat(lengths, block_starts)), pack(
        postings, block_lengths
    )
    row_blocks = np.full(len(block_starts), row_block)
    yield pa.record_batch(
        [
            column_blocks[block_starts],
            row_blocks,
            *payloads,
            [None] * len(block_starts),
        ],
        schema,
    )


def _build_responses(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Return each posting list's merged columns, identified by a hash of the lists that share them."""
    requests = table.filter(table["roster"].is_null())
    shingles, _ = unpack(requests["shingles"], np.uint64)
    postings, postings_per_request = unpack(requests["holdings"], _POSTING_DTYPE)
    row_blocks = np.repeat(requests["row_block"].to_numpy(), postings_per_request)

    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    posting_indices = lengths_to_row_indices(postings["shingles"])[order]
    doc_freqs = np.add.reduceat(
        postings["docs"][posting_indices], starts, dtype=np.int64
    )
    is_shared = doc_freqs > 1
    posting_indices = posting_indices[np.repeat(is_shared, lengths)]
    lengths = lengths[is_shared]
    starts = lengths_to_offsets(lengths)[:-1]
    posting_hashes = mix(mix(row_blocks).view(np.int64) + postings["holder"])
    signatures = np.add.reduceat(posting_hashes[posting_indices], starts).view(np.int64)
    columns, representatives, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )

    target_postings = posting_indices[
        concat_ranges(starts[representatives], lengths[representatives])
    ]
    column_indices = lengths_to_row_indices(lengths[representatives])
    order = np.argsort(target_postings)
    target_postings = target_postings[order]
    column_indices = column_indices[order]
    responses = make_records(
        _RESPONSE_DTYPE,
        holder=postings["holder"][target_postings],
        weight=weights[column_indices],
        column=columns[column_indices],
        frequency=doc_freqs[is_shared][representatives][column_indices],
    )
    block_starts, block_lengths = find_runs(row_blocks[target_postings])
    response_arrays = [
        row_blocks[target_postings[block_starts]],
        pack(responses, block_lengths),
        [None] * len(block_starts),
    ]
    metadata_rows = table.filter(table["roster"].is_valid())
    metadata_arrays = [
        metadata_rows["row_block"],
        [None] * metadata_rows.num_rows,
        metadata_rows["roster"],
    ]
    return pa.concat_tables(
        [
            pa.table(response_arrays, schema=schema),
            pa.table(metadata_arrays, schema=schema),
        ]
    )


def _rows(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Expand a row block's responses from posting lists into one incidence row per document."""
    metadata = table["roster"].drop_null()[0]
    ids = metadata["ids"].values
    sizes = metadata["sizes"].values.to_numpy()
    members = np.frombuffer(metadata["members"].as_buffer(), _MEMBER_DTYPE)
    responses, _ = unpack(table["answers"].drop_null(), _RESPONSE_DTYPE)

    # A merged column spans many column blocks, so sum its partial weights.
    responses = responses[np.lexsort((responses["column"], responses["holder"]))]
    starts, _ = find_runs(responses["holder"], responses["column"])
    merged = responses[starts]
    merged["weight"] = np.add.reduceat(responses["weight"], starts)

    starts, stops = (
        np.searchsorted(merged["holder"], members["holder"] + i) for i in (0, 1)
    )
    cells = merged[concat_ranges(starts, stops - starts)]
    doc_indices = np.repeat(members["doc"], stops - starts)
    order = np.lexsort((cells["column"], cells["frequency"], doc_indices))
    cells = cells[order]
    doc_indices = doc_indices[order]

    weight_offsets = lengths_to_offsets(cells["weight"])
    doc_offsets = weight_offsets[
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(ids)))
    ]
    suffix_weights = doc_offsets[doc_indices + 1] - weight_offsets[:-1]
    in_prefix = (
        suffix_weights * threshold.denominator
        >= sizes[doc_indices] * threshold.numerator
    )
    prefix_lengths = np.bincount(
        doc_indices[in_prefix], minlength=len(ids)
    ) * np.asarray(ids.is_valid())
    is_candidate = prefix_lengths[doc_indices] > 0
    entries = make_records(
        ENTRY_DTYPE,
        column=cells["column"][is_candidate],
        weight=cells["weight"][is_candidate],
    )
    packed = pack(entries, np.bincount(doc_indices[is_candidate], minlength=len(ids)))
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "shared": np.diff(doc_offsets),
            "prefix": prefix_lengths,
            "entries": packed,
        }
    )
