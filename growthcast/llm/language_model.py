"""Score texts with an n-gram model whose counts are stored in log-frequency Bloom filters.

Every n-gram in the training texts is counted without pruning, so the model grows with the corpus.
It is hash-partitioned into shards of bounded size. Each shard holds exact unigram counts and a
filter for its higher-order n-grams. The shards are broadcast if their measured size allows it.
Otherwise the lookups are shuffled to the shards, which gives the same scores.

No task holds a group that grows with the corpus. Counts reach their shard through a tree aggregation
with as many levels as the corpus needs, and each shard serves lookups one batch at a time.

Tokens are words, split on ASCII whitespace with A to Z lowercased, followed by one end token,
which also serves as the context of a text's first word. They are compared by 63-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from growthcast.llm.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
    concat_ranges,
)
from growthcast.llm.bloom import build_filter, estimate_counts
from growthcast.llm.parcels import group_by_address, pack, unpack
from growthcast.llm.relays import FAN_IN, next_hop, relay_spans
from growthcast.llm.texts import (
    PIECE_BYTES,
    Batches,
    corpus_bytes,
    split_batches,
    split_words,
    text_or_empty,
)
from growthcast.workspace import materialize

# Input text per shard, before dividing by the n-gram order.
_SHARD_TEXT_BYTES = 8 * 2**20
_PORTION_BYTES = (
    16 * 2**20
)  # shards are collected and broadcast in ranges of about this size
_END = 0
_PARTS = ("words", "word_counts", "bits")
_COUNTS_SCHEMA = "address BIGINT, keys BINARY, counts BINARY"
_SHARD_SCHEMA = (
    "shard BIGINT, tokens BIGINT, words BINARY, word_counts BINARY, bits BINARY"
)
_SCORE_SCHEMA = (
    "id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


class _NGrams(NamedTuple):
    """The n-grams of concatenated texts, with each text padded by an end token on both sides."""

    keys: (
        np.ndarray
    )  # row n - 1 has the n-gram that ends at each token; only unigram keys are even
    fits: np.ndarray  # whether that n-gram lies within the text
    positions: (
        np.ndarray
    )  # token index in the text; 0 is the leading end token, used only as context
    lengths: np.ndarray


def _extract_ngrams(texts: pa.Array, order: int) -> _NGrams:
    words = split_words(texts)
    lengths = words.counts + 2
    positions = concat_ranges(0, lengths)
    keys = np.full((order, len(positions)), _END, np.uint64)
    keys[0, concat_ranges(lengths_to_offsets(lengths)[:-1] + 1, words.counts)] = (
        words.hashes() << 1
    )
    for n in range(1, order):
        keys[n, 1:] = mix(keys[n - 1, :-1]) + keys[0, 1:] | 1
    return _NGrams(keys, positions >= np.arange(order)[:, None], positions, lengths)


def _shard_for_keys(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return each key's shard id. Shards are key ranges, so sorted keys are grouped by shard."""
    return ((keys >> 32) * shard_count >> 32).view(np.int64)


def _count_keys_by_shard(
    sorted_keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of the keys, and the number of keys in each shard."""
    shard_ids = _shard_for_keys(sorted_keys, shard_count)
    starts, lengths = find_runs(shard_ids)
    return shard_ids[starts], lengths


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, addresses: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and their counts into one row per destination address."""
    starts, lengths = find_runs(addresses)
    columns = [addresses[starts], pack(keys, lengths), pack(counts, lengths)]
    return pa.record_batch(columns, ["address", "keys", "counts"])


def _merge_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and summed counts. Map-side counts are 32-bit, merged ones 64-bit."""
    (keys, _), (count_bytes, _) = unpack(partial_counts["keys"], np.uint64), unpack(
        partial_counts["counts"], np.uint8
    )
    counts = count_bytes.view(f"i{len(count_bytes) // len(keys)}")
    sort_indices = np.argsort(keys)
    starts, _ = find_runs(keys[sort_indices])
    return keys[sort_indices[starts]], np.add.reduceat(
        counts[sort_indices], starts, dtype=np.int64
    )


def _count_ngrams(
    texts: DataFrame, order: int, shard_count: int, fan_in: int
) -> DataFrame:
    """Return packed partial counts of all n-grams, keyed by destination shard."""
    spans = relay_spans(shard_count, fan_in)

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # A retried task may split its batches differently, but sends each relay the same totals.
        partition_id = TaskContext.get().partitionId()
        for batch in split_batches(batches):
            ngrams = _extract_ngrams(batch["text"], order)
            keys = np.sort(ngrams.keys[ngrams.fits & (ngrams.positions > 0)])
            starts, counts = find_runs(keys)
            addresses = next_hop(
                _shard_for_keys(keys[starts], shard_count), spans[0], partition_id
            )
            yield _pack_counts(keys[starts], counts.astype(np.int32), addresses)

    def aggregate_level(partial_counts: DataFrame, span: int) -> DataFrame:
        def merge_group(group_key: tuple, group: pa.Table) -> pa.Table:
            keys, counts = _merge_counts(group)
            next_addresses = next_hop(
                _shard_for_keys(keys, shard_count), span, group_key[0].as_py()
            )
            return pa.table(_pack_counts(keys, counts, next_addresses))

        return group_by_address(partial_counts, "address").applyInArrow(
            merge_group, _COUNTS_SCHEMA
        )

    return reduce(
        aggregate_level, spans[1:], texts.mapInArrow(count_partition, _COUNTS_SCHEMA)
    )


def _build_shard_range(shards: pa.Table, numbers: range) -> tuple:
    """Unpack a range of shards into NumPy arrays. A shard with no keys has a filter of size 0."""
    shards = shards.sort_by("shard")
    (words, _), (counts, _), (bits, sizes) = (
        unpack(shards[part], np.uint64) for part in _PARTS
    )
    filter_sizes = np.zeros(len(numbers), np.int64)
    filter_sizes[shards["shard"].to_numpy() - numbers.start] = sizes
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return numbers.start, words, counts, bits, filter_sizes


def _lookup_counts(
    keys: np.ndarray, shard_count: int, shard_range: tuple
) -> np.ndarray:
    """Look up the counts of `keys`, which must all belong to `shard_range`."""
    first_shard, words, word_counts, bits, filter_sizes = shard_range
    counts = np.zeros(len(keys))
    is_word = keys & 1 == 0
    shard_indices = _shard_for_keys(keys[~is_word], shard_count) - first_shard
    filters = (
        lengths_to_offsets(filter_sizes)[shard_indices],
        filter_sizes[shard_indices],
    )
    counts[~is_word] = estimate_counts(bits, keys[~is_word], *filters)
    if len(words):
        word_indices = np.searchsorted(words, keys[is_word]) % len(words)
        counts[is_word] = np.where(
            words[word_indices] == keys[is_word], word_counts[word_indices], 0
        )
    return counts


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities.

    The unigram probability is (c + added) / (N + added * (V + 1)), where all out-of-vocabulary words
    share one extra entry. Given a context seen m times, a word's probability is
    (c + prior * p) / (m + prior), where p is its probability at the next lower order. The prior,
    `strength * sqrt(m)`, accounts for unseen continuations of the context and grows like vocabulary
    size (Heaps' law).
    """

    added: float = 0.1
    strength: float = 30.0

    def __post_init__(self) -> None:
        if min(self.added, self.strength) <= 0:
            raise ValueError("added and strength must be positive")


@dataclass(frozen=True)
class _Scorer:
    order: int
    tokens: int
    vocabulary: int
    smoothing: Smoothing

    def score(self, rows: pa.RecordBatch, count: Callable) -> pa.RecordBatch:
        """Score a batch of (`id`, `text`) rows. `count` returns the counts of sorted, distinct keys."""
        ngrams = _extract_ngrams(rows["text"], self.order)
        distinct_keys, inverse = np.unique(
            ngrams.keys[ngrams.fits], return_inverse=True
        )
        counts = np.zeros(ngrams.keys.shape)
        counts[ngrams.fits] = count(distinct_keys)[inverse]

        pseudocount = self.smoothing.added
        unigram_probs = probs = (counts[0] + pseudocount) / (
            self.tokens + pseudocount * (self.vocabulary + 1)
        )
        for n in range(1, self.order):
            context_counts = np.roll(counts[n - 1], 1) * ngrams.fits[n]
            # An n-gram is no more frequent than its prefix or suffix; capping removes many false positives.
            counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
            prior = self.smoothing.strength * np.sqrt(np.maximum(context_counts, 1))
            probs = (counts[n] + prior * probs) / (context_counts + prior)

        is_scored = ngrams.positions > 0
        doc_indices = lengths_to_row_indices(ngrams.lengths - 1)
        return pa.record_batch(
            {
                "id": rows["id"],
                "n_tokens": ngrams.lengths - 1,
                "n_known": np.bincount(doc_indices, counts[0, is_scored] > 0).astype(
                    np.int64
                ),
                "base_score": np.bincount(
                    doc_indices, np.log10(unigram_probs[is_scored])
                ),
                "score": np.bincount(doc_indices, np.log10(probs[is_scored])),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a table of shards, and the totals N (`tokens`) and V (`vocabulary`).

    A null text is treated as empty, so it has only the end token. Long texts are not truncated.
    Duplicate rows are each counted and scored. Null ids are passed through, and other columns are
    ignored. A model fitted on empty input gives every token probability 1, and scoring empty input
    gives empty output.
    """

    shards: DataFrame
    shard_count: int
    order: int
    tokens: int
    vocabulary: int
    size_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        bits_per_event: float = 12,
        text_col: str = "text",
        fan_in: int = FAN_IN,
    ) -> "LanguageModel":
        """Count all n-grams up to `order`. At 12 bits per event, the false positive rate is about 1%.

        Each group merges counts from at most about `fan_in` sources. This does not affect the model.
        """
        if order < 1 or bits_per_event <= 0:
            raise ValueError("order and bits_per_event must be positive")
        shard_count = max(
            math.ceil(order * corpus_bytes(docs, text_col) / _SHARD_TEXT_BYTES), 8
        )

        def build_shard(group: pa.Table) -> pa.Table:
            keys, counts = _merge_counts(group)
            is_word = keys & 1 == 0
            bits = build_filter(keys[~is_word], counts[~is_word], bits_per_event)
            parts = (part.tobytes() for part in (keys[is_word], counts[is_word], bits))
            totals = {
                "shard": group["address"][0].as_py(),
                "tokens": counts[is_word].sum(),
            }
            return pa.Table.from_pylist([totals | dict(zip(_PARTS, parts))])

        texts = docs.select(text_or_empty(text_col).alias("text"))
        partial_counts = _count_ngrams(texts, order, shard_count, fan_in)
        shards = materialize(
            group_by_address(partial_counts, "address").applyInArrow(
                build_shard, _SHARD_SCHEMA
            )
        )
        totals = shards.agg(
            F.sum("tokens"), *(F.sum(F.length(part)) for part in _PARTS)
        ).first()
        tokens, *part_bytes = (total or 0 for total in totals)
        return cls(
            shards, shard_count, order, tokens, part_bytes[0] // 8, sum(part_bytes)
        )

    def save(self, folder: str) -> None:
        """Write the model as Parquet to a new folder."""
        metadata = {
            name: lit(value) for name, value in vars(self).items() if name != "shards"
        }
        self.shards.write.parquet(f"{folder}/shards")
        self.shards.sparkSession.range(1).withColumns(metadata).write.parquet(
            f"{folder}/totals"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        metadata = spark.read.parquet(f"{folder}/totals").drop("id").first()
        return cls(spark.read.parquet(f"{folder}/shards"), **metadata.asDict())

    def score(
        self,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        id_col: str = "doc_id",
        text_col: str = "text",
        broadcast_bytes: int = 192 * 2**20,
    ) -> DataFrame:
        """Return each row's id, n_tokens, n_known, train_tokens, base_score and score.

        The scores are log10 probabilities of the whole text, under the unigram and the full model.
        Every Python worker holds a copy of a broadcast model, so allow each `broadcast_bytes` of memory.
        """
        scorer = _Scorer(self.order, self.tokens, self.vocabulary, smoothing)
        texts = docs.select(col(id_col).cast("bigint"), text_or_empty(text_col)).toDF(
            "id", "text"
        )
        score_fn = (
            self._by_broadcast
            if self.size_bytes <= broadcast_bytes
            else self._by_shuffle
        )
        return score_fn(texts, scorer).select(
            col("id").alias(id_col),
            "n_tokens",
            "n_known",
            lit(self.tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
        )

    def _by_broadcast(self, texts: DataFrame, scorer: _Scorer) -> DataFrame:
        sc = texts.sparkSession.sparkContext
        shard_count = self.shard_count
        step = math.ceil(
            shard_count / max(math.ceil(self.size_bytes / _PORTION_BYTES), 1)
        )
        ranges = [range(start, start + step) for start in range(0, shard_count, step)]
        broadcasts = []
        for shard_ids in ranges:
            shards = self.shards.filter(
                col("shard").between(shard_ids[0], shard_ids[-1])
            )
            broadcasts.append(
                sc.broadcast(_build_shard_range(shards.toArrow(), shard_ids))
            )

        def get_counts(keys: np.ndarray) -> np.ndarray:
            split_points = np.searchsorted(
                _shard_for_keys(keys, shard_count), [r.stop for r in ranges]
            )
            lookups = zip(np.split(keys, split_points), broadcasts)
            return np.concatenate(
                [
                    _lookup_counts(range_keys, shard_count, bc.value)
                    for range_keys, bc in lookups
                ]
            )

        def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            # Use small batches to leave memory for the broadcast model.
            return (
                scorer.score(batch, get_counts)
                for batch in split_batches(batches, PIECE_BYTES // 4)
            )

        return texts.mapInArrow(score_partition, _SCORE_SCHEMA)

    def _by_shuffle(self, texts: DataFrame, scorer: _Scorer) -> DataFrame:
        """Score by shuffling lookups, deduplicated per block so frequent words cause no hot shards."""
        shard_count = self.shard_count

        def build_requests(block: pa.Table) -> pa.Table:
            ngrams = _extract_ngrams(block["text"].combine_chunks(), scorer.order)
            keys = np.sort(ngrams.keys[ngrams.fits])
            keys = keys[find_runs(keys)[0]]
            shard_ids, lengths = _count_keys_by_shard(keys, shard_count)
            block_ids = pa.repeat(block["block"][0], len(shard_ids))
            return pa.table(
                {"block": block_ids, "shard": shard_ids, "parcel": pack(keys, lengths)}
            )

        def serve_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
            """Look up requested counts. Each shard's row, which has a null block, precedes its requests."""
            current_shard = shard_range = None
            for batch in batches:
                shard_ids = batch["shard"].to_numpy()
                for start, length in zip(
                    *find_runs(shard_ids, batch["turn"].to_numpy())
                ):
                    rows = batch.slice(start, length)
                    num_shard_rows = rows["block"].null_count
                    if current_shard != shard_ids[start]:
                        current_shard = int(shard_ids[start])
                        shard_range = _build_shard_range(
                            pa.table(rows[:num_shard_rows]),
                            range(current_shard, current_shard + 1),
                        )
                    if requests := rows[num_shard_rows:].select(
                        ["block", "shard", "parcel"]
                    ):
                        keys, lengths = unpack(requests["parcel"], np.uint64)
                        counts = _lookup_counts(keys, shard_count, shard_range)
                        yield requests.set_column(2, "parcel", pack(counts, lengths))

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            counts, _ = unpack(responses.sort_by("shard")["parcel"], np.float64)
            return pa.table(
                scorer.score(block.combine_chunks().to_batches()[0], lambda _: counts)
            )

        block_count = max(math.ceil(corpus_bytes(texts, "text") / PIECE_BYTES), 1)
        block_id = pmod(xxhash64("id", "text"), lit(block_count))
        blocks = texts.withColumn("block", block_id).groupBy("block")
        schema = "block BIGINT, shard BIGINT, parcel BINARY"
        # When the input is much larger than the training corpus, salt the requests and replicate each shard.
        num_salts = math.ceil(
            block_count * PIECE_BYTES / (shard_count * _SHARD_TEXT_BYTES)
        )
        requests = blocks.applyInArrow(build_requests, schema).withColumn(
            "turn", col("block") % num_salts
        )
        salts = explode(sequence(lit(0), lit(num_salts - 1).cast("bigint")))
        shards = self.shards.withColumn("turn", salts)
        colocated = requests.unionByName(shards, allowMissingColumns=True).repartition(
            "shard", "turn"
        )
        responses = colocated.sortWithinPartitions("shard", "turn", "block").mapInArrow(
            serve_requests, schema
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            score_block, _SCORE_SCHEMA
        )
