"""Queries that run each corpus operator with production settings on a data directory's tables."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    raise_error,
    sha2,
    transform,
    when,
)

from growthcast.frames import ensure_parallelism
from growthcast.llm.byte_pairs import BytePairTokenizer, pack_token_ids
from growthcast.llm.byte_vocabulary import ByteVocabulary
from growthcast.llm.classifier import TextClassifier
from growthcast.llm.document_filters import DocumentFilters
from growthcast.llm.exact_dedup import ExactDeduplicator
from growthcast.llm.filter_audit import FilterAudit
from growthcast.llm.jaccard import jaccard_components
from growthcast.llm.labels import is_held_out
from growthcast.llm.language_model import LanguageModel
from growthcast.llm.mixing import SourceMixer
from growthcast.llm.piece_vocabulary import PieceVocabulary
from growthcast.llm.quality import QualityClassifier
from growthcast.llm.sentence_pieces import PieceTokenizer
from growthcast.llm.sharding import assign_shards, shard_for_key
from growthcast.llm.texts import text_or_empty
from growthcast.llm.top_k import top_inner_products
from growthcast.llm.toxicity import ToxicityClassifier
from growthcast.llm.warc import WarcArchive
from growthcast.sources.tables import read_table
from growthcast.workspace import new_work_folder

TOXIC_FROM = 0.5
GOOD_FROM = 0.3
_SHARDS = 16
# Hold out one in N documents so that each model can be evaluated on unseen text.
_LABEL_FOLDS = 5
_TEXT_FOLDS = 10
_PIECE_MODEL = "piece_bpe_32k.model"
_BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
# Single-letter code that identifies each document filter in a filter ordering.
_FILTER_LETTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbols",
    "E": "copy",
}


def fit_classifier(kind: type, spark: SparkSession, data_dir: str) -> TextClassifier:
    """Fit a classifier of type `kind` on the training split of the labels in `data_dir`."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out("doc_id", _LABEL_FOLDS)
    )
    return kind.fit(read_table(spark, data_dir, "documents"), labels)


def load_tokenizer(tokenizer_dir: str | None = None) -> PieceTokenizer:
    """Load the production SentencePiece tokenizer from `tokenizer_dir`, or else $TOKENIZER_DIR."""
    return PieceTokenizer(
        PieceVocabulary.load(_vocabulary_path(tokenizer_dir, _PIECE_MODEL))
    )


def load_byte_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the production byte-level tokenizer from `tokenizer_dir`, or else $TOKENIZER_DIR."""
    return BytePairTokenizer(
        ByteVocabulary.load(_vocabulary_path(tokenizer_dir, _BYTE_RANKS))
    )


def _vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _classify_documents(
    kind: type, threshold: float, spark: SparkSession, data_dir: str
) -> DataFrame:
    score = fit_classifier(kind, spark, data_dir).score().alias("score")
    held_out = is_held_out("doc_id", _LABEL_FOLDS).alias("held_out")
    scored = _read_texts(spark, data_dir).select("doc_id", held_out, score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantized to 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        overflow_error = raise_error(
            "An embedding has a component too large for whole steps"
        )
        # NaN and infinity become null, so vectors that contain them are dropped.
        in_range = when(F.abs(scaled) < 2.0**63, floor(scaled))
        return in_range.when(F.abs(component) < math.inf, overflow_error)

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label."""
    return _classify_documents(QualityClassifier, GOOD_FROM, spark, data_dir)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 equal shards, and its shard among 17.

    Size and checksum cover the full text without truncation. Null text is treated as empty.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = shard_for_key("doc_id", [1] * (_SHARDS + 1))
    return assign_shards(docs, [1] * _SHARDS).withColumn("grown_shard", grown_shard)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return ExactDeduplicator().report(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at 5-word shingle Jaccard >= 0.75."""
    return jaccard_components(_read_texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    archive = WarcArchive(spark, new_work_folder(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.read().drop("record_id", "url", "payload")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of containing toxic text, and its predicted label."""
    return _classify_documents(ToxicityClassifier, TOXIC_FROM, spark, data_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each document is sampled, with source weights cycling through 5, 2, 1."""
    return SourceMixer().allocate(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    docs = _read_texts(spark, data_dir)
    held_out = is_held_out("doc_id", _TEXT_FOLDS)
    scores = LanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids with BPE-dropout, and whether they round-trip losslessly."""
    return load_tokenizer().encode(_read_texts(spark, data_dir))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, and digests of its ids and decoded text."""
    tokenizer = load_byte_tokenizer()
    return tokenizer.decode(tokenizer.encode(_read_texts(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        sha2(pack_token_ids(), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents per language and step, for all 120 orderings of the five filters."""
    language = text_or_empty("lang").alias("language")
    filter_results = DocumentFilters().verdicts(
        read_table(spark, data_dir, "documents"), language
    )
    label_aggs = (
        bool_or(col(label) == 1).alias(label) for label in ("quality", "toxic")
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    audit = FilterAudit.of(
        filter_results.join(labels, "doc_id", "left"),
        fails={letter: col("fails")[rule] for letter, rule in _FILTER_LETTERS.items()},
        part=col("language"),
        losses={"good_lost": col("quality"), "toxic_lost": col("toxic")},
    )
    return audit.steps()
