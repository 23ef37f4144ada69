"""Corpus pipeline from raw documents to training token IDs: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last return input rows unmodified, including any extra columns. Null text is treated as empty,
long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from growthcast.frames import ensure_parallelism
from growthcast.llm.exact_dedup import ExactDeduplicator
from growthcast.llm.jaccard import drop_near_duplicates
from growthcast.llm.mixing import SourceMixer
from growthcast.llm.queries import TOXIC_FROM, fit_classifier, load_tokenizer
from growthcast.llm.toxicity import ToxicityClassifier
from growthcast.sources.tables import read_table
from growthcast.workspace import new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in `sf_dir`.

    The score depends only on the text, so duplicate rows get the same result. Texts with no words
    are kept.
    """
    classifier = fit_classifier(ToxicityClassifier, spark, sf_dir)
    return ensure_parallelism(docs).filter(classifier.score() < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID.

    Identical rows collapse to one row, as do all texts with no words.
    """
    return ExactDeduplicator().drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, including null sources."""
    return SourceMixer().mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, duplicates included, into doc_id, token_ids, n_tokens and a lossless flag."""
    return load_tokenizer().encode(ensure_parallelism(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each output to the shared work directory."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
