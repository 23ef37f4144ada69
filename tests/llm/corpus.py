"""Small test corpora. All text is synthetic, including the toxic words."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthcast.frames import create_local_df

TOXIC_WORDS = ["grobnik", "snarfle", "zuzzwit"]
_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa re si to vu".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]
# Names that the operators use for intermediate or output columns.
_CLASHING_COLUMNS = (
    "id size rank score route row cell before count plan copy copies stratum label salt root "
    "content key shard_no band norm digest original block"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words sampled from a Zipf distribution."""
    words = random.Random(seed).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=num_words)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def insert_words(text: str, extra_words: Iterable[str], seed: int) -> str:
    """Insert `extra_words` into the text at random positions."""
    words, rng = text.split(" "), random.Random(seed)
    for word in extra_words:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One\n",
    "two words",
    "no break and\x1cother\x85spaces",
    "Éé ß İ 日本語のテキスト 🙂 \x00 ▁ <s> ﬁ",
    "  spaces   all  around  ",
    "x" * 70_000,
    "again " * 3_000,
    generate_text(1, 40_000),
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], parts: int = 3
) -> DataFrame:
    """Create a DataFrame of the texts with sequential doc_ids starting at 0."""
    return create_partitioned_df(spark, list(enumerate(texts)), parts=parts)


def create_partitioned_df(
    spark: SparkSession,
    rows: Sequence,
    schema: str = "doc_id BIGINT, text STRING",
    parts: int = 3,
) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(parts)


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.withColumns(
        {name: lit("extra") for name in [*_CLASHING_COLUMNS, "Twins", "a.b c"]}
    )


def collect_sorted_tuples(frame: DataFrame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=repr)
