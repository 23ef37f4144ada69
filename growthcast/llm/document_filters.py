"""Common rules by which documents are dropped, as built-in expressions over measures of a text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
)

from growthcast.functions.sql import quoted
from growthcast.llm.columns import with_group_aggregates
from growthcast.llm.texts import WORD_PATTERN, text_or_empty
from growthcast.workspace import materialize


@dataclass(frozen=True)
class DocumentFilters:
    """Five rules. Words are split at ASCII white space and keep their case; shares are percentages.

    A null text is empty, so it is short, and a copy of any earlier empty one. Long texts are read
    whole. A share exactly on its limit passes. Only a strictly smaller id makes a text a copy, so
    repeated rows fare alike, and a row without an id neither is a copy nor has any.
    """

    min_words: int = 200
    min_distinct_share: int = 50
    max_capital_share: int = 3
    symbols: str = "[#$%&*|]"

    def verdicts(
        self,
        docs: DataFrame,
        *carried: Column,
        id_col: str = "doc_id",
        text_col: str = "text"
    ) -> DataFrame:
        """Per row: the id, the `carried` columns, and the struct `fails`.

        Its fields are short, repetitive, shouting, symbols and copy. Texts are read once, and
        compared by their SHA-256 digests, so none is shuffled. No rows give no rows.
        """
        needed = (
            struct(quoted(id_col), *carried),
            quoted(id_col),
            text_or_empty(quoted(text_col)),
        )
        texts = docs.select(*needed).toDF("row", "id", "text")
        text = col("text")
        words = size("words").cast("bigint")
        distinct = size(array_distinct("words")).cast("bigint")
        capitals = regexp_count(text, lit("[A-Z]")).cast("bigint")
        length = F.length(text).cast("bigint")
        fails = struct(
            (words < self.min_words).alias("short"),
            (100 * distinct < self.min_distinct_share * words).alias("repetitive"),
            (100 * capitals > self.max_capital_share * length).alias("shouting"),
            text.rlike(self.symbols).alias("symbols"),
        )
        split = texts.withColumn(
            "words", regexp_extract_all(text, lit(WORD_PATTERN), 0)
        )
        digest = unhex(sha2(text, 256)).alias("digest")
        judged = materialize(split.select("row", "id", digest, fails.alias("fails")))

        compared = with_group_aggregates(judged, "digest", "id", first_id=F.min("id"))
        is_copy = coalesce(col("id") > col("first_id"), lit(False))
        return compared.select(
            "row.*", col("fails").withField("copy", is_copy).alias("fails")
        )
