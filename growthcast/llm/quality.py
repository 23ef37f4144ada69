"""Score document quality with gradient-boosted trees over full-text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from growthcast.llm.arrays import flatten_list_array, to_list_array
from growthcast.llm.boosting import GradientBooster, Forest
from growthcast.llm.classifier import TextClassifier
from growthcast.llm.labels import sample_labels, clean_labels, join_texts
from growthcast.llm.text_statistics import text_statistics
from growthcast.llm.texts import text_slices


def _features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


@dataclass(frozen=True)
class QualityClassifier(TextClassifier):
    """Deterministic quality classifier. Null, empty and long texts are scored like any other."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 30_000,
        booster: GradientBooster = GradientBooster(),
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityClassifier":
        """Train on at most `max_examples` labelled documents, sampled by a hash of their ids.

        Features are computed on executors, so no text is collected to the driver. Rows with a null
        id or label are dropped, duplicates count once, and other columns are ignored. With no
        training examples, every score is 0.5.
        """

        @arrow_udf("array<double>")
        def featurize(texts: pa.Array) -> pa.Array:
            values = np.concatenate(
                [_features(texts[rows]) for rows in text_slices(texts)]
            )
            return to_list_array(values.ravel(), np.full(*values.shape))

        sampled_labels = sample_labels(
            clean_labels(labels, label_col, id_col), max_examples, seed
        )
        examples = join_texts(sampled_labels, docs, id_col, text_col)
        train_df = examples.select(
            "draw", "label", featurize("text").alias("features")
        ).distinct()
        sample = train_df.orderBy("draw", "features").limit(max_examples).toArrow()
        values, lengths = flatten_list_array(sample["features"].combine_chunks())
        values = values.reshape(len(lengths), lengths.max(initial=0))
        return cls(booster.fit(values, sample["label"].to_numpy()))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return self.forest.probabilities(_features(texts))
