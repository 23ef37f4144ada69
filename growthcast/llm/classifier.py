"""Base class for fitted text classifiers that score a column of full texts."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from growthcast.llm.texts import text_or_empty, text_slices


class TextClassifier(ABC):
    """A small, picklable model. It is serialized with each task, so scoring needs no shuffle."""

    @abstractmethod
    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a size-bounded batch."""

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of label 1, based only on the text. Nulls are treated as empty."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for rows in text_slices(texts):
                scores[rows] = self.score_texts(texts[rows])
            return pa.array(scores)

        return probability(make_valid_utf8(text_or_empty(text_col)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
