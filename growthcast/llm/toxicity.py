"""Score document toxicity with a recurrent network over sliding windows of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, octet_length

from growthcast.frames import create_local_df
from growthcast.llm.classifier import TextClassifier, sigmoid
from growthcast.llm.labels import sample_labels, clean_labels, join_texts
from growthcast.llm.texts import split_words
from growthcast.llm.window_network import NetworkSettings, WindowNetwork, train_network
from growthcast.workspace import materialize


@dataclass(frozen=True)
class ToxicityClassifier(TextClassifier):
    """Scores a text of any length by its maximum window score. Texts without words score 0."""

    network: WindowNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 6_000,
        max_bytes: int = 24 * 2**20,
        settings: NetworkSettings = NetworkSettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
        toxic_share: float = 0.25,
    ) -> "ToxicityClassifier":
        """Train on up to `max_examples` untruncated labelled texts, totalling at most `max_bytes`.

        These are the only limits on the sample, which is drawn by hashing the ids. Toxic texts are
        rare, so `toxic_share` of the sample is reserved for them, and either class's unused quota
        goes to the other. Examples are deduplicated by text and label. Rows without an id or a
        label are dropped, and other columns are ignored. With no toxic examples, no text is
        classified as toxic.
        """
        if not 0 <= toxic_share <= 1:
            raise ValueError("toxic_share must lie between 0 and 1")
        valid_labels = clean_labels(labels, label_col, id_col)
        num_clean, num_toxic = valid_labels.agg(
            *(count_if(col("label") == label) for label in (0, 1))
        ).first()
        num_toxic = min(
            num_toxic, max(int(toxic_share * max_examples), max_examples - num_clean)
        )
        sampled_labels = sample_labels(
            valid_labels.filter("label = 1"), num_toxic, settings.seed
        ).union(
            sample_labels(
                valid_labels.filter("label = 0"),
                max_examples - num_toxic,
                settings.seed,
            )
        )
        examples = materialize(join_texts(sampled_labels, docs, id_col, text_col))
        sample = (
            _sample_within_byte_budget(examples, max_bytes)
            .groupBy("text", "label")
            .agg(F.min("draw"))
        )
        sample = (
            sample.toDF("text", "label", "draw")
            .toArrow()
            .sort_by("text")
            .sort_by("draw")
        )
        texts = sample["text"].combine_chunks()
        targets = sample["label"].to_numpy()
        return cls(train_network(texts, targets, settings))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        windows = self.network.windows(split_words(texts))
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.texts, sigmoid(self.network.logits(windows)))
        return scores


def _sample_within_byte_budget(examples: DataFrame, byte_budget: int) -> DataFrame:
    """Greedily select examples in id hash order, skipping any that exceed the remaining budget."""
    sizes = examples.groupBy("id").agg(F.sum(octet_length("text") + 1).alias("size"))
    selected_ids = []
    for _, doc_id, size in sorted(sizes.select(F.hash("id"), "id", "size").collect()):
        if size <= byte_budget:
            byte_budget -= size
            selected_ids.append([doc_id])
    return examples.join(
        broadcast(create_local_df(examples.sparkSession, selected_ids, "id BIGINT")),
        "id",
    )
