"""A network that scores sliding windows of words and is trained on document-level labels.

Each word's embedding is concatenated with its max-pooled character n-gram embeddings, so unseen
spellings of a known toxic word are still detected. A text's score is its maximum window score.
Training alternates between selecting the top-scoring windows and fitting them to the text labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from growthcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
    concat_ranges,
)
from growthcast.llm.classifier import sigmoid
from growthcast.llm.lexicon import Lexicon, Spelling
from growthcast.llm.recurrent import Adam, Weights, backward, forward, init_weights
from growthcast.llm.texts import Words, split_words

_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class NetworkSettings:
    window: int = 64
    stride: int = 48
    embedding: int = 6  # dimension of each of the word and character n-gram embeddings
    hidden: int = 8  # hidden size per direction
    lexicon_size: int = 16_384
    min_evidence: float = (
        5.5  # minimum log-likelihood ratio for inclusion in the lexicon
    )
    passage_words: int = (
        9  # repeated passages of this many words are down-weighted as evidence
    )
    rounds: int = 4
    steps_per_round: int = 60
    batch: int = 96
    learning_rate: float = 0.02
    label_noise: float = 0.03  # assumed fraction of incorrect labels
    embedding_penalty: float = 0.01  # L2 regularization towards the initial embeddings
    min_suspicion: float = 0.1  # minimum window score to count as a positive example
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be positive and at most the window, or words are missed"
            )


class Windows(NamedTuple):
    """Sliding windows over a batch of texts, stored as ranges of word positions."""

    ids: np.ndarray
    spelling: Spelling
    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    width: int

    def words(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids and a mask of non-padding positions, both shaped (steps, windows)."""
        positions = self.starts[window_indices] + np.arange(self.width)[:, None]
        return (
            self.ids.take(positions, mode="clip"),
            positions < self.stops[window_indices],
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window in each text that has words."""
        return np.lexsort((-scores, self.texts))[find_runs(self.texts)[0]]


class WindowNetwork(NamedTuple):
    settings: NetworkSettings
    lexicon: Lexicon
    weights: Weights

    def windows(self, words: Words) -> Windows:
        width = self.settings.window
        stride = self.settings.stride
        window_counts = np.maximum(1 - (width - words.counts) // stride, 1) * (
            words.counts > 0
        )
        text_indices = lengths_to_row_indices(window_counts)
        text_offsets = lengths_to_offsets(words.counts)
        starts = text_offsets[text_indices] + stride * concat_ranges(0, window_counts)
        spelling = self.lexicon.spell(words.vocabulary)
        return Windows(
            words.ids,
            spelling,
            text_indices,
            starts,
            text_offsets[text_indices + 1],
            width,
        )

    def embed(self, spelling: Spelling, word_ids: np.ndarray) -> np.ndarray:
        """Max-pool each word's lexicon entry embeddings into a (words, features) matrix.

        Embeddings are non-negative, and zero outside their own half (word or character n-gram).
        """
        embeddings = self.weights["embedding"]
        lengths = spelling.lengths[word_ids]
        vectors = np.zeros((len(word_ids), embeddings.shape[1]), embeddings.dtype)
        starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        vectors[lengths > 0] = np.maximum.reduceat(
            embeddings[spelling.of(word_ids)], starts
        )
        return vectors

    def logits(self, windows: Windows) -> np.ndarray:
        vectors = self.embed(windows.spelling, np.arange(len(windows.spelling.lengths)))
        logits = np.empty(len(windows.texts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            ids, mask = windows.words(batch_slice)
            logits[batch_slice] = forward(
                self.weights, _embed_inputs(vectors, ids, mask), mask
            ).logits
        return logits

    def slopes(
        self, windows: Windows, window_indices: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute mean log loss gradients for the given windows, down-weighting likely label noise."""
        ids, mask = windows.words(window_indices)
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        vectors = self.embed(windows.spelling, unique_ids)
        trace = forward(
            self.weights, _embed_inputs(vectors, inverse, mask), mask, keep=True
        )
        probs = sigmoid(trace.logits)
        noise = self.settings.label_noise
        scaled_likelihood = (1 - 2 * noise) * np.where(labels, probs, 1 - probs)
        logit_grads = (
            (probs - labels)
            * scaled_likelihood
            / (scaled_likelihood + noise)
            / len(labels)
        )
        grads, input_grads = backward(self.weights, trace, logit_grads)

        word_grads = _scatter_add(inverse[mask], input_grads.mT[mask], len(unique_ids))
        embeddings = self.weights["embedding"]
        entry_ids = windows.spelling.of(unique_ids)
        word_indices = lengths_to_row_indices(windows.spelling.lengths[unique_ids])
        is_maximum = (embeddings[entry_ids] == vectors[word_indices]) & (
            embeddings[entry_ids] > 0
        )
        return grads | {
            "embedding": _scatter_add(
                entry_ids, word_grads[word_indices] * is_maximum, len(embeddings)
            )
        }


def _embed_inputs(vectors: np.ndarray, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    inputs = vectors.take(ids, axis=0)
    inputs[~mask] = 0
    return inputs.mT


def _scatter_add(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    return np.array(
        [np.bincount(row_indices, column, num_rows) for column in values.T],
        values.dtype,
    ).T


def _init_embedding(
    lexicon: Lexicon, settings: NetworkSettings, rng: np.random.Generator
) -> np.ndarray:
    """Initialize small random embeddings, adding each entry's toxicity prior to its first feature."""
    embeddings = rng.uniform(0.001, 0.01, (len(lexicon.keys), settings.embedding))
    embeddings[:, 0] += lexicon.beliefs
    is_word = lexicon.is_word[:, None]
    return np.hstack([embeddings * is_word, embeddings * ~is_word]).astype(np.float32)


def _count_toxic_words(network: WindowNetwork, windows: Windows) -> np.ndarray:
    """Estimate the number of toxic words in each window from the initial embeddings."""
    toxicity = network.embed(windows.spelling, np.arange(len(windows.spelling.lengths)))
    toxicity = toxicity[:, :: network.settings.embedding].max(axis=1)
    prefix_sums = np.append(0, np.cumsum(toxicity[windows.ids] ** 2, dtype=float))
    ends = np.minimum(windows.starts + windows.width, windows.stops)
    return prefix_sums[ends] - prefix_sums[windows.starts]


def train_network(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
) -> WindowNetwork:
    """Train a network on texts with binary (0 or 1) labels."""
    words = split_words(texts)
    rng = np.random.default_rng(settings.seed)
    # Arrow's pool retains freed memory; release it so NumPy can use it.
    pa.default_memory_pool().release_unused()
    lexicon_params = (
        settings.lexicon_size,
        settings.min_evidence,
        settings.passage_words,
    )
    lexicon = Lexicon.select(words, labels, *lexicon_params)
    weights = init_weights(2 * settings.embedding, settings.hidden, rng)
    initial_embeddings = _init_embedding(lexicon, settings, rng)
    weights["embedding"] = initial_embeddings.copy()
    network = WindowNetwork(settings, lexicon, weights)
    optimiser = Adam(weights, settings.learning_rate)

    windows = network.windows(words)
    if not len(windows.texts):
        return network
    is_toxic = labels[windows.texts] == 1
    for round_number in range(settings.rounds):
        scores = (
            sigmoid(network.logits(windows))
            if round_number
            else _count_toxic_words(network, windows)
        )
        top_windows = windows.worst(scores)
        positives = top_windows[is_toxic[top_windows]]
        # Skip toxic texts with no high-scoring window, which the network could only memorize.
        confident_positives = positives[scores[positives] >= settings.min_suspicion]
        # Every window of a clean text is a negative; the top-scoring one is the hardest negative.
        negative_pools = top_windows[~is_toxic[top_windows]], np.flatnonzero(~is_toxic)
        pools = (
            confident_positives if len(confident_positives) else positives,
            *negative_pools,
        )
        pools = [pool for pool in pools if len(pool)]
        for _ in range(settings.steps_per_round):
            batch_indices = np.concatenate(
                [rng.choice(p, settings.batch // len(pools)) for p in pools]
            )
            grads = network.slopes(windows, batch_indices, is_toxic[batch_indices])
            grads["embedding"] += settings.embedding_penalty * (
                weights["embedding"] - initial_embeddings
            )
            optimiser.step(grads)
            np.maximum(weights["embedding"], 0, out=weights["embedding"])
    return network
