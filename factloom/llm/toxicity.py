"""Score texts for toxicity with a recurrent network over sliding windows of words.

Each word's embedding is concatenated with the sum of its character n-gram embeddings, so that out-of-vocabulary and
misspelled words are recognized too. A bidirectional GRU encodes each window, attention pools its hidden states, and a
text's score is the maximum over its windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from factloom.llm import ragged, recurrent
from factloom.llm.batches import annotate
from factloom.llm.words import split_terms

WINDOW, STRIDE = 32, 24
TABLE_BITS = 18
_NGRAM_ORDERS = (4, 5, 6)
_WINDOWS_PER_BATCH = 512


class Windows:
    """Sliding windows over a batch of texts. A text's last window is aligned to its end; a text without words has none.

    ``tokens`` has one column per window, holding the distinct-word index at each step, or -1 as padding for short texts.
    Distinct word i maps to embedding row ``word_rows[i]`` and has ``gram_counts[i]`` entries in ``gram_rows``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._words = words = split_terms(texts)
        hashes = words.hashes()
        unique_idx, self._codes = ragged.distinct(hashes)
        self.word_rows = np.maximum(
            (hashes[unique_idx] >> (64 - TABLE_BITS)).astype(np.int32), 1
        )
        ngrams, position_counts = words.character_grams(
            unique_idx, _NGRAM_ORDERS, TABLE_BITS
        )
        self.gram_rows = ngrams.T[ngrams.T > 0]
        self.gram_counts = np.add.reduceat(
            (ngrams > 0).sum(0), ragged.counts_to_offsets(position_counts)[:-1]
        )

        last_starts = np.maximum(words.counts - WINDOW, 0)
        self.counts = (-(-last_starts // STRIDE) + 1) * (words.counts > 0)
        doc_idx = ragged.owners(self.counts)
        starts = np.minimum(
            STRIDE * ragged.concat_ranges(0, self.counts), last_starts[doc_idx]
        )
        self._firsts = words.offsets[doc_idx] + starts
        self._lengths = np.minimum(words.counts[doc_idx], WINDOW)
        steps = np.arange(WINDOW)[:, None]
        self.tokens = np.where(
            steps < self._lengths,
            self._codes.take(self._firsts + steps, mode="clip"),
            -1,
        )

    def texts_per_word(self) -> np.ndarray:
        """Return the document frequency of each distinct word."""
        doc_word_keys = np.sort(ragged.owners(self._words.counts) << 32 | self._codes)
        return np.bincount(
            doc_word_keys[ragged.find_runs(doc_word_keys)[0]] & 0xFFFFFFFF
        )

    def text(self, window_idx: int) -> bytes:
        """Return the text of one window as UTF-8 bytes."""
        first = self._firsts[window_idx]
        last = self._firsts[window_idx] + self._lengths[window_idx] - 1
        code_points = self._words.units[
            self._words.starts[first] : self._words.ends[last]
        ]
        return code_points.tobytes().decode("utf-32-le").encode()


def embed_windows(vectors: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Build the network inputs by looking up ``tokens`` in ``vectors``, which has one row per distinct word."""
    inputs = vectors.take(tokens, axis=0)
    inputs[tokens < 0] = 0
    return inputs.mT


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings of hashed words and character n-grams, and the weights of the network."""

    words: np.ndarray
    grams: np.ndarray
    network: recurrent.Weights

    def word_vectors(self, windows: Windows) -> np.ndarray:
        """Return each distinct word's embedding concatenated with the sum of its character n-gram embeddings."""
        subword_vectors = ragged.sum_rows(
            self.grams, windows.gram_rows, windows.gram_counts
        )
        return np.hstack([self.words[windows.word_rows], subword_vectors])

    def window_logits(self, windows: Windows) -> np.ndarray:
        """Return the logit for each window."""
        vectors = self.word_vectors(windows)
        batch_logits = [np.empty(0, np.float32)]
        for start in range(0, windows.tokens.shape[1], _WINDOWS_PER_BATCH):
            tokens = windows.tokens[:, start : start + _WINDOWS_PER_BATCH]
            batch_logits.append(
                recurrent.logits(
                    self.network, embed_windows(vectors, tokens), tokens >= 0
                )
            )
        return np.concatenate(batch_logits)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 for a text without words."""
        windows = Windows(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits,
            ragged.owners(windows.counts),
            self.window_logits(windows).astype(np.float64),
        )
        return recurrent.sigmoid(max_logits)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``docs`` with a toxicity ``score`` from 0 to 1, computed only from ``text`` and using all its windows.

    A text that is null or has no words scores 0. Rows are scored independently, and any existing ``score`` is replaced.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, lambda texts: [model_bc.value.scores(texts)], "score double")
