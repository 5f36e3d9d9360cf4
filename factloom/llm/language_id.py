"""Language identification for texts that may mix languages.

Each language is modelled as a distribution over hashed character n-grams, counted over all labelled texts. Each word
is assumed to come from one language. Expectation-maximization estimates the mixture weights; languages are then
selected greedily, by descending weight, while each improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from factloom.embedding.tasks import map_batches
from factloom.llm import ragged
from factloom.llm.batches import (
    BATCH_BYTES,
    annotate,
    split_batches_by_size,
    to_bytes_list,
)
from factloom.llm.words import WordSpans, split_terms

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_NGRAM_HASH_BITS = 17
_SMOOTHING = 0.1
# Lower bound on a word's likelihood relative to its most likely language, since it may be a name or a loanword.
_FLOOR = 1e-4
_EM_ITERATIONS = 6


def _extract_distinct_ngrams(
    words: WordSpans,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique_indices, codes = ragged.distinct(words.hashes())
    return codes, *words.character_grams(
        unique_indices, _NGRAM_ORDERS, _NGRAM_HASH_BITS
    )


def fit_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the mixture ``weights`` by expectation-maximization and return them with each text's log-likelihood.

    Rows are languages. ``likelihoods`` has a column per word and ``weights`` one per text; text i has ``counts[i]``
    words and must have at least one. Zero weights stay zero.
    """
    starts = ragged.counts_to_offsets(counts)[:-1]
    for _ in range(_EM_ITERATIONS):
        joint = (
            np.repeat((weights / weights.sum(0)).astype(np.float32), counts, axis=1)
            * likelihoods
        )
        marginals = joint.sum(0)
        weights = np.add.reduceat(joint / marginals, starts, axis=1).astype(np.float64)
    return weights / weights.sum(0), np.add.reduceat(
        np.log(marginals), starts, dtype=np.float64
    )


def select_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return mixture weights, adding languages while the log-likelihood gain exceeds ``penalty * log1p(counts)``."""
    estimate, _ = fit_mixtures(
        likelihoods, counts, np.ones((len(likelihoods), len(counts)))
    )
    ranks = np.argsort(np.argsort(-estimate, axis=0, kind="stable"), axis=0)
    starts = ragged.counts_to_offsets(counts)[:-1]
    weights = (ranks == 0).astype(np.float64)
    primary_likelihoods = likelihoods[
        np.repeat(ranks.argmin(0), counts), np.arange(counts.sum())
    ]
    best_loglik = np.add.reduceat(np.log(primary_likelihoods), starts, dtype=np.float64)
    active = np.arange(len(counts))
    for size in range(2, len(likelihoods) + 1):
        active_likelihoods = likelihoods.take(
            ragged.concat_ranges(starts[active], counts[active]), axis=1
        )
        new_weights, loglik = fit_mixtures(
            active_likelihoods, counts[active], (estimate * (ranks < size))[:, active]
        )
        improved = loglik - best_loglik[active] > penalty * np.log1p(counts[active])
        active = active[improved]
        if not len(active):
            break
        weights[:, active], best_loglik[active] = (
            new_weights[:, improved],
            loglik[improved],
        )
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams, with languages in alphabetical order."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: WordSpans) -> np.ndarray:
        """Return a language-by-word matrix of likelihoods, relative to each word's most likely language."""
        codes, ngrams, ngram_counts = _extract_distinct_ngrams(words)
        starts = ragged.counts_to_offsets(ngram_counts)[:-1]
        scores = np.stack(
            [
                np.add.reduceat(table.take(ngrams).sum(0), starts)
                for table in self.log_probabilities
            ]
        )
        # Each n-gram order covers the whole word, so average the log-likelihoods across orders.
        return np.maximum(
            np.exp((scores - scores.max(0)) / len(_NGRAM_ORDERS)), _FLOOR
        ).take(codes, axis=1)

    def predict(
        self, texts: Sequence[bytes], penalty: float
    ) -> list[tuple[str, float, dict[str, float]]]:
        """Return the primary language, score and mixture weights for each text."""
        results = [(UNDETERMINED, 0.0, {})] * len(texts)
        valid_indices = [
            i
            for i, text in enumerate(texts)
            if any(map(str.isalpha, text.decode(errors="replace")))
        ]
        if not valid_indices or not self.languages:
            return results
        words = split_terms([texts[i] for i in valid_indices], digits=False)
        likelihoods = self.word_likelihoods(words)
        weights = select_mixtures(likelihoods, words.counts, penalty)
        primary = weights.argmax(0)
        loglik = np.add.reduceat(np.log(likelihoods), words.offsets[:-1], axis=1)
        unselected_odds = np.exp(
            np.minimum(loglik - loglik[primary, np.arange(len(primary))], 0)
        ) * (weights == 0)
        scores = weights.max(0) / (1 + unselected_odds.sum(0))
        for i, lang_id, score, text_weights in zip(
            valid_indices, primary, scores.tolist(), weights.T.tolist()
        ):
            mixture = {
                name: weight
                for name, weight in zip(self.languages, text_weights)
                if weight
            }
            results[i] = self.languages[lang_id], score, mixture
        return results


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _NGRAM_HASH_BITS))
    for batch in split_batches_by_size(batches, "text", 2 * BATCH_BYTES):
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            words = split_terms(
                to_bytes_list(batch["text"].filter(lang_ids == lang_id)), digits=False
            )
            codes, ngrams, ngram_counts = _extract_distinct_ngrams(words)
            weights = np.repeat(np.bincount(codes).astype(np.float64), ngram_counts)
            for row in ngrams:
                totals[lang_id] += np.bincount(row, weights, 1 << _NGRAM_HASH_BITS)
    for lang_id, counts in totals.items():
        observed = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            {
                "cell": (lang_id << _NGRAM_HASH_BITS) + observed,
                "count": counts[observed],
            }
        )


def has_letter() -> Column:
    """Return a predicate that checks whether ``text`` contains a letter in any script."""
    return col("text").rlike(r"\p{L}")


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train an n-gram model on all rows with a non-null ``lang``. Languages whose texts have no words are skipped.

    The model takes half a megabyte per language. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    labelled = docs.filter(col("lang").isNotNull())
    languages = sorted(
        name for (name,) in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    counts = np.zeros((len(languages), 1 << _NGRAM_HASH_BITS))
    if languages:
        indexed = labelled.select(
            (array_position(lit(languages), col("lang")) - 1).alias("language"), "text"
        )
        cells = (
            map_batches(indexed, _count_ngrams, "cell long, count double")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts.ravel()[cells[0].to_numpy()] = cells[1].to_numpy()
    has_ngrams = counts.any(1)
    smoothed = counts[has_ngrams] + _SMOOTHING
    # Zero out n-grams unseen in training so that they do not favour any language.
    log_probs = np.log(smoothed / smoothed.sum(1, keepdims=True)) * counts.any(0)
    return LanguageModel(
        tuple(compress(languages, has_ngrams)), log_probs.astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` (the proportion of words in each detected language) to ``docs``.

    The score is the primary language's weight, discounted by the odds that an unselected language explains the text
    equally well. Ties are broken alphabetically. A text that is null or has no letters is labelled ``und`` with
    score 0, as is every text if the model has no languages. Only ``text`` is read, each row is classified
    independently, and existing columns with the same names as the outputs are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: list(zip(*broadcast_model.value.predict(texts, penalty))),
        "lang_pred string, score double, languages map<string, double>",
        batch_bytes=8 * BATCH_BYTES // max(len(model.languages), 8),
    )
