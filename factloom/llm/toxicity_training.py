"""Train the toxicity network on a bounded sample of labeled documents.

Labels are per document, but the network scores windows (multiple-instance learning). Training therefore alternates
between selecting each document's highest-scoring window under the current weights and fitting those windows to their
document labels. For a non-toxic document, the selected window is the hardest negative.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from factloom.llm import ragged, recurrent
from factloom.llm.batches import BATCH_BYTES, to_bytes_list
from factloom.llm.corpus import deduplicate_by_key
from factloom.llm.shingles import shingle_sets
from factloom.llm.toxicity import TABLE_BITS, ToxicityModel, Windows, embed_windows
from factloom.storage.scratch import materialize, temporary_tables

_SHINGLE_WORDS, _SKETCH_SHINGLES = 3, 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Texts are sampled whole, up to ``sample_documents`` and ``sample_bytes`` per label."""

    sample_documents: int = 4000
    sample_bytes: int = 8 << 20
    embedding: int = 8
    hidden: int = 8
    phases: int = 3
    passes: int = 1
    min_steps: int = 25
    batch: int = 128
    rate: float = 0.02
    embedding_rate: float = 1.0
    seed: int = 0


def _drop_near_duplicates(
    labeled_texts: Iterable[tuple[bytes, bool]],
) -> Iterator[tuple[bytes, bool]]:
    """Drop near-duplicates within each label. Many copies of a toxic text would make all its words look toxic."""
    seen: dict[bool, set[int]] = {False: set(), True: set()}
    for text, toxic in labeled_texts:
        sketch = set(
            shingle_sets([text], _SHINGLE_WORDS)[0][:_SKETCH_SHINGLES].tolist()
        )
        if 2 * len(sketch & seen[toxic]) < len(sketch):
            yield text, toxic
        seen[toxic] |= sketch


def sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[bytes], np.ndarray]:
    """Sample distinct texts in hash order and return them with their majority-vote ``toxic`` labels."""
    with temporary_tables():
        votes = materialize(
            labels.filter("toxic is not null")
            .groupBy("doc_id")
            .agg(avg("toxic").alias("vote"))
        )
        texts = deduplicate_by_key(docs.select("doc_id", "text")).filter(
            octet_length("text") > 0
        )
        hashed = texts.select(
            "doc_id", xxhash64("text").alias("draw"), octet_length("text").alias("size")
        )
        grouped = (
            hashed.join(votes, "doc_id")
            .filter(col("size") <= config.sample_bytes)
            .groupBy("draw", "size")
        )
        candidates = materialize(
            grouped.agg(
                F.min("doc_id").alias("doc_id"), (avg("vote") >= 0.5).alias("toxic")
            )
        )
        selected = []
        for toxic in (False, True):
            rows = (
                candidates.filter(col("toxic") == toxic)
                .orderBy("draw")
                .take(config.sample_documents)
            )
            cutoff = np.searchsorted(
                np.cumsum([row["size"] for row in rows]), config.sample_bytes, "right"
            )
            selected += [(row["doc_id"], toxic) for row in rows[:cutoff]]
    sampled_labels = docs.sparkSession.createDataFrame(
        selected, "doc_id long, toxic boolean"
    ).coalesce(1)
    sample = texts.join(broadcast(sampled_labels), "doc_id").toArrow().sort_by("text")
    deduplicated = list(
        _drop_near_duplicates(
            zip(to_bytes_list(sample["text"]), sample["toxic"].to_pylist())
        )
    )
    return [text for text, _ in deduplicated], np.array(
        [toxic for _, toxic in deduplicated], np.float32
    )


def _iter_window_batches(texts: Sequence[bytes]) -> Iterator[tuple[slice, Windows]]:
    for start, count in zip(
        *ragged.find_runs(
            ragged.counts_to_offsets([len(text) for text in texts])[:-1] // BATCH_BYTES
        )
    ):
        yield slice(start, start + count), Windows(texts[start : start + count])


def _compute_shrunk_log_odds(doc_freqs: np.ndarray) -> np.ndarray:
    """Compute feature log-odds from per-label document frequencies, minus three standard errors and clipped at 0."""
    priors = (doc_freqs.sum(1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    clean, toxic = doc_freqs + 4 * priors
    return np.maximum(
        np.log(toxic / clean * priors[0] / priors[1])
        - 3 * np.sqrt(1 / clean + 1 / toxic),
        0,
    )


def _initialize_model(
    texts: Sequence[bytes], labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Warm-start a model from the words and character n-grams that are significantly more common in toxic texts."""
    doc_freqs = np.zeros((2, 2, 1 << TABLE_BITS))
    for label in (0, 1):
        for _, windows in _iter_window_batches(
            [text for text, text_label in zip(texts, labels) if text_label == label]
        ):
            counts = windows.texts_per_word()
            doc_freqs[0, label] += np.bincount(
                windows.word_rows, counts, 1 << TABLE_BITS
            )
            doc_freqs[1, label] += np.bincount(
                windows.gram_rows, counts.repeat(windows.gram_counts), 1 << TABLE_BITS
            )
    words, grams = np.zeros((2, 1 << TABLE_BITS, config.embedding), np.float32)
    words[:, 0], grams[:, 0] = (
        _compute_shrunk_log_odds(doc_freqs[0]) / 2,
        _compute_shrunk_log_odds(doc_freqs[1]) / 8,
    )
    network = recurrent.initial_weights(
        2 * config.embedding, config.hidden, np.random.default_rng(config.seed)
    )
    network["input"][:, : config.hidden, :: config.embedding] = network[
        "output"
    ].reshape(2, -1, 1)
    return ToxicityModel(words, grams, network)


def _select_most_toxic_windows(
    model: ToxicityModel, texts: Sequence[bytes], rng: np.random.Generator
) -> dict[int, bytes]:
    """Map the index of each text with words to the text of its highest-logit window, breaking ties randomly."""
    top_windows = {}
    for batch_slice, windows in _iter_window_batches(texts):
        logits, text_ids = model.window_logits(windows), ragged.owners(windows.counts)
        order = np.lexsort([rng.random(len(logits)), -logits, text_ids])
        top_windows |= {
            batch_slice.start + text_ids[i]: windows.text(i)
            for i in order[ragged.find_runs(text_ids)[0]]
        }
    return top_windows


def _train_step(
    model: ToxicityModel, windows: Windows, labels: np.ndarray, learning_rate: float
) -> recurrent.Weights:
    """Apply an SGD step to the embeddings and return the network gradients.

    Plain SGD updates a feature in proportion to its frequency, so rare words cannot overfit to their documents.
    """
    inputs = embed_windows(model.word_vectors(windows), windows.tokens)
    mask = windows.tokens >= 0
    logits, backward = recurrent.logits_with_gradients(model.network, inputs, mask)
    network_grads, input_grads = backward(
        (recurrent.sigmoid(logits) - labels) / len(labels)
    )
    token_grads = input_grads.mT[mask]
    _, vector_grads = ragged.sum_by_key(
        windows.tokens[mask], np.arange(len(token_grads)), token_grads
    )
    word_grads, ngram_grads = np.hsplit(vector_grads, 2)
    updates = [
        (
            model.words,
            ragged.sum_by_key(
                windows.word_rows, np.arange(len(word_grads)), word_grads
            ),
        ),
        (
            model.grams,
            ragged.sum_by_key(
                windows.gram_rows, ragged.owners(windows.gram_counts), ngram_grads
            ),
        ),
    ]
    for table, (rows, gradient) in updates:
        table[rows] -= learning_rate * gradient
    return network_grads


def fit(
    texts: Sequence[bytes],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on whole ``texts`` with 0/1 ``labels``, using class-balanced batches."""
    model = _initialize_model(texts, labels, config)
    rng = np.random.default_rng(config.seed)
    optimizer = recurrent.Adam(model.network)
    for _ in range(config.phases):
        top_windows = _select_most_toxic_windows(model, texts, rng)
        class_indices = [
            indices
            for label in (0, 1)
            if (indices := [i for i in top_windows if labels[i] == label])
        ]
        for _ in range(
            max(config.min_steps, config.passes * len(top_windows) // config.batch)
            if top_windows
            else 0
        ):
            batch_indices = np.concatenate(
                [rng.choice(indices, config.batch // 2) for indices in class_indices]
            )
            windows = Windows([top_windows[i] for i in batch_indices])
            optimizer.step(
                _train_step(
                    model, windows, labels[batch_indices], config.embedding_rate
                ),
                config.rate,
            )
    return model


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and their ``labels`` ``(doc_id, toxic)``.

    Null labels, labels without a document and empty texts are excluded. Exact and near-duplicate texts count once.
    """
    return fit(*sample_labeled_texts(docs, labels, config), config)
