"""Detect benchmark contamination in training documents, including paraphrased items.

Document and item passages are embedded in a shared latent semantic space. A document passage with high cosine
similarity to an item passage is a candidate. Surrounding words dilute the embedding of a short item, so verbatim and
lightly edited copies are also found by exact lookup, and are candidates regardless of similarity. The document window
around a candidate is then verified against the full item, using the longest common subsequence of their terms and
whether it contains the item's answer verbatim. A long exact n-gram match is a leak however little of the item it
covers.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    octet_length,
    pmod,
    unhex,
    xxhash64,
)

from factloom.llm import ragged
from factloom.llm.anchors import Anchors, NearDuplicateMatcher, deduplicate_alignments
from factloom.llm.batches import annotate, to_bytes_list
from factloom.llm.corpus import broadcast_if_small
from factloom.llm.latent_space import (
    STRIDE,
    LatentSpace,
    Passages,
    hash_to_features,
    fit_space,
)
from factloom.storage.scratch import materialize

_LEAK_SCHEMA = (
    "leak struct<item_id: long, overlap: double, has_answer: boolean, cosine: double>"
)
_SENTENCE_END = re.compile(rb"[.!?]\s+(?=\S)")
_COSINES_PER_CHUNK = 1 << 21
# Passages that are close in the latent space but share less than this fraction of IDF weight cannot contain a leak.
_MIN_SHARED_WEIGHT = 0.25


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging a document window as a leak of a benchmark item.

    ``overlap`` is the minimum fraction of the item's terms in the longest common subsequence; ``overlap_with_answer``
    applies instead if the window contains the answer. To exclude matches on common words alone, shared terms must
    account for at least ``weight`` of the item's total inverse document frequency (IDF). A copy with edits to at most
    ``1 - overlap`` of the item's terms is always a candidate. ``cosine`` admits looser paraphrases, and should be below
    both overlap thresholds.

    An exact match of ``run`` consecutive item terms is a leak regardless of all other thresholds.
    """

    cosine: float = 0.4
    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    weight: float = 0.5
    run: int = 13


class Leak(NamedTuple):
    """Evidence that a document contains a benchmark item."""

    item_id: int | None
    overlap: float
    has_answer: bool
    cosine: float


def _leak_sort_key(leak: Leak) -> tuple:
    return leak.overlap, leak.has_answer, -(leak.item_id or 0), leak.cosine


def common_subsequence_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the longest common subsequence, using bit-parallel dynamic programming."""
    term_masks: dict = {}
    for pos, term in enumerate(first):
        term_masks[term] = term_masks.get(term, 0) | 1 << pos
    row = full_mask = (1 << len(first)) - 1
    for term in second:
        matches = row & term_masks.get(term, 0)
        row = ((row + matches) | (row - matches)) & full_mask
    return len(first) - row.bit_count()


class ItemIndex:
    """A search index over a block of benchmark items ``(item_id, text, answer)`` and their passage embeddings."""

    def __init__(self, items: pa.Table, space: LatentSpace, thresholds: Thresholds):
        texts = to_bytes_list(items["text"])
        answers = to_bytes_list(items["answer"])
        self._ids = items["item_id"].to_pylist()
        self._space = space
        self._thresholds = thresholds
        self._items = Passages(texts)
        self._answers = Passages(
            [
                answer or _SENTENCE_END.split(text)[-1]
                for text, answer in zip(texts, answers)
            ]
        )
        self._vectors = space.embed(self._items)
        self._least_shared = (
            _MIN_SHARED_WEIGHT * self._items.times(space.idf[:, None]).ravel()
        )
        self._copies = NearDuplicateMatcher(self._items, thresholds.overlap)
        counts = np.maximum(np.diff(self._items.offsets) - thresholds.run + 1, 0)
        self._runs = Anchors(
            self._items,
            ragged.concat_ranges(self._items.offsets[:-1], counts),
            thresholds.run,
        )

    def search(self, texts: Sequence[bytes]) -> list[list[Leak]]:
        """Return the leaks found in each text."""
        passages = Passages(texts)
        vectors = self._space.embed(passages)
        alignments: dict[tuple[int, int, int], float] = {}
        for query, hit, cosine in self._candidates(passages, vectors):
            key = (
                passages.owners[query],
                self._items.owners[hit],
                passages.starts[query] - self._items.starts[hit],
            )
            alignments[key] = max(cosine, alignments.get(key, 0))
        ngram_matches = dict(
            self._aligned(passages, vectors, self._runs.find(passages))
        )
        for key, cosine in chain(
            ngram_matches.items(),
            self._aligned(passages, vectors, self._copies.find(passages)),
        ):
            alignments[key] = max(cosine, alignments.get(key, cosine))
        leaks: list[list[Leak]] = [[] for _ in texts]
        for (text, item, start), cosine in alignments.items():
            if leak := self._check(
                passages.terms(text),
                item,
                start,
                cosine,
                (text, item, start) in ngram_matches,
            ):
                leaks[text].append(leak)
        return leaks

    def _aligned(
        self,
        passages: Passages,
        vectors: np.ndarray,
        matches: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[tuple[tuple[int, int, int], float]]:
        """Yield ``(text, item, start)`` alignments for matched positions, with their passages' cosine similarity."""
        for text_pos, item_pos in matches:
            unique = deduplicate_alignments(passages, self._items, text_pos, item_pos)
            (queries, pos), (hits, offset) = passages.locate(
                text_pos[unique]
            ), self._items.locate(item_pos[unique])
            cosines = np.minimum(
                np.einsum("ij,ij->i", vectors[queries], self._vectors[hits]), 1
            )
            yield from zip(
                zip(passages.owners[queries], self._items.owners[hits], pos - offset),
                cosines.tolist(),
            )

    def _candidates(
        self, passages: Passages, vectors: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        chunk_size = max(1, _COSINES_PER_CHUNK // max(1, len(self._vectors)))
        for start in range(0, len(vectors), chunk_size):
            cosines = vectors[start : start + chunk_size] @ self._vectors.T
            queries, hits = np.divmod(
                np.flatnonzero(cosines >= self._thresholds.cosine), len(self._vectors)
            )
            item_features = self._items.features(hits)
            text_features = passages.features(start + queries)
            is_shared = np.zeros(item_features.shape, bool)
            for row in text_features:
                is_shared |= item_features == row
            mask = (
                np.einsum("ij,ij->j", self._space.idf.take(item_features), is_shared)
                >= self._least_shared[hits]
            )
            yield from zip(
                start + queries[mask],
                hits[mask],
                np.minimum(cosines[queries[mask], hits[mask]], 1).tolist(),
            )

    def _check(
        self,
        terms: np.ndarray,
        item: int,
        start: int,
        cosine: float,
        has_ngram_match: bool,
    ) -> Leak | None:
        """Verify a candidate by comparing the item with the window of ``terms`` around its estimated ``start``."""
        item_terms = self._items.terms(item)
        answer = self._answers.terms(item)
        thresholds = self._thresholds
        padding = 2 * STRIDE + len(item_terms) // 4
        window = terms[max(0, start - padding) : start + len(item_terms) + padding]
        weights = self._space.idf[hash_to_features(item_terms)]
        if (
            not has_ngram_match
            and weights[np.isin(item_terms, window)].sum()
            < thresholds.weight * weights.sum()
        ):
            return None
        overlap = common_subsequence_length(item_terms.tolist(), window.tolist()) / len(
            item_terms
        )
        has_answer = len(answer) > 0 and answer.tobytes() in window.tobytes()
        is_leak = has_ngram_match or overlap >= (
            thresholds.overlap_with_answer if has_answer else thresholds.overlap
        )
        return Leak(self._ids[item], overlap, has_answer, cosine) if is_leak else None


def _search_block(docs: DataFrame, index: ItemIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_batch(texts: list[bytes], prior_leaks: pa.Array) -> list:
        prior = ([Leak(**leak)] if leak else [] for leak in prior_leaks.to_pylist())
        return [
            [
                max(old + new, key=_leak_sort_key, default=None)
                for old, new in zip(prior, broadcast_index.value.search(texts))
            ]
        ]

    return annotate(docs, search_batch, _LEAK_SCHEMA, ("text", "leak"))


def _materialize_leaks(docs: DataFrame, annotated: DataFrame) -> DataFrame:
    """Materialize only the detected leaks and join them to ``docs``, so no task holds two item blocks in memory."""
    digest = unhex(md5("text"))
    leaks = (
        annotated.filter("leak is not null")
        .groupBy(digest.alias("digest"))
        .agg(F.max("leak").alias("leak"))
    )
    leaks = broadcast_if_small(materialize(leaks))
    return (
        docs.drop("leak")
        .join(leaks, digest == leaks["digest"], "left")
        .drop(leaks["digest"])
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``leak`` column with each document's strongest ``Leak``, or null if clean. Ties go to the smaller item id.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's last sentence.
    It is broadcast in blocks of about ``block_bytes``, with one pass over the documents per block. Matching ignores
    case and punctuation. Null or empty texts are clean, and null or empty items match nothing. Rows are evaluated
    independently, including duplicates, and an existing ``leak`` column is replaced.
    """
    answer = (
        col("answer") if "answer" in benchmark.columns else lit(None).cast("string")
    )
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.alias("answer")
    ).distinct()
    space = fit_space([docs, items])
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "text", "answer")))).first()[0] or 0
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    annotated = docs.withColumn(
        "leak", lit(None).cast(_LEAK_SCHEMA.removeprefix("leak "))
    )
    for block_index in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_index
        ).toArrow()
        input_docs = _materialize_leaks(docs, annotated) if block_index else annotated
        annotated = _search_block(input_docs, ItemIndex(block_items, space, thresholds))
    return annotated
