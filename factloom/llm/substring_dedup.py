"""Substring deduplication across documents, based on recompression.

A window is a fixed number of consecutive words. A word is removed if it is in a window that also occurs in a document
with a smaller id. Windows are matched against the original input, and duplicates within one document are kept.

1. Each window is anchored on a high-level interior symbol. Consecutive windows with the same anchor form a run, and
   only one record per run is shuffled.
2. If all runs of an anchor have the same words, those in later documents are duplicates. This resolves unique text
   and the interior of long duplicate passages.
3. If they differ, as at the edges of a duplicate passage, their windows are compared individually.

Both comparisons rely on two 64-bit hashes. Of the documents in a task that share an anchor or window, only the first
is compared with the rest of the corpus, so a passage that occurs in every document does not cause data skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, flatten, lit

from factloom.llm import postings, ragged, recompression
from factloom.llm.batches import annotate, to_bytes_list
from factloom.llm.corpus import (
    broadcast_if_small,
    estimate_word_count,
    deduplicate_by_key,
)
from factloom.llm.hashing import ngram_hashes
from factloom.llm.words import split_words
from factloom.storage.scratch import materialize, materialize_steps

# A record is _OPEN until it is found in an earlier document (_REPEATED) or its anchor's runs differ (_DOUBTFUL).
_OPEN, _REPEATED, _DOUBTFUL = 0, 1, 2
_POSITION_TYPES = {"doc": "long", "start": "int", "count": "int", "state": "byte"}
_RECORDS_SCHEMA = postings.packed_schema(key="long", check="long", **_POSITION_TYPES)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _build_records(key, checksum, doc_id, start, count) -> postings.Columns:
    hashes = {"key": key.view(np.int64), "check": checksum.view(np.int64)}
    positions = {
        "doc": doc_id,
        "start": start.astype(np.int32),
        "count": count.astype(np.int32),
    }
    return {**hashes, **positions, "state": np.full(len(key), _OPEN, np.int8)}


def _resolve_states(
    records: postings.Columns, final: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated states and a mask of the records that come after their group's first document.

    Records are grouped by key. If ``final``, they are also grouped by checksum, so that none remains ambiguous.
    """
    keys = [records["check"], records["key"]] if final else [records["key"]]
    order = np.lexsort(keys) if final else np.argsort(keys[0])
    starts, sizes = ragged.find_runs(*(key[order] for key in keys))
    doc_ids = records["doc"][order]
    checksums = records["check"][order]
    states = records["state"][order]
    is_later = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    mismatch = (checksums != np.repeat(checksums[starts], sizes)) | (
        states == _DOUBTFUL
    )
    ambiguous = np.repeat(np.logical_or.reduceat(mismatch, starts), sizes)
    new_states = np.select(
        [states != _OPEN, ambiguous, is_later], [states, _DOUBTFUL, _REPEATED], _OPEN
    ).astype(np.int8)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return new_states[inverse_order], is_later[inverse_order]


def _merge_spans(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_docs: int
) -> pa.ListArray:
    """Merge each document's overlapping or adjacent spans and return them in sorted order."""
    base = doc_idx.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return ragged.to_list_array(np.bincount(starts >> 32, minlength=n_docs), spans)


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = spans.flatten().flatten()
    return (
        ragged.owners(spans.value_lengths().fill_null(0).to_numpy()),
        starts.to_numpy(),
        ends.to_numpy(),
    )


def _join_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents joined to their spans, and the unmatched ones. If few match, only the matches are shuffled.

    The spans themselves are never broadcast, because their size on disk is a poor estimate of their size in memory.
    """
    ids = broadcast_if_small(spans.select(col("doc_id").alias("id")))
    matched, unmatched = (
        docs.join(ids, docs["doc_id"] == ids["id"], how) for how in ("semi", "anti")
    )
    spans = spans.withColumnRenamed("doc_id", "id").hint("shuffle_hash")
    return (
        matched.join(spans, docs["doc_id"] == spans["id"]).drop(spans["id"]),
        unmatched,
    )


@dataclass(frozen=True)
class _RepeatedWindowSearch:
    """Finds the start positions of duplicate windows."""

    window: int
    buckets: int

    def repeated_starts(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, removed)`` with the spans of word positions at which duplicate windows start."""
        texts = docs.select("doc_id", "text")
        anchor_spans = materialize(self._verdicts(texts, self._stretches, final=False))
        ambiguous, _ = _join_spans(
            texts, anchor_spans.filter("size(doubtful) > 0").drop("repeated")
        )
        duplicates = anchor_spans.union(
            self._verdicts(ambiguous, self._windows, final=True)
        ).filter("size(repeated) > 0")
        return duplicates.groupBy("doc_id").agg(
            flatten(collect_list("repeated")).alias("removed")
        )

    def _stretches(self, batch: pa.RecordBatch) -> postings.Columns:
        ids = batch["doc_id"].to_numpy()
        words = split_words(to_bytes_list(batch["text"]))
        hashes = words.hashes()
        counts = np.maximum(words.counts - self.window + 1, 0)
        starts = ragged.concat_ranges(words.offsets[:-1], counts)
        doc_idx = ragged.owners(counts)
        anchors = recompression.select_anchors(hashes, starts, self.window)
        run_starts, run_lengths = ragged.find_runs(anchors, doc_idx)
        checksums = np.add.reduceat(
            ngram_hashes(hashes, self.window)[starts], run_starts
        )
        positions = starts[run_starts] - words.offsets[doc_idx[run_starts]]
        return _build_records(
            anchors[run_starts],
            checksums,
            ids[doc_idx[run_starts]],
            positions,
            run_lengths,
        )

    def _windows(self, batch: pa.RecordBatch) -> postings.Columns:
        words = split_words(to_bytes_list(batch["text"]))
        doc_idx, starts, ends = _flatten_spans(batch["doubtful"])
        window_counts = ends - starts
        word_counts = window_counts + self.window - 1
        word_idx = ragged.concat_ranges(words.offsets[doc_idx] + starts, word_counts)
        window_idx = ragged.concat_ranges(
            ragged.counts_to_offsets(word_counts)[:-1], window_counts
        )
        key, checksum = (
            ngram_hashes(words.hashes(word_idx, seed), self.window)[window_idx]
            for seed in (0, 1)
        )
        ids = np.repeat(batch["doc_id"].to_numpy()[doc_idx], window_counts)
        return _build_records(
            key,
            checksum,
            ids,
            ragged.concat_ranges(starts, window_counts),
            np.ones_like(window_idx),
        )

    def _verdicts(self, docs: DataFrame, map_fn: Callable, final: bool) -> DataFrame:
        """Return ``(doc_id, repeated, doubtful)`` for the documents that have duplicate or ambiguous spans."""

        def combine(records):
            # Only a group's first document needs the key's bucket. The rest are resolved, so bucket by id to avoid skew.
            records["state"], is_later = _resolve_states(records, final)
            return postings.pack(
                records,
                np.where(is_later, records["doc"], records["key"]),
                self.buckets,
            )

        def resolve_bucket(records):
            positions = {name: records[name] for name in _POSITION_TYPES} | {
                "state": _resolve_states(records, final)[0]
            }
            positions = postings.select(positions, positions["state"] != _OPEN)
            return postings.pack(positions, positions["doc"], self.buckets)

        def collect_spans(positions):
            ids, doc_idx = np.unique(positions["doc"], return_inverse=True)
            starts = positions["start"]
            ends = positions["start"] + positions["count"]
            state_masks = [
                positions["state"] == state for state in (_REPEATED, _DOUBTFUL)
            ]
            spans = [
                _merge_spans(doc_idx[mask], starts[mask], ends[mask], len(ids))
                for mask in state_masks
            ]
            return pa.record_batch([ids, *spans], ["doc_id", "repeated", "doubtful"])

        combined = postings.map_and_combine(docs, map_fn, combine, _RECORDS_SCHEMA)
        resolved = postings.reduce_buckets(
            combined, resolve_bucket, postings.packed_schema(**_POSITION_TYPES)
        )
        return postings.reduce_buckets(
            resolved,
            collect_spans,
            f"doc_id long, repeated {_SPANS_TYPE}, doubtful {_SPANS_TYPE}",
        )


def _remove_repeated_spans(
    texts: list[bytes], repeated_starts: pa.ListArray, window: int
) -> tuple:
    words = split_words(texts)
    doc_idx, starts, ends = _flatten_spans(repeated_starts)
    removed = _merge_spans(doc_idx, starts, ends + (window - 1), len(texts))
    doc_idx, starts, ends = _flatten_spans(removed)
    base = words.offsets[doc_idx]
    text_starts = words.text_starts[doc_idx]
    word_starts = np.append(words.starts, len(words.units))
    byte_ranges = np.column_stack(
        [
            word_starts[base + starts] - text_starts,
            word_starts[base + ends] - text_starts,
        ]
    )
    deduped_texts: list[bytes | None] = [None] * len(texts)
    for first, count in zip(*ragged.find_runs(doc_idx)):
        bounds = [0, *byte_ranges[first : first + count].ravel().tolist(), None]
        text = texts[doc_idx[first]]
        deduped_texts[doc_idx[first]] = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    return (
        words.counts,
        np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64),
        removed,
        deduped_texts,
    )


def find_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return ``docs`` with ``n_words``, ``n_removed``, the ``removed`` word index spans and the deduplicated ``kept_text``.

    Words are delimited by ASCII whitespace, and each is removed with its trailing whitespace. Texts that are null,
    empty or shorter than ``window`` words are unchanged. Rows are deduplicated by id with ``deduplicate_by_key``, and
    existing columns with the same names as the output columns are replaced.
    """
    if window < 1:
        raise ValueError("a window needs a word or more")
    spark, docs = docs.sparkSession, deduplicate_by_key(docs)
    search = _RepeatedWindowSearch(
        window, postings.estimate_bucket_count(spark, estimate_word_count(docs) / 2)
    )
    repeated_starts = materialize_steps(spark, lambda: search.repeated_starts(docs))
    matched, unmatched = _join_spans(docs.drop("removed"), repeated_starts)
    with_spans = matched.union(unmatched.withColumn("removed", lit(None)))
    schema = f"n_words long, n_removed long, removed {_SPANS_TYPE}, kept_text binary"
    deduped = annotate(
        with_spans,
        lambda texts, starts: _remove_repeated_spans(texts, starts, window),
        schema,
        ("text", "removed"),
    )
    return deduped.withColumn(
        "kept_text", coalesce(col("kept_text").cast("string"), "text")
    )
