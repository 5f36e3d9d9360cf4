"""Helpers for shuffling many small records, such as one per word, as array columns.

Each task buffers records and emits one row per bucket, which reduces Spark's per-row size and processing overhead.
The bucket count scales with the record count, so a bucket always fits in task memory.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from factloom.embedding.tasks import map_batches
from factloom.llm import ragged
from factloom.llm.batches import split_batches_by_size
from factloom.llm.hashing import mix
from factloom.session import get_shuffle_partitions

Columns = dict[str, np.ndarray]

RECORDS_PER_BUCKET = 400_000


def estimate_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return the number of buckets to use for an approximate record count."""
    return max(get_shuffle_partitions(spark), int(n_records / RECORDS_PER_BUCKET) + 1)


def select(columns: Columns, indexer: np.ndarray) -> Columns:
    """Select records by boolean mask or index array."""
    return {name: values[indexer] for name, values in columns.items()}


def pack(columns: Columns, keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition records by ``keys`` into rows that hold a ``bucket`` id and one array per column."""
    bucket_ids = (mix(keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, counts = ragged.find_runs(bucket_ids[order])
    arrays = {
        name: ragged.to_list_array(counts, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **arrays}
    )


def packed_schema(**types: str) -> str:
    """Return the DDL schema of the output of ``pack`` for columns with the given Spark types."""
    return ", ".join(
        [
            "bucket long",
            *(f"{name} array<{data_type}>" for name, data_type in types.items()),
        ]
    )


def _coalesce_parts(parts: Iterable[Columns]) -> Iterator[Columns]:
    remaining = iter(parts)
    for first in remaining:
        buffer, n_records = [], 0
        for part in chain([first], remaining):
            buffer.append(part)
            n_records += min(map(len, part.values()))
            if n_records >= RECORDS_PER_BUCKET:
                break
        yield {name: np.concatenate([part[name] for part in buffer]) for name in first}


def map_and_combine(
    docs: DataFrame,
    mapper: Callable[[pa.RecordBatch], Columns],
    combiner: Callable[[Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Map each batch of ``docs`` to records with ``mapper``, then combine and pack them in bulk with ``combiner``."""
    docs = docs.withColumn("doc_id", docs["doc_id"].cast("long"))
    return map_batches(
        docs,
        lambda batches: map(
            combiner,
            _coalesce_parts(map(mapper, split_batches_by_size(batches, "text"))),
        ),
        schema,
    )


def reduce_buckets(
    packed: DataFrame, reducer: Callable[[Columns], pa.RecordBatch], schema: str
) -> DataFrame:
    """Group by bucket and apply ``reducer`` to all the records in each group."""

    def reduce_bucket(table: pa.Table) -> pa.Table:
        columns = {
            name: pc.list_flatten(table[name]).to_numpy()
            for name in table.column_names
            if name != "bucket"
        }
        return pa.Table.from_batches([reducer(columns)])

    return packed.groupBy("bucket").applyInArrow(reduce_bucket, schema)
