"""Utilities for applying NumPy functions to a text column in size-limited batches."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from factloom.embedding.tasks import map_batches
from factloom.llm import ragged

BATCH_BYTES = 1 << 20
_SLICE_VALUES = 1 << 13


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of bytes. Nulls become empty byte strings."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str | int, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so ``column`` holds at most ``batch_bytes``, not counting its last value."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for start, count in zip(
            *ragged.find_runs(ragged.counts_to_offsets(lengths)[:-1] // batch_bytes)
        ):
            yield batch.slice(start, count)


def map_documents(
    docs: DataFrame,
    func: Callable[[np.ndarray, list[bytes]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the ids and texts of each batch of documents and return the resulting rows."""

    def process_partition(batches):
        for batch in split_batches_by_size(batches, "text"):
            yield func(batch["doc_id"].to_numpy(), to_bytes_list(batch["text"]))

    return map_batches(
        docs.selectExpr("cast(doc_id as long) as doc_id", "text"),
        process_partition,
        schema,
    )


def annotate(
    df: DataFrame,
    func: Callable[..., Sequence],
    columns_ddl: str,
    input_cols: Sequence[str] = ("text",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``columns_ddl`` to ``df``, replacing any existing columns with the same names.

    ``func`` receives the first of ``input_cols`` as a list of bytes and the rest as Arrow arrays. It must return one
    sequence of values per new column.
    """
    new_fields = StructType.fromDDL(columns_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    column_names = [name.lower() for name in df.columns]
    text_index, *other_indices = [column_names.index(name) for name in input_cols]
    passthrough_indices = [
        index for index, name in enumerate(column_names) if name not in new_fields.names
    ]
    fields = [*(df.schema[index] for index in passthrough_indices), *new_fields]
    # Use positional column names inside the task, so no name is ambiguous or parsed as a nested field path.
    schema = StructType(
        [StructField(f"_{index}", field.dataType) for index, field in enumerate(fields)]
    )

    def process_partition(batches):
        for batch in split_batches_by_size(batches, text_index, batch_bytes):
            values = func(
                to_bytes_list(batch[text_index]),
                *(batch[index] for index in other_indices),
            )
            new_arrays = [
                pa.array(column, arrow_type)
                for column, arrow_type in zip(values, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[index] for index in passthrough_indices), *new_arrays],
                names=schema.names,
            )

    positional_df = df.toDF(*(f"_{index}" for index in range(len(column_names))))
    return map_batches(positional_df, process_partition, schema).toDF(
        *(field.name for field in fields)
    )


def sum_over_texts(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, list[bytes]], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate all texts into an array of fixed ``shape``, which ``accumulate`` updates in place for each batch.

    Each task computes a partial sum. These are merged slice by slice in a shuffle, so the driver collects one array.
    """
    schema = "start long, values binary"

    def to_record_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if slices:
            values = [chunk.astype(dtype).tobytes() for chunk in slices.values()]
            yield pa.record_batch({"start": list(slices), "values": values})

    def sum_partition(batches):
        total = np.zeros(shape, dtype)
        for batch in split_batches_by_size(batches, 0):
            accumulate(total, to_bytes_list(batch[0]))
        slices = {
            start: total.ravel()[start : start + _SLICE_VALUES]
            for start in range(0, total.size, _SLICE_VALUES)
        }
        return to_record_batches(
            {start: chunk for start, chunk in slices.items() if chunk.any()}
        )

    def merge_partial_sums(batches):
        sums = defaultdict(np.float64)
        for batch in split_batches_by_size(batches, "values"):
            for start, values in zip(
                batch["start"].to_pylist(), to_bytes_list(batch["values"])
            ):
                sums[start] += np.frombuffer(values, dtype)
        return to_record_batches(sums)

    partial_sums = map_batches(docs.select("text"), sum_partition, schema)
    result = np.zeros(shape, dtype)
    for start, values in map_batches(
        partial_sums.repartition("start"), merge_partial_sums, schema
    ).collect():
        result.ravel()[start : start + _SLICE_VALUES] = np.frombuffer(values, dtype)
    return result
