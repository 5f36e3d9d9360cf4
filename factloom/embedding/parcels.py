"""Task functions for a training step. ``descent`` describes the step and orchestrates these functions.

Tasks store and exchange *parcels*: messages containing a block of ids with one row of values each. ``owner`` is 0 for
entities and 1 for relations. State is hash-partitioned by id into *shards*, one per task.

=========  ======================================  ==============================================
role       ids                                     vals
=========  ======================================  ==============================================
STATE      ids in a task's shard                   packed values and optimizer moments
PAIRS      ``h, t, nh, nt, r`` for each pair
REQUEST    ids requested by task ``asker``
VALUES     the requested ids                       packed values
PARTIAL    relation ids                            gradients sent for partial aggregation
GRADIENT   ids                                     gradients sent to the shard of each id
LOSS       the number of pairs                     loss per model
=========  ======================================  ==============================================
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factloom.embedding.arrays import (
    scatter_add_rows,
    group_indices_by_key,
    to_list_array,
    to_matrix,
)
from factloom.embedding.models import PackedLayout
from factloom.embedding.objective import Objective
from factloom.embedding.optimizers import Optimizer
from factloom.operators.dictionaries import KINDS

STATE, PAIRS, REQUEST, VALUES, PARTIAL, GRADIENT, LOSS = range(7)
STORED_SCHEMA = "role int, owner int, batch_no int, ids binary, vals binary"
UNPACKED_SCHEMA = "batch_no int, id long, vals array<double>"
# Every task may reference the same relations, so above this task count their gradients are aggregated in two stages.
MAX_DIRECT_SENDERS = 64

_CHUNK_BYTES = 1 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Parcel(NamedTuple):
    role: int
    owner: int
    batch_no: int
    ids: np.ndarray
    vals: np.ndarray | None = None
    asker: int = 0

    def take(self, rows: np.ndarray | slice) -> "Parcel":
        return self._replace(
            ids=self.ids[rows], vals=None if self.vals is None else self.vals[rows]
        )

    def narrowed(self) -> "Parcel":
        """Downcast ``vals`` to the smallest lossless dtype to reduce shuffle size."""
        if self.vals is not None:
            with np.errstate(invalid="ignore", over="ignore"):
                for dtype in (np.int8, np.int16, np.float32):
                    if all(
                        (values.astype(dtype) == values).all()
                        for values in (self.vals[:1], self.vals)
                    ):
                        return self._replace(vals=self.vals.astype(dtype))
        return self

    def pieces(self) -> Iterator["Parcel"]:
        """Split the parcel by row into chunks of bounded size."""
        chunk_size = max(1, _CHUNK_BYTES // (8 * self.vals.shape[1]))
        return (
            self.take(slice(start, start + chunk_size))
            for start in range(0, len(self.ids), chunk_size)
        )


KeyedParcels = Iterable[tuple[int, Parcel]]


def to_stored_rows(parcel: Parcel) -> Iterator[tuple]:
    """Serialize a parcel to ``STORED_SCHEMA`` rows. Values are stored as doubles even if they were downcast."""
    for chunk in parcel.pieces():
        yield *chunk[:3], chunk.ids.tobytes(), chunk.vals.astype(
            np.float64, copy=False
        ).tobytes()


def from_stored_row(
    role: int, owner: int, batch_no: int, ids: bytes, vals: bytes
) -> Parcel:
    """Deserialize a parcel from a ``STORED_SCHEMA`` row."""
    return Parcel(
        role,
        owner,
        batch_no,
        np.frombuffer(ids, np.int64),
        np.frombuffer(vals).reshape(len(ids) // 8, -1),
    )


def pack_state(
    batches: Iterable[pa.RecordBatch], owner: int
) -> Iterator[pa.RecordBatch]:
    """Convert ``id, vals`` rows to ``STORED_SCHEMA`` rows, upcasting and copying one chunk at a time."""
    types = [pa.int32()] * 3 + [pa.binary()] * 2
    for batch in filter(len, batches):
        list_array = batch["vals"]
        vals = to_matrix(
            list_array, len(list_array[0]), list_array.type.value_type.to_pandas_dtype()
        )
        for row in to_stored_rows(
            Parcel(STATE, owner, 0, batch["id"].to_numpy(), vals)
        ):
            yield pa.record_batch(
                list(map(pa.array, zip(row), types)), names=Parcel._fields[:5]
            )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``STORED_SCHEMA`` rows into ``UNPACKED_SCHEMA`` rows, one per id."""
    for batch in batches:
        for parcel in (from_stored_row(**row) for row in batch.to_pylist()):
            batch_no = np.full(len(parcel.ids), parcel.batch_no, np.int32)
            yield pa.record_batch(
                {
                    "batch_no": batch_no,
                    "id": parcel.ids,
                    "vals": to_list_array(parcel.vals),
                }
            )


def _positions(sorted_ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_ids, lookup_ids)
    if (indices == len(sorted_ids)).any() or (sorted_ids[indices] != lookup_ids).any():
        raise ValueError("a pair names an id that has no usable parameters")
    return indices


def _find_chunk_slice(sorted_ids: np.ndarray, chunk: Parcel) -> slice:
    """Return the slice of ``sorted_ids`` within a state chunk's id range. The chunk's ids must be sorted."""
    return slice(
        np.searchsorted(sorted_ids, chunk.ids[0]),
        np.searchsorted(sorted_ids, chunk.ids[-1], "right"),
    )


def _group_parcels(parcels: KeyedParcels) -> dict[tuple[int, int, int], list[Parcel]]:
    """Group parcels by role, owner and batch number."""
    groups = defaultdict(list)
    for _, parcel in parcels:
        groups[parcel[:3]].append(parcel)
    return groups


def _sum_by_id(parcels: Sequence[Parcel], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum the parcels' rows by id, returning the sorted distinct ids and a new matrix of sums."""
    all_ids = np.concatenate(
        [np.empty(0, np.int64), *(parcel.ids for parcel in parcels)]
    )
    ids, first_indices, inverse = np.unique(
        all_ids, return_index=True, return_inverse=True
    )
    sums = np.empty((len(ids), width))
    is_duplicate = first_indices[inverse] != np.arange(len(all_ids))
    start = 0
    for parcel in parcels:
        rows = inverse[start : start + len(parcel.ids)]
        duplicate_mask = is_duplicate[start : start + len(parcel.ids)]
        if duplicate_mask.any():
            sums[rows[~duplicate_mask]] = parcel.vals[~duplicate_mask]
            scatter_add_rows(
                sums,
                rows[duplicate_mask],
                parcel.vals[duplicate_mask].astype(np.float64, copy=False),
            )
        else:
            sums[rows] = parcel.vals
        start += len(rows)
    return ids, sums


class StepTasks:
    """Task functions for training with the given objective and optimizer across ``tasks`` shards."""

    def __init__(self, objective: Objective, optimizer: Optimizer, tasks: int):
        self.objective = objective
        self._optimizer = optimizer
        self.tasks = tasks
        self.sums_twice = tasks > MAX_DIRECT_SENDERS
        self._widths = [
            PackedLayout(objective.parameters, owner).width for owner in KINDS
        ]

    def send_home(
        self, parcel: Parcel, offset: int = 0, rows: np.ndarray | None = None
    ) -> KeyedParcels:
        """Hash-partition a parcel, or its selected ``rows``, by id. Hashing avoids skew from regularly spaced ids."""
        rows = np.arange(len(parcel.ids)) if rows is None else rows
        shard_ids = (
            parcel.ids[rows].astype(np.uint64) * _GOLDEN_RATIO >> 32
        ) * self.tasks >> 32
        for group in group_indices_by_key(shard_ids):
            yield (int(shard_ids[group[0]]) + offset) % self.tasks, parcel.take(
                rows[group]
            ).narrowed()

    def request(self, batch_no: int, task: int, ids: Sequence[int]) -> KeyedParcels:
        """Emit a task's pairs for a batch, and deduplicated requests for the ids they reference."""
        pairs = np.array(ids, np.int64).reshape(-1, 5)
        yield task, Parcel(PAIRS, 0, batch_no, pairs)
        for owner, referenced_ids in enumerate((pairs[:, :4], pairs[:, 4])):
            yield from self.send_home(
                Parcel(REQUEST, owner, batch_no, np.unique(referenced_ids), asker=task)
            )

    def settle(self, task: int, parcels: KeyedParcels) -> KeyedParcels:
        """Initialize a shard: emit its state in chunks sorted by id, then pass through all other parcels."""
        groups = _group_parcels(parcels)
        for owner, width in enumerate(self._widths):
            ids, state = _sum_by_id(
                groups.pop((STATE, owner, 0), []),
                width * (1 + len(self._optimizer.moments)),
            )
            yield from (
                (task, chunk) for chunk in Parcel(STATE, owner, 0, ids, state).pieces()
            )
        yield from ((task, parcel) for group in groups.values() for parcel in group)

    def update(
        self, task: int, parcels: KeyedParcels, step: int, batch_no: int
    ) -> KeyedParcels:
        """Apply the gradients of ``batch_no`` as optimizer step ``step`` and emit the updated shard contents."""
        groups = _group_parcels(parcels)
        for owner, width in enumerate(self._widths):
            gradient_ids, gradient = _sum_by_id(
                groups.pop((GRADIENT, owner, batch_no), []), width
            )
            for chunk in groups[STATE, owner, 0]:
                span = _find_chunk_slice(gradient_ids, chunk)
                self._optimizer.update(
                    chunk.vals,
                    _positions(chunk.ids, gradient_ids[span]),
                    gradient[span],
                    step,
                )
                yield task, chunk
        for (role, _, group_batch_no), group in groups.items():
            if role == LOSS or (
                role in (PAIRS, REQUEST) and group_batch_no != batch_no
            ):
                yield from ((task, parcel) for parcel in group)

    def serve(
        self, task: int, parcels: KeyedParcels, batches: Collection[int]
    ) -> KeyedParcels:
        """Serve parameter requests for ``batches`` from this shard, and emit the task's pairs for those batches."""
        groups = _group_parcels(parcels)
        yield from (
            (task, pairs)
            for batch_no in batches
            for pairs in groups[PAIRS, 0, batch_no]
        )
        for owner, width in enumerate(self._widths):
            requests = [
                request
                for batch_no in batches
                for request in groups[REQUEST, owner, batch_no]
            ]
            lookup_ids = np.unique(
                np.concatenate(
                    [np.empty(0, np.int64), *(request.ids for request in requests)]
                )
            )
            chunks = (
                chunk._replace(vals=chunk.vals[:, :width])
                for chunk in groups.pop((STATE, owner, 0), [])
            )
            ids, values = _sum_by_id(
                [
                    c.take(
                        _positions(c.ids, lookup_ids[_find_chunk_slice(lookup_ids, c)])
                    )
                    for c in chunks
                ],
                width,
            )
            for request in requests:
                yield request.asker, request._replace(
                    role=VALUES, vals=values[_positions(ids, request.ids)]
                ).narrowed()

    def differentiate(self, task: int, parcels: KeyedParcels) -> KeyedParcels:
        """Compute the loss for the task's pairs and one gradient per id referenced by an active pair."""
        groups = _group_parcels(parcels)
        for _, _, batch_no, pairs, *_ in [
            group[0] for (role, _, _), group in groups.items() if role == PAIRS
        ]:
            entity_ids, entities = _sum_by_id(
                groups.pop((VALUES, 0, batch_no)), self._widths[0]
            )
            relation_ids, relations = _sum_by_id(
                groups.pop((VALUES, 1, batch_no)), self._widths[1]
            )
            rows = np.hstack(
                [
                    _positions(entity_ids, pairs[:, :4]),
                    _positions(relation_ids, pairs[:, 4:]),
                ]
            )
            result = self.objective.differentiate(entities, relations, rows)
            del entities, relations
            entity_grads = Parcel(GRADIENT, 0, batch_no, entity_ids, result.of_entities)
            yield from self.send_home(
                entity_grads, rows=np.unique(rows[result.active, :4])
            )
            role, offset = (
                (PARTIAL, task // math.isqrt(self.tasks))
                if self.sums_twice
                else (GRADIENT, 0)
            )
            relation_grads = Parcel(
                role, 1, batch_no, relation_ids, result.of_relations
            )
            yield from self.send_home(
                relation_grads, offset, np.unique(rows[result.active, 4])
            )
            yield task, Parcel(
                LOSS, 0, batch_no, np.array([len(pairs)]), np.array([result.losses])
            )

    def relay(self, task: int, parcels: KeyedParcels) -> KeyedParcels:
        """Aggregate the partial gradients from a group of tasks and route the sums to their shards."""
        for (_, owner, batch_no), group in _group_parcels(
            item for item in parcels if item[1].role == PARTIAL
        ).items():
            yield from self.send_home(
                Parcel(
                    GRADIENT, owner, batch_no, *_sum_by_id(group, self._widths[owner])
                )
            )

    def total(self, task: int, parcels: KeyedParcels) -> KeyedParcels:
        """Sum the gradients received by this shard, per batch and id."""
        for (_, owner, batch_no), group in _group_parcels(
            item for item in parcels if item[1].role == GRADIENT
        ).items():
            yield task, Parcel(
                GRADIENT, owner, batch_no, *_sum_by_id(group, self._widths[owner])
            )
