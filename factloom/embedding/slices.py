"""Task functions for model-parallel training, where each task holds a *slice*: a few dimensions of every vector.

The score must be a sum over dimensions. A slice then only needs the active-pair mask from the others, so no vectors
are shuffled. Its state streams through a task in chunks, preceded by the parcels needed to process it.
*Judges* are the reducer tasks that sum the slices' partial scores and compute the mask.

=========  ======================================  ==============================================
role       ids                                     vals
=========  ======================================  ==============================================
SLICE      sorted ids                              their values in slice number ``batch_no``
PAIRS      split ``asker`` of a batch, compressed
PLACES     batch pairs as row indices into VALUES
VALUES     ids referenced by a batch               their values in this slice
TERMS                                              partial score differences from slice ``asker``
ACTIVE     active-pair mask of reducer ``asker``
=========  ======================================  ==============================================
"""

import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from operator import attrgetter
from tempfile import SpooledTemporaryFile

import numpy as np

from factloom.embedding.models import PackedLayout
from factloom.embedding.objective import MarginLoss
from factloom.embedding.optimizers import GradientDescent
from factloom.embedding.parcels import LOSS, PAIRS, STATE, VALUES, KeyedParcels, Parcel
from factloom.operators.dictionaries import ENTITY, KINDS

SLICE, PLACES, TERMS, ACTIVE = range(LOSS + 1, LOSS + 5)

_IDS_PER_CHUNK = 1 << 14
_VALUES_PER_PASS = 1 << 14
_WAITING_BYTES = 16 << 20
_EMPTY_IDS = np.empty(0, np.int64)


def _compress_pairs(pairs: np.ndarray) -> np.ndarray:
    """Compress pairs to a byte array, sorting them first so the result is independent of input order."""
    h, t, nh, nt, r = pairs.T
    columns = np.stack([h, t, nh ^ h, nt ^ t, r]).take(
        np.lexsort((nt, nh, t, h, r, nh == h)), axis=1
    )
    columns[0] = np.diff(columns[0], prepend=0)
    return np.frombuffer(
        zlib.compress(columns.view(np.uint8).reshape(-1, 8).T.tobytes(), 1), np.uint8
    )


def _decompress_pairs(compressed: np.ndarray) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(8, -1)
    head_deltas, t, head_xor, tail_xor, r = (
        byte_planes.T.copy().view(np.int64).reshape(5, -1)
    )
    h = head_deltas.cumsum()
    return np.column_stack([h, t, head_xor ^ h, tail_xor ^ t, r])


def _sort_by_requester(parcels: Iterable[Parcel]) -> list[Parcel]:
    return sorted(parcels, key=attrgetter("asker"))


def _find_matching_indices(
    sorted_ids: np.ndarray, chunk: Parcel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``sorted_ids`` and into ``chunk`` of the ids present in both."""
    indices = np.searchsorted(sorted_ids, chunk.ids)
    rows = np.flatnonzero(sorted_ids.take(indices, mode="clip") == chunk.ids)
    return indices[rows], rows


def _concat_chunks(pieces: Sequence[Parcel]) -> Parcel:
    ids = np.concatenate([chunk.ids for chunk in pieces])
    return pieces[0]._replace(
        ids=ids, vals=np.concatenate([chunk.vals for chunk in pieces], dtype=np.float64)
    )


class SliceTasks:
    """Task functions for a model split into ``tasks`` slices. Up to ``judges`` reducers sum each batch's scores."""

    def __init__(
        self, objective: MarginLoss, optimizer: GradientDescent, tasks: int, judges: int
    ):
        self.objective = objective
        self._optimizer = optimizer
        self.tasks = tasks
        self.judges = judges
        self._width = PackedLayout(objective.parameters, ENTITY).width

    def _columns(self, task: int) -> slice:
        return slice(
            self._width * task // self.tasks, self._width * (task + 1) // self.tasks
        )

    def _own_loss(self, task: int) -> tuple[MarginLoss, int]:
        """Return the loss for one slice, which treats every pair as active, and the number of pairs per pass."""
        columns = self._columns(task)
        model = self.objective.model
        specs = tuple(
            spec._replace(shape=(columns.stop - columns.start,))
            for spec in model.parameters
        )
        return MarginLoss(model._replace(parameters=specs), slack=math.inf), -(
            -_VALUES_PER_PASS // specs[0].length
        )

    def send_home(self, parcel: Parcel) -> KeyedParcels:
        """Split full vectors into one slice per task. Saved slices and losses are routed unchanged."""
        if parcel.role != STATE:
            yield parcel.batch_no % self.tasks, parcel
            return
        for task in range(self.tasks):
            yield task, Parcel(
                SLICE,
                parcel.owner,
                task,
                parcel.ids,
                parcel.vals[:, self._columns(task)],
            ).narrowed()

    def request(self, batch_no: int, share: int, ids: Sequence[int]) -> KeyedParcels:
        """Compress one split of a batch's pairs and replicate it to every slice."""
        pairs = Parcel(
            PAIRS,
            0,
            batch_no,
            _compress_pairs(np.array(ids, np.int64).reshape(-1, 5)),
            asker=share,
        )
        return ((task, pairs) for task in range(self.tasks))

    def settle(self, task: int, parcels: KeyedParcels) -> KeyedParcels:
        """Initialize a task: merge its state into larger sorted chunks and pass through all other parcels."""
        buffers = defaultdict(list)

        def flush_buffer(owner: int) -> Parcel:
            merged = _concat_chunks(buffers.pop(owner))
            return merged.take(np.argsort(merged.ids))

        for _, parcel in parcels:
            if parcel.role != SLICE:
                yield task, parcel
                continue
            buffers[parcel.owner].append(parcel)
            if sum(len(chunk.ids) for chunk in buffers[parcel.owner]) >= _IDS_PER_CHUNK:
                yield task, flush_buffer(parcel.owner)
        yield from ((task, flush_buffer(owner)) for owner in list(buffers))

    def _named(
        self, task: int, parcels: Iterable[Parcel], batch_no: int
    ) -> list[Parcel]:
        """Build a batch's ``PLACES`` and ``VALUES`` parcels. Pairs must precede state in ``parcels``."""
        splits = []
        value_parcels = []
        columns = self._columns(task)
        for parcel in parcels:
            if parcel.role == PAIRS and parcel.batch_no == batch_no:
                splits.append(parcel)
            elif parcel.role == SLICE and splits:
                if not value_parcels:
                    pairs = np.vstack(
                        [
                            _decompress_pairs(split.ids)
                            for split in _sort_by_requester(splits)
                        ]
                    )
                    for owner, id_columns in enumerate((pairs[:, :4], pairs[:, 4:])):
                        ids, indices = np.unique(id_columns, return_inverse=True)
                        id_columns[:] = indices.reshape(id_columns.shape)
                        values = np.empty((len(ids), columns.stop - columns.start))
                        value_parcels.append(
                            Parcel(VALUES, owner, batch_no, ids, values)
                        )
                    missing_count = sum(
                        len(value_parcel.ids) for value_parcel in value_parcels
                    )
                indices, rows = _find_matching_indices(
                    value_parcels[parcel.owner].ids, parcel
                )
                value_parcels[parcel.owner].vals[indices] = parcel.vals.take(
                    rows, axis=0
                )
                missing_count -= len(rows)
        if not splits:
            return []
        if not value_parcels or missing_count > 0:
            raise ValueError("a pair names an id that has no usable parameters")
        return [
            Parcel(PLACES, 0, batch_no, pairs.astype(np.int32)),
            *value_parcels[0].pieces(),
            *value_parcels[1].pieces(),
        ]

    def look_up(self, task: int, parcels: KeyedParcels, batch_no: int) -> KeyedParcels:
        """Prepend a batch's ``PLACES`` and ``VALUES`` to the task's parcels, spilling large inputs to disk."""
        with SpooledTemporaryFile(_WAITING_BYTES) as spool_file:

            def spool(parcel: Parcel) -> Parcel:
                pickle.dump(parcel, spool_file, pickle.HIGHEST_PROTOCOL)
                return parcel

            yield from (
                (task, result)
                for result in self._named(
                    task, (spool(p) for _, p in parcels), batch_no
                )
            )
            end = spool_file.tell()
            spool_file.seek(0)
            while spool_file.tell() < end:
                yield task, pickle.load(spool_file)

    def score(self, task: int, parcels: KeyedParcels) -> KeyedParcels:
        """Send the reducers this slice's contribution to each pair's ``positive - negative`` score difference."""
        groups = defaultdict(list)
        for _, parcel in parcels:
            if parcel.role in (PLACES, VALUES):
                groups[parcel[:2]].append(parcel)
        for _, _, batch_no, pairs, *_ in groups[PLACES, 0]:
            (loss, pairs_per_pass), terms = self._own_loss(task), np.empty(len(pairs))
            entity_layout, relation_layout = (
                PackedLayout(loss.parameters, owner) for owner in KINDS
            )
            entities, relations = (
                _concat_chunks(groups.pop((VALUES, owner))).vals for owner in (0, 1)
            )
            for start in range(0, len(pairs), pairs_per_pass):
                *entity_rows, relation_rows = pairs[start : start + pairs_per_pass].T
                h, t, nh, nt = (
                    entity_layout.unpack(entities.take(rows, axis=0))
                    for rows in entity_rows
                )
                r = relation_layout.unpack(relations.take(relation_rows, axis=0))
                terms[start : start + pairs_per_pass] = loss.model.score(
                    h, r, t
                ) - loss.model.score(nh, r, nt)
            # Round up to a multiple of 8 so that the reducers' bitmasks are byte-aligned.
            pairs_per_reducer = 8 * math.ceil(len(pairs) / self.judges / 8)
            for reducer, start in enumerate(range(0, len(pairs), pairs_per_reducer)):
                yield reducer, Parcel(
                    TERMS,
                    0,
                    batch_no,
                    _EMPTY_IDS,
                    terms[start : start + pairs_per_reducer],
                    task,
                )

    def judge(self, reducer: int, parcels: KeyedParcels) -> KeyedParcels:
        """Sum the partial scores of this reducer's pairs, send every slice the active-pair mask, and emit the loss."""
        if partials := _sort_by_requester(parcel for _, parcel in parcels):
            terms = sum(partial.vals for partial in partials) + self.objective.margin
            batch_no = partials[0].batch_no
            active_mask = Parcel(
                ACTIVE,
                0,
                batch_no,
                np.packbits(terms >= -self.objective.slack),
                asker=reducer,
            )
            yield from ((task, active_mask) for task in range(self.tasks))
            yield reducer, Parcel(
                LOSS,
                0,
                batch_no,
                np.array([len(terms)]),
                np.array([[np.maximum(terms, 0).sum()]]),
            )

    def _gradients(
        self, task: int, groups: dict[tuple[int, int], list[Parcel]]
    ) -> list[Parcel]:
        (pair_indices,), (loss, pairs_per_pass) = groups.pop(
            (PLACES, 0)
        ), self._own_loss(task)
        bitmask = np.concatenate(
            [mask.ids for mask in _sort_by_requester(groups.pop((ACTIVE, 0)))]
        )
        active_pairs = pair_indices.ids[
            np.unpackbits(bitmask, count=len(pair_indices.ids)).view(bool)
        ]
        entities, relations = (
            _concat_chunks(groups.pop((VALUES, owner))) for owner in (0, 1)
        )
        result = loss.differentiate(
            entities.vals, relations.vals, active_pairs.astype(np.int64), pairs_per_pass
        )
        return [
            entities._replace(vals=result.of_entities),
            relations._replace(vals=result.of_relations),
        ]

    def update(
        self, task: int, parcels: KeyedParcels, step: int, batch_no: int
    ) -> KeyedParcels:
        """Apply one optimizer step to this slice and emit the task's updated parcels.

        The ``ACTIVE``, ``PLACES`` and ``VALUES`` parcels must precede the task's existing state in ``parcels``.
        """
        groups, gradients = defaultdict(list), []
        for _, parcel in parcels:
            if parcel.role in (ACTIVE, PLACES, VALUES):
                groups[parcel[:2]].append(parcel)
                continue
            if parcel.role == SLICE and (groups or gradients):
                gradients = gradients or self._gradients(task, groups)
                indices, rows = _find_matching_indices(
                    gradients[parcel.owner].ids, parcel
                )
                self._optimizer.update(
                    parcel.vals,
                    rows,
                    gradients[parcel.owner].vals.take(indices, axis=0),
                    step,
                )
            if parcel.role != PAIRS or parcel.batch_no != batch_no:
                yield task, parcel

    def put_together(self, task: int, parcels: KeyedParcels) -> KeyedParcels:
        """Reassemble full vectors from their slices. All slices of each id must be present."""
        chunks_by_owner = defaultdict(list)
        for _, parcel in parcels:
            if parcel.role == SLICE:
                chunks_by_owner[parcel.owner].append(parcel)
            else:
                yield task, parcel
        for owner, chunks in chunks_by_owner.items():
            ids = np.sort(
                np.concatenate([chunk.ids for chunk in chunks if chunk.batch_no == 0])
            )
            vals = np.empty((len(ids), self._width))
            for chunk in chunks:
                vals[np.searchsorted(ids, chunk.ids), self._columns(chunk.batch_no)] = (
                    chunk.vals
                )
            yield task, Parcel(STATE, owner, 0, ids, vals)
