"""Training objectives, evaluated locally on the rows of a single task."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np

from factloom.embedding.arrays import scatter_add_rows, group_indices_by_key
from factloom.embedding.derivatives import Traced
from factloom.embedding.models import Arrays, Model, PackedLayout, Parameter
from factloom.operators.dictionaries import ENTITY, KINDS, RELATION

MARGIN = 1.0
_PAIRS_PER_PASS = 256


class Gradients(NamedTuple):
    """Per-model losses, active-pair mask and packed gradients for a set of pairs."""

    losses: list[float]
    active: np.ndarray
    of_entities: np.ndarray
    of_relations: np.ndarray


class MarginLoss(NamedTuple):
    """Margin ranking loss: the sum of ``max(0, positive - negative + margin)`` over all pairs.

    A pair is *active*, and contributes to the gradient, if ``positive - negative + margin >= -slack``.
    """

    model: Model
    margin: float = MARGIN
    slack: float = 0.0

    model_count = 1

    @property
    def parameters(self) -> tuple[Parameter, ...]:
        return self.model.parameters

    def recipe(self) -> dict[str, Any]:
        """Return the checkpoint metadata for this objective."""
        return {
            "model": self.model.name,
            "norm": self.model.norm,
            "margin": self.margin,
        }

    def _passes(
        self, relation_rows: np.ndarray, chunk_size: int
    ) -> Iterator[np.ndarray]:
        """Yield chunks of pair indices, one per ``score`` call, grouped by relation unless the model is rowwise."""
        for group in (
            [np.arange(len(relation_rows))]
            if self.model.rowwise
            else group_indices_by_key(relation_rows)
        ):
            for start in range(0, len(group), chunk_size):
                yield group[start : start + chunk_size]

    def differentiate(
        self,
        entities: np.ndarray,
        relations: np.ndarray,
        pairs: np.ndarray,
        pairs_per_pass: int = _PAIRS_PER_PASS,
    ) -> Gradients:
        """Compute the loss and gradients for ``pairs``.

        ``pairs`` has columns ``h, t, nh, nt, r``, which are row indices into the packed ``entities`` and ``relations``.
        """
        entity_layout = PackedLayout(self.parameters, ENTITY)
        relation_layout = PackedLayout(self.parameters, RELATION)
        terms = np.empty(len(pairs))
        entity_grads = np.zeros(entities.shape)
        relation_grads = np.zeros(relations.shape)
        for indices in self._passes(pairs[:, 4], pairs_per_pass):
            # Interleave the triples so that each positive is followed by its negative.
            heads, tails, rel_rows = (
                pairs[indices][:, columns].ravel()
                for columns in ([0, 2], [1, 3], [4, 4])
            )
            lookups = (
                (entity_layout, entities, heads, entity_grads),
                (
                    relation_layout,
                    relations,
                    rel_rows if self.model.rowwise else rel_rows[0],
                    relation_grads,
                ),
                (entity_layout, entities, tails, entity_grads),
            )
            inputs = [
                {
                    name: Traced(array)
                    for name, array in layout.unpack(values[rows]).items()
                }
                for layout, values, rows, _ in lookups
            ]
            scores = self.model.score(*inputs)
            terms[indices] = scores.value[0::2] - scores.value[1::2] + self.margin
            grad_fn = scores.gradients(
                np.outer(terms[indices] >= -self.slack, [1.0, -1.0]).ravel()
            )
            for traced_arrays, (_, _, rows, grads) in zip(inputs, lookups):
                packed = np.hstack(
                    [
                        grad_fn(traced).reshape(rows.size, -1)
                        for traced in traced_arrays.values()
                    ]
                )
                scatter_add_rows(grads, np.atleast_1d(rows), packed)
        return Gradients(
            [np.maximum(terms, 0).sum()],
            terms >= -self.slack,
            entity_grads,
            relation_grads,
        )


class SideBySide:
    """Objective that trains several independent models on the same pairs so that they share all shuffles.

    The models' arrays are concatenated into a single parameter per owner. An array named in ``scale_factors`` is
    stored divided by its factor. Adam's step size is independent of gradient scale, so the factor acts as a
    learning rate multiplier for that array.
    """

    def __init__(
        self,
        losses: Sequence[MarginLoss],
        scale_factors: Mapping[str, float] | None = None,
    ):
        self.losses = losses
        self.paces = scale_factors or {}
        self.model_count = len(losses)
        widths = {
            owner: [PackedLayout(loss.parameters, owner).width for loss in losses]
            for owner in KINDS
        }
        self._bounds = {
            owner: np.cumsum([0, *widths[owner]]).tolist() for owner in KINDS
        }
        self.parameters = tuple(
            Parameter(f"{owner}_arrays", owner, (self._bounds[owner][-1],))
            for owner in KINDS
        )

    def recipe(self) -> dict[str, Any]:
        """Return the checkpoint metadata for this objective."""
        return {
            "model": "side by side",
            "members": [loss.recipe() for loss in self.losses],
        }

    def place(self, index: int, spec: Parameter) -> int:
        """Return the start offset of one model's array within its owner's shared parameter."""
        layout = PackedLayout(self.losses[index].parameters, spec.owner)
        return self._bounds[spec.owner][index] + layout.columns[spec.name].start

    def _paced(self, index: int, owner: str, values: np.ndarray) -> np.ndarray:
        specs = PackedLayout(self.losses[index].parameters, owner).parameters
        scales = [self.paces.get(spec.name, 1.0) for spec in specs]
        return (
            values
            if set(scales) == {1.0}
            else values * np.repeat(scales, [spec.length for spec in specs])
        )

    def _own(self, index: int, owner: str, packed: np.ndarray) -> np.ndarray:
        return self._paced(
            index,
            owner,
            packed[..., self._bounds[owner][index] : self._bounds[owner][index + 1]],
        )

    def member(self, index: int) -> Model:
        """Return the model at ``index``, adapted to score with the shared parameters."""
        model = self.losses[index].model
        layouts = {owner: PackedLayout(model.parameters, owner) for owner in KINDS}

        def unpack(owner: str, shared: Arrays) -> Arrays:
            return layouts[owner].unpack(
                self._own(index, owner, shared[f"{owner}_arrays"])
            )

        return Model(
            self.parameters,
            lambda h, r, t: model.score(
                unpack(ENTITY, h), unpack(RELATION, r), unpack(ENTITY, t)
            ),
        )

    def differentiate(
        self, entities: np.ndarray, relations: np.ndarray, pairs: np.ndarray
    ) -> Gradients:
        """Combine ``MarginLoss.differentiate`` across all models. A pair is active if it is active for any model."""
        results = [
            loss.differentiate(
                self._own(index, ENTITY, entities),
                self._own(index, RELATION, relations),
                pairs,
            )
            for index, loss in enumerate(self.losses)
        ]
        losses, active, *all_grads = zip(*results)
        scaled = (
            [self._paced(i, owner, g) for i, g in enumerate(grads)]
            for owner, grads in zip(KINDS, all_grads)
        )
        return Gradients(
            sum(losses, []), np.any(active, axis=0), *map(np.hstack, scaled)
        )


Objective = MarginLoss | SideBySide
