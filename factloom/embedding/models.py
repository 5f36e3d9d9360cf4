"""Embedding models, each defined by its parameters and a scoring function. Lower scores mean more plausible triples.

``score(head, relation, tail)`` scores a batch of triples that share a relation. Each argument maps parameter names to
arrays. The ``head`` and ``tail`` arrays have one row per triple; the ``relation`` arrays have their declared shape.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from factloom.functions.vectors import MIN_SQUARED_LENGTH
from factloom.operators.dictionaries import ENTITY, RELATION

DIMENSION = 100

Arrays = Mapping[str, np.ndarray]


class Parameter(NamedTuple):
    """Specification of a trainable array stored per entity or per relation, depending on ``owner``."""

    name: str
    owner: str
    shape: tuple[int, ...]

    @property
    def length(self) -> int:
        return math.prod(self.shape)


class Model(NamedTuple):
    """Model parameters (at least one per owner) and scoring function. See ``derivatives`` for supported operations.

    ``rowwise`` indicates that ``score`` also accepts ``relation`` arrays with one row per triple, so training
    does not need a separate call for each relation. Checkpoints record ``name`` and ``norm``.

    ``separable`` indicates a rowwise score that uses one vector per owner and sums the same function over all
    dimensions. Training can then partition the dimensions across tasks.
    """

    parameters: tuple[Parameter, ...]
    score: Callable[[Arrays, Arrays, Arrays], np.ndarray]
    rowwise: bool = False
    name: str = "custom"
    norm: str | None = None
    separable: bool = False


def get_distinct_parameters(models: Iterable[Model]) -> tuple[Parameter, ...]:
    """Return the deduplicated parameters of ``models``, preserving order."""
    return tuple(dict.fromkeys(spec for model in models for spec in model.parameters))


class PackedLayout:
    """Column offsets of a *packed* row, which concatenates all of one owner's flattened parameter arrays."""

    def __init__(self, parameters: Sequence[Parameter], owner: str):
        self.parameters = [spec for spec in parameters if spec.owner == owner]
        self.columns: dict[str, slice] = {}
        self.width = 0
        for spec in self.parameters:
            self.columns[spec.name] = slice(self.width, self.width + spec.length)
            self.width += spec.length

    def unpack(self, packed: np.ndarray) -> dict[str, np.ndarray]:
        """Return a view of each parameter array in a packed row or a matrix of packed rows."""
        batch_shape = packed.shape[:-1]
        return {
            spec.name: packed[..., self.columns[spec.name]].reshape(
                batch_shape + spec.shape
            )
            for spec in self.parameters
        }


def standard_parameters(dimension: int = DIMENSION) -> tuple[Parameter, ...]:
    """Return all parameters used by the four built-in models."""
    vector_shape = (dimension,)
    return (
        Parameter("entity", ENTITY, vector_shape),
        Parameter("entity_transfer", ENTITY, vector_shape),
        Parameter("relation", RELATION, vector_shape),
        Parameter("normal", RELATION, vector_shape),
        Parameter("relation_transfer", RELATION, vector_shape),
        Parameter("matrix", RELATION, (dimension, dimension)),
    )


def _translation(head: Arrays, relation: Arrays, tail: Arrays) -> np.ndarray:
    """Compute the translation residual ``head + relation - tail`` (TransE)."""
    return head["entity"] + relation["relation"] - tail["entity"]


def _hyperplane(head: Arrays, relation: Arrays, tail: Arrays) -> np.ndarray:
    """Compute the translation residual after projecting head and tail onto the relation's hyperplane (TransH)."""
    normal = relation["normal"]
    unit_normal = normal / np.sqrt(
        np.maximum((normal * normal).sum(-1, keepdims=True), MIN_SQUARED_LENGTH)
    )
    diff = head["entity"] - tail["entity"]
    return (
        diff
        - (diff * unit_normal).sum(-1, keepdims=True) * unit_normal
        + relation["relation"]
    )


def _matrix(head: Arrays, relation: Arrays, tail: Arrays) -> np.ndarray:
    """Apply the relation's projection matrix to the whole translation residual, including the relation vector."""
    return _translation(head, relation, tail) @ relation["matrix"].T


def _transfer(head: Arrays, relation: Arrays, tail: Arrays) -> np.ndarray:
    """Compute the translation residual after projecting with the entity and relation transfer vectors (TransD)."""

    def compute_scale(entity: Arrays) -> np.ndarray:
        return (entity["entity"] * entity["entity_transfer"]).sum(-1, keepdims=True)

    return (
        _translation(head, relation, tail)
        + (compute_scale(head) - compute_scale(tail)) * relation["relation_transfer"]
    )


# Maps each built-in model to its residual function and required parameter names.
BUILT_IN = {
    "translation": (_translation, ("entity", "relation")),
    "hyperplane": (_hyperplane, ("entity", "relation", "normal")),
    "matrix": (_matrix, ("entity", "relation", "matrix")),
    "transfer": (
        _transfer,
        ("entity", "entity_transfer", "relation", "relation_transfer"),
    ),
}
# 'l2' is the squared L2 norm: no square root is taken.
NORMS = {"l1": np.absolute, "l2": np.square}


def built_in_model(
    name: str = "translation", norm: str = "l1", dimension: int = DIMENSION
) -> Model:
    """Create one of the ``BUILT_IN`` models using a norm from ``NORMS``."""
    if name not in BUILT_IN or norm not in NORMS:
        raise ValueError(
            f"expected a model among {list(BUILT_IN)} and a norm among {list(NORMS)}"
        )
    (residual_fn, param_names), penalty_fn = BUILT_IN[name], NORMS[norm]
    parameters = tuple(
        spec for spec in standard_parameters(dimension) if spec.name in param_names
    )
    rowwise = "matrix" not in param_names
    separable = residual_fn is _translation
    return Model(
        parameters,
        lambda *arrays: penalty_fn(residual_fn(*arrays)).sum(-1),
        rowwise,
        name,
        norm,
        separable,
    )
