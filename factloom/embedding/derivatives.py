"""Gradients of score functions, so that a model consists of nothing but its parameters and its score.

A score is ordinary numpy code. Given ``Traced`` arrays it computes the same value and remembers the chain
rule on the way. It may use ``+ - * / ** @``, ``abs``, ``.sum``, ``.T`` and the numpy functions in ``RULES``.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

# Per operand of each function: (gradient of the result, result, *operands) -> gradient of that operand.
GRADIENT_RULES = {
    np.add: (lambda g, out, a, b: g, lambda g, out, a, b: g),
    np.subtract: (lambda g, out, a, b: g, lambda g, out, a, b: -g),
    np.multiply: (lambda g, out, a, b: g * b, lambda g, out, a, b: g * a),
    np.divide: (lambda g, out, a, b: g / b, lambda g, out, a, b: -g * out / b),
    np.power: (
        lambda g, out, a, b: g * b * a ** (b - 1),
        lambda g, out, a, b: g * out * np.log(a),
    ),
    np.maximum: (lambda g, out, a, b: g * (a >= b), lambda g, out, a, b: g * (a < b)),
    np.minimum: (lambda g, out, a, b: g * (a <= b), lambda g, out, a, b: g * (a > b)),
    np.matmul: (
        lambda g, out, a, b: g @ b.T if b.ndim == 2 else np.multiply.outer(g, b),
        lambda g, out, a, b: a.T @ g if a.ndim == 2 else np.multiply.outer(a, g),
    ),
    np.negative: (lambda g, out, a: -g,),
    np.absolute: (lambda g, out, a: g * np.sign(a),),
    np.square: (lambda g, out, a: 2 * g * a,),
    np.sqrt: (lambda g, out, a: g / (2 * out),),
    np.exp: (lambda g, out, a: g * out,),
    np.log: (lambda g, out, a: g / a,),
    np.tanh: (lambda g, out, a: g * (1 - out * out),),
    np.sin: (lambda g, out, a: g * np.cos(a),),
    np.cos: (lambda g, out, a: -g * np.sin(a),),
}


class Traced(np.lib.mixins.NDArrayOperatorsMixin):
    """An array with the arrays it was computed from, each with the function that passes a gradient back to it."""

    def __init__(
        self, value: np.ndarray, sources: Sequence[tuple["Traced", Callable]] = ()
    ):
        self.value = value
        self.sources = sources
        self.depth = 1 + max((source.depth for source, _ in sources), default=0)

    def __array_ufunc__(
        self, function: np.ufunc, method: str, *operands, **options
    ) -> "Traced":
        if method != "__call__" or options or function not in GRADIENT_RULES:
            raise TypeError(
                f"a score cannot use numpy.{function.__name__} in this way: its gradient is unknown"
            )
        values = [
            operand.value if isinstance(operand, Traced) else operand
            for operand in operands
        ]
        result = function(*values)

        def pass_back(rule: Callable, gradient: np.ndarray) -> np.ndarray:
            return rule(gradient, result, *values)

        sources = [
            (operand, partial(pass_back, rule))
            for operand, rule in zip(operands, GRADIENT_RULES[function])
            if isinstance(operand, Traced)
        ]
        return Traced(result, sources)

    def sum(self, axis: int = -1, keepdims: bool = False) -> "Traced":
        """The sum along one axis."""

        def pass_back(gradient: np.ndarray) -> np.ndarray:
            return np.broadcast_to(
                gradient if keepdims else np.expand_dims(gradient, axis),
                self.value.shape,
            )

        return Traced(self.value.sum(axis, keepdims=keepdims), [(self, pass_back)])

    @property
    def T(self) -> "Traced":
        return Traced(self.value.T, [(self, np.transpose)])

    def gradients(self, weights: np.ndarray) -> Callable[["Traced"], np.ndarray]:
        """A function that gives the gradient of ``sum(weights * self)`` with respect to any traced array."""
        found = {id(self): weights}
        waiting = [self]
        while waiting:
            waiting.sort(key=lambda traced: traced.depth)
            deepest = waiting.pop()
            for source, pass_back in deepest.sources:
                gradient = _unbroadcast(
                    pass_back(found[id(deepest)]), np.shape(source.value)
                )
                if id(source) in found:
                    gradient = gradient + found[id(source)]
                else:
                    waiting.append(source)
                found[id(source)] = gradient
        return lambda traced: (
            found[id(traced)] if id(traced) in found else np.zeros_like(traced.value)
        )


def _unbroadcast(gradient: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Sum a gradient over the axes along which numpy repeated an operand of the given shape."""
    if gradient.shape == shape:
        return gradient
    padded = (1,) * (gradient.ndim - len(shape)) + shape
    return gradient.sum(
        tuple(axis for axis, size in enumerate(padded) if size == 1)
    ).reshape(shape)
