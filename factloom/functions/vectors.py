"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    greatest,
    lit,
    size,
    sqrt,
    zip_with,
)

# Squared norms are clamped to this minimum so that a zero vector normalises to zero.
MIN_SQUARED_LENGTH = 1e-12


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Check that an array has exactly ``dimension`` elements, all finite. Never returns null."""
    infinity = lit(float("inf")).cast("float")
    # NaN sorts above infinity, and array_contains returns null for a missing value if and only if an element is null.
    is_finite = (array_min(vector) > -infinity) & (array_max(vector) < infinity)
    return coalesce(
        (size(vector) == dimension) & is_finite & ~array_contains(vector, infinity),
        lit(False),
    )


def cast_to_double(vector: Column) -> Column:
    """Cast the elements of a vector to double."""
    return vector.cast("array<double>")


def filled_vector(value: float, dimension: int) -> Column:
    """Return a float array of size ``dimension`` filled with ``value``."""
    return array_repeat(lit(value).cast("float"), dimension)


def l1_norm(vector: Column) -> Column:
    """Return the L1 norm (sum of absolute values)."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + F.abs(x))


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm (sum of squares)."""
    return aggregate(cast_to_double(vector), lit(0.0), lambda acc, x: acc + x * x)


def unit_vector(vector: Column) -> Column:
    """Scale ``vector`` to unit L2 norm."""
    norm = sqrt(greatest(squared_norm(vector), lit(MIN_SQUARED_LENGTH)))
    # array_repeat evaluates the norm once; inside the lambda it would be recomputed for every element.
    return zip_with(
        vector, array_repeat(norm, size(vector)), lambda x, divisor: x / divisor
    )
