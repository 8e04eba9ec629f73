"""Helper expressions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, flatten, lit, sequence, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count <= 0``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def flat_map(values: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element and flatten the resulting arrays."""
    return flatten(transform(values, lambda value: func(value)))


def slice_array(col_name: str, start: Column, length: Column | int) -> Column:
    """Return ``length`` elements of an array column, beginning at the 0-based index ``start``.

    Inside a lambda, Spark's built-in ``slice`` copies the whole array per call, which is quadratic.
    """
    return transform(indices(lit(length)), lambda offset: col(col_name)[start + offset])
