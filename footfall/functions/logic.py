"""Boolean and arithmetic expressions with explicit null handling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, transform, try_divide, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` only once even if `body` reuses it."""
    return transform(array(value), body)[0]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return when(denominator > 0, try_divide(numerator, denominator))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(column), lit(0))
