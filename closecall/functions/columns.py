"""Helpers for referencing, sorting and reusing column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def ascending(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row however often ``func`` references it.

    Spark inlines an expression into every branch and filter that references it, which is expensive
    when the expression parses a document.
    """
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its result instead of recomputing it."""
    return df.withColumn(name, F.explode(F.array(expr)))
