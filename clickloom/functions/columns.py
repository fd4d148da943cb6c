"""Shared helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode_outer,
    get,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

ColumnOrName = Column | str

_MAX_ARRAY_LENGTH = 100_000


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def one_if(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return is_true(condition).cast("bigint")


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division without precision loss over the full 64-bit range."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return get(transform(array(value), func), 0)


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, using a single-row generator to evaluate it only once per row.

    Catalyst inlines an expression into each filter it pushes through a projection, which would
    run a parser several times per row. The generator blocks this predicate pushdown.
    """
    return rows.withColumn(name, value).withColumn(name, explode_outer(array(name)))


def repeat_rows(rows: DataFrame, count: Column, name: str) -> DataFrame:
    """Repeat each row ``count`` times, indexed from 0 in ``name``. Chunking limits array size."""
    chunk_starts = sequence(lit(0), count - 1, lit(_MAX_ARRAY_LENGTH))
    row_indices = sequence(name, least(col(name) + _MAX_ARRAY_LENGTH - 1, count - 1))
    chunked_df = rows.withColumn(name, explode_outer(chunk_starts))
    return chunked_df.withColumn(name, explode_outer(row_indices))
