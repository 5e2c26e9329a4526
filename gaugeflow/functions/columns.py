"""Small helpers for working with columns."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null."""
    return all_of(F.isnotnull(column) for column in columns)


def folded(name: ColumnOrName) -> Column:
    """Normalize a name for comparison by trimming and lowercasing it."""
    return F.lower(F.trim(name))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain ``withColumn``, Spark inlines the expression into every filter that references it,
    which reparses a JSON payload for each field tested. Generator output is never inlined, so the
    columns are passed through a single-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, F.inline(F.array(F.struct(*fields))))
