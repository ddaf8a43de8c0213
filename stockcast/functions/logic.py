"""Small helpers for composing expressions."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return ~any_of(F.col(name).isNull() for name in names)


def asc_nulls_last(names: Iterable[str]) -> list[Column]:
    """Build the library's standard sort order: ascending, with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal. Unlike ``lit``, this sends any number of values to the JVM in one call."""
    return F.from_json(
        F.lit(json.dumps(values)), f"array<{element_type.simpleString()}>"
    )


def pushdown_barrier(**columns: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse expensive columns instead of recomputing them."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
