"""Prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap named columns in a single-row generator for `select`, blocking predicate pushdown.

    Catalyst pushes a filter through a plain projection by inlining the projected expressions into each predicate
    that uses them. That re-evaluates them, and can make the generated method too large for the JVM to compile.
    It does not push filters through a generator.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
