"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use the result as a top-level column.

    Predicate pushdown inlines a column's expression into every pushed filter, which repeats costly
    parsing. Wrapping the expression in a generator blocks that pushdown.
    """
    return explode(array(expr))
