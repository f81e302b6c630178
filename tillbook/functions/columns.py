"""Column expressions that enable or prevent predicate pushdown."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def evaluate_once(**columns: Column) -> Column:
    """Wrap the named columns in a generator so each is evaluated only once per row.

    When Spark pushes down a filter on an ordinary derived column, it inlines the column's
    expression at every reference. For text parsing, that multiplies the cost several times over.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
