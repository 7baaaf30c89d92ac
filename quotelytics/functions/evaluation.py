"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, ensuring that each expensive expression is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter that references it. The
    optimizer cannot do this through a generator, hence the single-element array.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))
