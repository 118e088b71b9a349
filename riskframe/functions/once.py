"""Evaluate an expensive struct expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields_once(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of struct ``fields`` as columns, computing it once per row.

    When a later filter tests a column derived from an aliased expression,
    the optimizer pushes the filter down by copying the expression into it, so
    a parse would run once for the filter and again for every reference.  A
    generator is a boundary filters on its output are not pushed through:
    ``inline`` over a one-element array yields the struct's fields as columns
    of the same row, evaluated once, inside the same code-generated stage.
    """
    return df.select("*", F.inline(F.array(fields)))
