"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_computed_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is not recomputed by filters on it, including those inferred from joins.

    Catalyst inlines a projected expression into every filter during predicate pushdown, but does
    not inline the output of a generator.
    """
    return df.select("*", explode_outer(array(expr)).alias(output_col))
