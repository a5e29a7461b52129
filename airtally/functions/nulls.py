"""Null-handling helpers shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names))


def coalesce_zero(col: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(col, F.lit(0))


def sum_or_zero(col: Column | str) -> Column:
    """Sum a group's values, returning 0 if all of them are null."""
    return coalesce_zero(F.sum(col))
