"""Column names that don't clash with those of a caller's table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(name: str, df: DataFrame) -> str:
    """`name`, with as many underscores before it as it takes to be new in `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_row(df: DataFrame) -> Column:
    """All columns of `df` as one struct, so that others can stand beside them."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns))
