"""Lookups against dimensions: enrichment, surrogate keys, orphans, star joins.

No join here forces a broadcast. Dimensions grow with the data (users do),
so the planner's size check decides: a side under the broadcast threshold
is broadcast, and adaptive execution re-plans at run time from the real
size, falling back to a sort-merge join that splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich_with_defaults(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    values: dict[str, str],
    lookup_on: str | None = None,
) -> DataFrame:
    """Left-join `lookup` and fill `values` with defaults only when unmatched.

    A matched row keeps the lookup's values even when they are '' or NULL;
    only a missing match gives the default. `values` maps a column of the
    lookup to its default text.
    """
    lookup_on = lookup_on or on
    right = lookup.select(
        F.col(lookup_on).alias("_lk"),
        F.lit(True).alias("_matched"),
        *[F.col(v).alias(f"_lv_{v}") for v in values],
    )
    joined = df.join(right, df[on] == right["_lk"], "left")
    out = joined
    for v, default in values.items():
        out = out.withColumn(
            v,
            F.when(F.col("_matched"), F.col(f"_lv_{v}")).otherwise(F.lit(default)),
        )
    return out.drop("_lk", "_matched", *[f"_lv_{v}" for v in values])


def surrogate_lookup(
    df: DataFrame, dim: DataFrame, on: Column | str, dim_key: str, sk: str
) -> DataFrame:
    """Add the dimension surrogate key `sk` where `on` equals `dim_key` exactly.

    A missing match gives NULL. Dimension keys are unique, so a row never
    gets two keys.
    """
    right = dim.select(F.col(dim_key).alias(f"_dk_{sk}"), F.col(sk))
    if isinstance(on, str):
        # The column itself is joined: a copy would be shuffled beside it.
        return df.join(right, F.col(on) == F.col(f"_dk_{sk}"), "left").drop(f"_dk_{sk}")
    probe = f"_probe_{sk}"
    return (
        df.withColumn(probe, on)
        .join(right, F.col(probe) == F.col(f"_dk_{sk}"), "left")
        .drop(probe, f"_dk_{sk}")
    )


def orphan_rows(df: DataFrame, dim: DataFrame, on: Column | str, dim_key: str) -> DataFrame:
    """Rows whose key has no dimension row (anti join)."""
    on_col = F.col(on) if isinstance(on, str) else on
    right = dim.select(F.col(dim_key).alias("_dk"))
    return df.withColumn("_probe", on_col).join(
        right, F.col("_probe") == F.col("_dk"), "left_anti"
    ).drop("_probe")


def star_join(fact: DataFrame, dim: DataFrame, sk: str) -> DataFrame:
    """Inner join of the fact to one dimension on its surrogate key."""
    return fact.join(dim, sk, "inner")
