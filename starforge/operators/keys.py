"""Dense surrogate keys 1..N in load order, without a single-task window.

A global row_number() runs in one task and monotonically_increasing_id()
leaves gaps. Instead rows are grouped into buckets by an order-preserving
function of the order columns: the leading columns as they are, and the
last (an integer position) divided by a fixed width. Because positions are
unique, a bucket never holds more than `width` rows, which bounds every
task however the data is skewed. Each bucket is numbered by row_number() in its own task, and a running
sum over the small table of bucket sizes gives each bucket's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering task at most. At 10^11 rows this gives about three
# million buckets, whose offsets table is still a small join side.
DEFAULT_BUCKET_WIDTH = 1 << 15


def surrogate_key(
    df: DataFrame,
    name: str,
    order: list[str] | str,
    width: int = DEFAULT_BUCKET_WIDTH,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Add `name`, the 1-based dense rank of each row by `order`.

    `order` lists columns whose combined value is unique per row; the last
    one must be integral. The result does not depend on partitioning. With
    `within`, every group of equal values in those columns is numbered from 1,
    and a group of any size is still numbered by many tasks.
    """
    order = [order] if isinstance(order, str) else list(order)
    lead, last = order[:-1], order[-1]
    bucket_cols = [*within, *lead, "_bucket"]
    # Never NULL, so that the join below can compare buckets with plain equality
    # and needs no second shuffle of the rows. NULL positions come first.
    with_bucket = df.withColumn("_bucket", F.coalesce(F.floor(F.col(last) / F.lit(width)), F.lit(-(1 << 63))))

    in_bucket = Window.partitionBy(*bucket_cols).orderBy(*[F.col(c) for c in order])
    ranked = with_bucket.withColumn("_rn", F.row_number().over(in_bucket))

    # The ranked rows are already partitioned by bucket, so the bucket sizes
    # need no further shuffle, and the exchange under `ranked` is reused by
    # the join below instead of being computed twice.
    sizes = ranked.groupBy(*bucket_cols).agg(F.max("_rn").alias("_size"))
    # One row per non-empty bucket: positions are unique, so there are at
    # most (position range / width) buckets per leading value. The join
    # below is not forced to broadcast; the planner checks the real size.
    running = Window.partitionBy(*within).orderBy(*lead, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *bucket_cols, F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset")
    )
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") for c in bucket_cols], "_offset")
    cond = F.col("_bucket") == F.col("_o_bucket")
    for c in bucket_cols[:-1]:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o{c}"))
    return (
        ranked.join(offsets, cond, "inner")
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset", *[f"_o{c}" for c in bucket_cols])
    )


def continue_keys(df: DataFrame, name: str, order: list[str] | str, start_after) -> DataFrame:
    """Dense keys that continue after `start_after` (a Column or number)."""
    keyed = surrogate_key(df, name, order)
    base = start_after if hasattr(start_after, "alias") else F.lit(start_after)
    return keyed.withColumn(name, (F.col(name) + base).cast("bigint"))
