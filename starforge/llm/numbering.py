"""Numbering the rows of each group from 0 without a gap, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts into which each group is split. A part is sorted by one task.
PARTS = 1024


def number_within(df: DataFrame, group: str, key: str, order: list[str], name: str) -> DataFrame:
    """Add the long `name`: 0, 1, 2, ... within each value of `group`.

    Rows are dealt to the parts of their group by a hash of `key` and numbered
    there by `order`; a part starts where the parts before it end. Rows that
    are equal in `order` may swap places from one run to the next.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    numbered = parts.withColumn("_nth", F.row_number().over(inside))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of"))
              .agg(F.max("_nth").alias("_size"))
              .withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))))
    return (numbered.join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, (F.col("_start") + F.col("_nth") - 1).cast("bigint"))
            .drop("_part", "_nth", "_group", "_of", "_size", "_start"))
