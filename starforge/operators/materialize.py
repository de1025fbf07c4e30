"""Cutting lineage by writing an intermediate result as a table.

A result read by several later steps (judged lines feed both a dimension
and the reject log) is written once as Parquet under the cluster's shared
checkpoint folder and read back. Later plans start from files instead of
re-running the upstream plan, survive the loss of any executor, and give
the planner the real size of the table for its broadcast check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.session import checkpoint_root, fresh_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = f"{fresh_folder(checkpoint_root(spark), 'tables')}/{name}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
