"""Stored tables: scanning, appending and publishing whole runs.

Tables are Parquet folders. A scan reads only the chosen columns, so the
projection reaches the file reader. An append matches columns by name or by
position and never rewrites earlier files. Publishing writes every table
of a run into a new run folder and then appends one line to a commit log;
readers follow the last committed run, so they never see a half-written
table and an interrupted run leaves the published state untouched.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_scan(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read `columns` of the table at `path`, values unchanged."""
    return spark.read.parquet(path).select(*columns)


def create_empty_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with `schema`; fails if `path` already exists."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def table_append(
    spark: SparkSession, df: DataFrame, path: str, columns: list[str] | None = None
) -> None:
    """Append `df` to the table at `path`.

    Without `columns`, columns are matched by name to the table's schema
    (extra columns are an error). With `columns`, the batch's columns are
    bound by position to those names. An empty batch adds no rows.
    """
    target = spark.read.parquet(path).schema
    if columns is not None:
        df = df.toDF(*columns)
    missing = [f.name for f in target if f.name not in df.columns]
    extra = [c for c in df.columns if c not in target.fieldNames()]
    if missing or extra:
        raise ValueError(f"column mismatch: missing {missing}, unexpected {extra}")
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target])
    aligned.write.mode("append").parquet(path)


class RunPublisher:
    """Publish the tables of one run atomically under a warehouse root.

    Layout: `<root>/runs/<run_id>/<table>` holds a run's tables and
    `<root>/_commits` is an append-only log with one line per published
    run. The published state is the last committed run.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.run_id = run_id or f"{stamp}-{uuid.uuid4().hex[:12]}"

    def table_path(self, name: str) -> str:
        return f"{self.root}/runs/{self.run_id}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table of this run (replacing it if written before) and read it back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        return self.spark.read.parquet(self.table_path(name))

    def commit(self, tables: list[str]) -> None:
        """Make this run the published one."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [(self.run_id, now, ",".join(tables))]
        log = self.spark.createDataFrame(row, "run_id string, committed_at timestamp, tables string")
        log.coalesce(1).write.mode("append").json(f"{self.root}/_commits")


def published_run(spark: SparkSession, root: str, table: str | None = None) -> str | None:
    """The id of the last committed run under `root`, or of the last one that holds `table`; None without any."""
    try:
        log = spark.read.schema("run_id string, committed_at timestamp, tables string").json(
            f"{root.rstrip('/')}/_commits"
        )
        if table:
            log = log.filter(F.array_contains(F.split("tables", ","), table))
        last = log.orderBy(F.desc("committed_at"), F.desc("run_id")).select("run_id").first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return last["run_id"] if last else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the published table `name` under `root`: the one of the last run that committed it."""
    run = published_run(spark, root, name)
    if run is None:
        raise FileNotFoundError(f"no table {name} published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/runs/{run}/{name}")
