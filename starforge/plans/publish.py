"""Loading and publishing the warehouse: staging from files, full refresh,
incremental merges and partitioned writes.

A full refresh writes every table of a run into a new run folder, checks
constraints, and only then appends the run to the commit log
(`RunPublisher`), so readers see the previous run until the new one is
complete and a stopped run can simply be started again. An incremental
merge adds new fact and reject files without rewriting old ones. They count from
the moment the batch is logged, so a stopped or repeated merge doubles nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.constraints import constraint_violations
from starforge.operators.keys import surrogate_key
from starforge.operators.materialize import materialize
from starforge.plans import reports
from starforge.plans.warehouse import (
    FACT_COLUMNS,
    ORDER,
    REASON,
    REJECT_COLUMNS,
    Warehouse,
    fact_rows,
    judge_resolved_enrollments,
    rejects_of,
    resolve_enrollment_keys,
    run_timestamp,
    warehouse_from,
)
from starforge.session import fresh_folder, warehouse_root
from starforge.sources.files import csv_ingest, docx_table_ingest, xlsx_ingest
from starforge.sources.landing import (
    NOTE_MIN_CELLS,
    STAGING_COLUMNS,
    Landing,
    read_landing,
    stage_sheet,
)
from starforge.sources.tables import RunPublisher, read_published

# Worksheet holding each sheet-fed staging table.
SHEETS = {
    "stg_users": "usuarios_crudo",
    "stg_courses": "cursos_crudo",
    "stg_campaigns": "campanias_crudo",
    "stg_enrollments": "inscripciones_crudo",
}
STAR_TABLES = ["dim_user", "dim_course", "dim_campaign", "fact_enrollment", "reject_log"]
REPORTS = ["revenue_by_campaign", "revenue_by_course", "reject_report", "control_totals"]


@dataclass(frozen=True)
class SourceFiles:
    """Where the raw business files are: workbooks, payment CSVs, report documents."""

    workbooks: str
    payments: str
    documents: str


def read_sources(spark: SparkSession, sources: SourceFiles) -> dict[str, DataFrame]:
    """The six staging tables read from the raw files, in source order.

    Sheet rows whose cells are all empty, '', zero or false and CSV lines
    whose fields are all empty are dropped; document rows need five cells.
    """
    staging = {}
    for table, sheet in SHEETS.items():
        cols = STAGING_COLUMNS[table]
        rows = xlsx_ingest(spark, sources.workbooks, sheet, cols, order=ORDER)
        staging[table] = rows.filter(~F.col("blank")).select(ORDER, *cols)
    pay_cols = STAGING_COLUMNS["stg_payments"]
    lines = csv_ingest(spark, sources.payments, pay_cols, order=ORDER)
    staging["stg_payments"] = lines.filter(~F.col("line_blank")).select(ORDER, *pay_cols)
    notes = docx_table_ingest(spark, sources.documents).filter(F.size("cells") >= NOTE_MIN_CELLS)
    # Landing order: the first table of every document, then the second, and so on.
    keyed = surrogate_key(notes, ORDER, ["table_no", "doc_name", "row_no"])
    note_cols = STAGING_COLUMNS["stg_campaign_notes"]
    staging["stg_campaign_notes"] = keyed.select(
        ORDER, *[F.element_at("cells", i + 1).alias(c) for i, c in enumerate(note_cols)]
    )
    return staging


def counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_staging(spark: SparkSession, sources: SourceFiles, publisher: RunPublisher) -> DataFrame:
    """Land the raw files as the six staging tables of a run; returns row counts."""
    written = {
        name: publisher.write(name, df) for name, df in read_sources(spark, sources).items()
    }
    return counts_of(written)


def full_refresh(
    spark: SparkSession, sources: SourceFiles, root: str, publisher: RunPublisher | None = None
) -> DataFrame:
    """Rebuild the whole warehouse from raw files and publish it atomically.

    Returns the load-control totals of the published run. Fails, publishing
    nothing, when any constraint is violated; the run then holds all violations
    as the table `constraint_violations`. Each call writes a new run, so
    a refresh that stopped part-way is recovered by calling it again.
    """
    publisher = publisher or RunPublisher(spark, root)
    load_staging(spark, sources, publisher)
    staged = {name: spark.read.parquet(publisher.table_path(name)) for name in STAGING_COLUMNS}
    wh = Warehouse(staged)
    star = {name: publisher.write(name, df) for name, df in wh.tables().items()}
    violations = publisher.write("constraint_violations", constraint_violations(star))
    if not violations.isEmpty():
        path = publisher.table_path("constraint_violations")
        raise ValueError(f"nothing published, constraint violations are listed in {path}")
    published = SimpleNamespace(**star)
    publisher.write("revenue_by_campaign", reports.revenue_by_campaign_report(published))
    publisher.write("revenue_by_course", reports.revenue_by_course_report(published))
    publisher.write("reject_report", reports.reject_report_rows(star["reject_log"]))
    control = publisher.write(
        "control_totals", reports.control_totals_report(staged["stg_users"], published)
    )
    publisher.commit(list(STAGING_COLUMNS) + STAR_TABLES + REPORTS)
    return control.select("table_name", "total")


# Fixed schemas of the eleven warehouse tables.
TABLE_SCHEMAS = {
    **{
        name: ", ".join(["load_seq bigint"] + [f"{c} string" for c in cols])
        for name, cols in STAGING_COLUMNS.items()
    },
    "dim_user": "user_sk bigint, source_id int, name string, email string, city string, "
    "signup_date date",
    "dim_course": "course_sk bigint, source_id int, course_name string, category string, "
    "instructor string, modality string, base_cost decimal(10,2)",
    "dim_campaign": "campaign_sk bigint, source_id int, campaign_name string, channel string, "
    "budget decimal(10,2), owner string, objective string, start_date date, end_date date",
    "fact_enrollment": "enrollment_sk bigint, user_sk bigint, course_sk bigint, campaign_sk bigint, "
    "source_id int, enrolled_on date, amount decimal(10,2), progress int",
    "reject_log": "reject_id bigint, source_table string, source_id string, reason_code string, "
    "reason string, rejected_at timestamp",
}


def warehouse_reset(spark: SparkSession, root: str) -> list[str]:
    """Publish a run in which all eleven tables exist and are empty.

    The warehouse root is created if missing; earlier runs stay on disk but
    are no longer the published state.
    """
    publisher = RunPublisher(spark, root)
    for name, schema in TABLE_SCHEMAS.items():
        publisher.write(name, spark.createDataFrame([], schema))
    publisher.commit(list(TABLE_SCHEMAS))
    return list(TABLE_SCHEMAS)


def published_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """The load-control report of the last published run."""
    return read_published(spark, root, "control_totals").select("table_name", "total")


# -- incremental merge ---------------------------------------------------


class EnrollmentStore:
    """A stored enrollment fact and reject log that grow by appended batches.

    Every attempt to store a batch writes new folders, and a line in the batch log
    makes them part of the tables. What a stopped attempt left behind is never read, so the
    batch can simply be merged again. The log also holds the largest keys so far.
    """

    LOG = "batch_id string, part string, last_enrollment bigint, last_reject bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_batches"

    def _batches(self) -> list:
        """One row for each stored batch."""
        return self.spark.read.schema(self.LOG).parquet(self.log_path).collect()

    def _read(self, table: str, parts: list[str]) -> DataFrame:
        schema = TABLE_SCHEMAS[table] + (", month date" if table == "fact_enrollment" else "")
        path = f"{self.root}/{table}"
        return self.spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/part={p}" for p in parts])

    def fact(self) -> DataFrame:
        return self._read("fact_enrollment", [b["part"] for b in self._batches()])

    def rejects(self) -> DataFrame:
        return self._read("reject_log", [b["part"] for b in self._batches()]).select(*REJECT_COLUMNS)

    def _write_fact(self, fact: DataFrame, part: str) -> None:
        # Partitioned by enrollment month, so a merge reads only the months
        # its new lines fall in when it checks for repeated grains.
        write_fact_by_month(fact.select(*FACT_COLUMNS), f"{self.root}/fact_enrollment/part={part}")

    def _write_rejects(self, rejects: DataFrame, part: str) -> None:
        rejects.select(*REJECT_COLUMNS).write.parquet(f"{self.root}/reject_log/part={part}")

    def _log_batch(self, row: tuple, mode: str) -> None:
        self.spark.createDataFrame([row], self.LOG).coalesce(1).write.mode(mode).parquet(self.log_path)

    def _store(self, fact: DataFrame, rejects: DataFrame, batch_id: str | None, last: tuple[int, int], mode: str) -> None:
        part = f"p{uuid.uuid4().hex}"
        self._write_fact(fact, part)
        self._write_rejects(rejects, part)
        top_fact = self._read("fact_enrollment", [part]).agg(F.max("enrollment_sk")).first()[0]
        top_reject = self._read("reject_log", [part]).agg(F.max("reject_id")).first()[0]
        self._log_batch((batch_id, part, top_fact or last[0], top_reject or last[1]), mode)

    def initialise(self, fact: DataFrame, reject_log: DataFrame) -> None:
        """Store the first fact and reject log; fails if the store has some already."""
        self._store(fact, reject_log, None, (0, 0), "errorifexists")

    def merge(self, wh: Warehouse, lines: DataFrame, batch_id: str) -> bool:
        """Judge new staged enrollment lines against the stored fact and append.

        Lines repeating a grain already in the fact are duplicates; new
        fact rows and rejects are numbered after the current maxima. A batch
        already applied is skipped. Returns whether the batch was applied.
        """
        batches = self._batches()
        if any(b["batch_id"] == batch_id for b in batches):
            return False
        last = (max(b["last_enrollment"] for b in batches), max(b["last_reject"] for b in batches))
        resolved = resolve_enrollment_keys(lines, wh.dim_user, wh.dim_course, wh.dim_campaign)
        # Written once, as both new tables read it.
        judged = materialize(judge_resolved_enrollments(resolved, accepted_before=self.fact()), "merge")
        new_fact = surrogate_key(fact_rows(judged.filter(F.col(REASON).isNull())), "enrollment_sk", ORDER)
        new_rejects = surrogate_key(
            rejects_of(judged, "stg_enrollments", run_timestamp()), "reject_id", ["_stage", ORDER])
        self._store(
            new_fact.withColumn("enrollment_sk", F.col("enrollment_sk") + last[0]),
            new_rejects.withColumn("reject_id", F.col("reject_id") + last[1]), batch_id, last, "append")
        return True


INCREMENTAL_CUTOFF = "2026-07-01 00:00:00"


def incremental_enrollment_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact from lines landed before a cutoff, then merge the rest.

    The dimensions come from all their lines. The later batch is merged
    twice to show that a repeated batch is recognised. The result equals
    the fact built from all lines at once.
    """
    landing = Landing(spark, source_dir)
    raw = read_landing(spark, source_dir, "enrollment_rows")
    cutoff = F.lit(INCREMENTAL_CUTOFF).cast("timestamp")
    early = stage_sheet(raw.filter(F.col("landed_at") < cutoff), "stg_enrollments")
    late = stage_sheet(raw.filter(F.col("landed_at") >= cutoff), "stg_enrollments")

    staging = landing.staging()
    wh = Warehouse({**staging, "stg_enrollments": early})
    store = EnrollmentStore(spark, fresh_folder(warehouse_root(spark), "incremental"))
    store.initialise(wh.fact_enrollment, wh.reject_log)
    batch = f"landed_at>={INCREMENTAL_CUTOFF}"
    store.merge(wh, late, batch)
    store.merge(wh, late, batch)
    return store.fact().select(*FACT_COLUMNS)


# -- month-partitioned fact ---------------------------------------------


def write_fact_by_month(fact: DataFrame, path: str) -> None:
    """Write the fact to the new folder `path`, partitioned by month of enrolled_on.

    A month with very many rows is spread over several tasks and files.
    """
    with_month = fact.withColumn("month", F.trunc("enrolled_on", "month"))
    with_month.hint("rebalance", "month").write.partitionBy("month").parquet(path)


def fact_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact partitioned by month and report rows per partition."""
    fact = warehouse_from(spark, source_dir).fact_enrollment
    path = f"{fresh_folder(warehouse_root(spark), 'fact_by_month')}/fact_enrollment"
    write_fact_by_month(fact, path)
    return spark.read.parquet(path).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


# -- constraint check ----------------------------------------------------


def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, uniqueness, foreign-key, width and range violations of a build."""
    return constraint_violations(warehouse_from(spark, source_dir).tables())


# -- appending batches to a stored table --------------------------------


def table_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append payment lines in three batches to an empty stored table."""
    from starforge.sources.tables import create_empty_table, table_append

    rows = read_landing(spark, source_dir, "payment_rows")
    path = f"{fresh_folder(warehouse_root(spark), 'table_append')}/stg_payments"
    create_empty_table(spark, path, rows.schema)
    split = F.lit("2026-01-01 00:00:00").cast("timestamp")
    table_append(spark, rows.filter(F.col("landed_at") < split), path)
    later = rows.filter(~(F.col("landed_at") < split))
    table_append(spark, later.select(*reversed(later.columns)), path)
    table_append(spark, rows.limit(0), path)
    return spark.read.parquet(path)
