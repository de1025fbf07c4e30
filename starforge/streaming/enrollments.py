"""Streaming loads: landing files are processed as they arrive.

Micro-batch sinks (`foreachBatch`) write each batch's output into its own
folder, `.../batch_id=<n>`, with overwrite. A batch reads the state left by
strictly earlier batches only, so when Spark replays a batch after a
restart (its progress is checkpointed) it recomputes the same rows and
replaces its own folder: nothing is lost or doubled. Running aggregates use
Structured Streaming state, checkpointed in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starforge.functions.cleanse import normalize_email, parse_date, utc_date
from starforge.operators.keys import surrogate_key
from starforge.operators.materialize import materialize
from starforge.operators.quality import Rule, is_blank, mark_duplicates, rule_contains, tag_failures
from starforge.plans.payments import PAID, cleanse_payment_columns
from starforge.plans.warehouse import (
    FACT_COLUMNS,
    ORDER,
    REASON,
    build_dim_user,
    fact_rows,
    judge_resolved_enrollments,
    rejects_of,
    resolve_enrollment_keys,
    run_timestamp,
)
from starforge.sources.landing import STAGING_COLUMNS, stage_sheet

BATCH = "batch_id"
LATE_AFTER_DAYS = 14


def landing_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Landing files under `folder` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


class BatchFolders:
    """A table made of one overwritten folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{BATCH}={batch_id}")

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by batches earlier than `batch_id`."""
        try:
            df = self.spark.read.option("basePath", self.path).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], f"{self.schema}, {BATCH} int")
            raise
        return df.filter(F.col(BATCH) < batch_id)

    def all(self) -> DataFrame:
        return self.before(1 << 30).drop(BATCH)


FACT_SCHEMA = (
    "enrollment_sk bigint, user_sk bigint, course_sk bigint, campaign_sk bigint, source_id int, "
    "enrolled_on date, amount decimal(10,2), progress int, month date"
)
REJECT_SCHEMA = (
    "reject_id bigint, source_table string, source_id string, reason_code string, reason string, "
    "rejected_at timestamp"
)
STATS_SCHEMA = "reason_code string, rejects bigint, lines bigint"


class EnrollmentStream:
    """Continuously load the enrollment fact and its rejects from landing files."""

    def __init__(self, spark: SparkSession, root: str, dims: dict[str, DataFrame], reject_offset: int = 0):
        self.spark = spark
        self.dims = dims
        self.reject_offset = reject_offset
        self.fact = BatchFolders(spark, f"{root}/fact_enrollment", FACT_SCHEMA)
        self.rejects = BatchFolders(spark, f"{root}/reject_log", REJECT_SCHEMA)
        self.stats = BatchFolders(spark, f"{root}/reject_counts", STATS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = stage_sheet(batch, "stg_enrollments")
        earlier_fact = self.fact.before(batch_id)
        resolved = resolve_enrollment_keys(
            lines, self.dims["dim_user"], self.dims["dim_course"], self.dims["dim_campaign"]
        )
        judged = materialize(
            judge_resolved_enrollments(resolved, accepted_before=earlier_fact), "stream_batch"
        )
        top_sk = earlier_fact.agg(F.max("enrollment_sk")).first()[0] or 0
        top_id = self.rejects.before(batch_id).agg(F.max("reject_id")).first()[0]
        top_id = self.reject_offset if top_id is None else top_id
        accepted = judged.filter(F.col(REASON).isNull())
        fact = surrogate_key(fact_rows(accepted), "enrollment_sk", ORDER).withColumn(
            "enrollment_sk", F.col("enrollment_sk") + F.lit(top_sk)
        )
        rejects = surrogate_key(
            rejects_of(judged, "stg_enrollments", run_timestamp()), "reject_id", ["_stage", ORDER]
        ).withColumn("reject_id", F.col("reject_id") + F.lit(top_id))
        counts = judged.groupBy(REASON).agg(F.count(F.lit(1)).alias("rejects")).select(
            F.col(REASON).alias("reason_code"), "rejects"
        )
        total = judged.agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(None).cast("string").alias("reason_code"),
            F.lit(None).cast("bigint").alias("rejects"),
            "lines",
        )
        # Month sub-folders let later batches prune their duplicate check.
        self.fact.write(
            fact.select(*FACT_COLUMNS).withColumn("month", F.trunc("enrolled_on", "month")),
            batch_id,
            ["month"],
        )
        self.rejects.write(rejects.select(*REJECT_SCHEMA_COLUMNS), batch_id)
        self.stats.write(
            counts.filter(F.col("reason_code").isNotNull())
            .withColumn("lines", F.lit(None).cast("bigint"))
            .unionByName(total),
            batch_id,
        )

    def start(self, source: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def reject_counts(self) -> DataFrame:
        """Rejects per reason code so far, with the non-blank lines seen."""
        stats = self.stats.all()
        landed = stats.agg(F.sum("lines")).first()[0] or 0
        per_code = stats.filter(F.col("reason_code").isNotNull()).groupBy("reason_code").agg(
            F.sum("rejects").cast("bigint").alias("rejects")
        )
        return per_code.select("reason_code", "rejects", F.lit(landed).cast("bigint").alias("landed_lines"))


REJECT_SCHEMA_COLUMNS = ["reject_id", "source_table", "source_id", "reason_code", "reason", "rejected_at"]
USER_SCHEMA = (
    "user_sk bigint, source_id int, name string, email string, city string, signup_date date"
)


class UserStream:
    """Insert new addresses into the stored user dimension as user lines land.

    The first accepted line of an address wins; later lines with it,
    re-deliveries included, are logged as duplicates and never overwrite.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dim = BatchFolders(spark, f"{root}/dim_user", USER_SCHEMA)
        self.rejects = BatchFolders(spark, f"{root}/user_rejects", "load_seq bigint, source_id string, reason_code string")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = stage_sheet(batch, "stg_users").withColumn("email_key", normalize_email("email"))
        known = self.dim.before(batch_id).select(F.col("email").alias("email_key"), F.lit(True).alias("_known"))
        rules = [Rule("email_empty", F.col("email_key") == ""), rule_contains("email_key", "@", "email_no_at")]
        tagged = tag_failures(lines, rules, REASON).join(known, "email_key", "left")
        tagged = tagged.withColumn(
            REASON, F.coalesce(F.col(REASON), F.when(F.col("_known"), F.lit("email_duplicate")))
        ).drop("_known")
        judged = materialize(mark_duplicates(tagged, ["email_key"], ORDER, "email_duplicate", REASON), "users")
        top = self.dim.before(batch_id).agg(F.max("user_sk")).first()[0] or 0
        dim = build_dim_user(judged).withColumn("user_sk", F.col("user_sk") + F.lit(top))
        self.dim.write(dim, batch_id)
        self.rejects.write(
            judged.filter(F.col(REASON).isNotNull()).select(ORDER, "source_id", REASON), batch_id
        )

    def start(self, source: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def payment_daily_totals(payments: DataFrame) -> DataFrame:
    """Running paid totals per payment date from a stream of payment lines.

    Exact re-deliveries are dropped by streaming deduplication on the seven
    raw fields with no watermark, so a copy is recognised however late it
    arrives, and no line is dropped for lateness: an old date is updated.
    The deduplication state grows with distinct deliveries; a RocksDB state
    store keeps it on disk.
    """
    fields = STAGING_COLUMNS["stg_payments"]
    lines = stage_sheet(payments, "stg_payments")
    deliveries = lines.dropDuplicates(fields)
    cleaned = deliveries.select(*cleanse_payment_columns(deliveries))
    paid = cleaned.filter(
        (F.col("status") == PAID) & F.col("amount").isNotNull() & F.col("paid_on").isNotNull()
    )
    return paid.groupBy("paid_on").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("amount").cast("decimal(20,2)").alias("amount")
    )


def late_row_counts(enrollments: DataFrame) -> DataFrame:
    """Per landing day: lines, unparsable dates and lines more than 14 days late."""
    present = enrollments.filter(~is_blank(STAGING_COLUMNS["stg_enrollments"]))
    day = utc_date("landed_at")
    d = parse_date("enrolled_on")
    return present.groupBy(day.alias("landed_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(d.isNull()).alias("unparsable"),
        F.count_if(d.isNotNull() & (F.datediff(day, d) > LATE_AFTER_DAYS)).alias("late"),
    )


def write_complete(result: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep `path` holding the whole current result of a streaming aggregate."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
