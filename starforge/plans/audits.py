"""Data-quality audits over staging, the reject log and the dimensions.

These reports explain a load: where rejects come from, whether every
staged line is accounted for, which keys failed to resolve, which raw
values the vocabularies miss and how each raw column is filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starforge.functions.cleanse import normalize_email, parse_date, strip_text, utc_date
from starforge.functions.labels import city_is_mapped
from starforge.operators.quality import drop_blank_rows
from starforge.plans.warehouse import REASON, REJECT_SOURCES, Warehouse, warehouse_from
from starforge.sources.landing import ORDER, STAGING_COLUMNS, Landing, read_landing

LOADED_TABLE = {
    "stg_users": "dim_user",
    "stg_courses": "dim_course",
    "stg_campaigns": "dim_campaign",
    "stg_enrollments": "fact_enrollment",
}
PROFILED_TABLES = ["user_rows", "course_rows", "campaign_rows", "enrollment_rows", "payment_rows"]
LATE_AFTER_DAYS = 14


def staged_counts(staging: dict[str, DataFrame], tables: list[str]) -> DataFrame:
    union = None
    for t in tables:
        one = staging[t].agg(F.count(F.lit(1)).alias("staged")).select(
            F.lit(t).alias("source_table"), "staged"
        )
        union = one if union is None else union.unionByName(one)
    return union


def reject_summary_report(staging: dict[str, DataFrame], reject_log: DataFrame) -> DataFrame:
    counts = reject_log.groupBy("source_table", "reason_code").agg(
        F.count(F.lit(1)).alias("rejects")
    )
    staged = staged_counts(staging, REJECT_SOURCES)
    return counts.join(staged, "source_table", "inner").select(
        "source_table", "reason_code", "rejects",
        (F.col("rejects") / F.col("staged")).alias("share"),
    )


def stage_reconciliation_report(staging: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    staged = staged_counts(staging, REJECT_SOURCES)
    tables = wh.tables()
    loaded = None
    for i, (stg, dim) in enumerate(LOADED_TABLE.items()):
        one = tables[dim].agg(F.count(F.lit(1)).alias("loaded")).select(
            F.lit(i).alias("_pos"), F.lit(stg).alias("source_table"), "loaded"
        )
        loaded = one if loaded is None else loaded.unionByName(one)
    rejected = wh.reject_log.groupBy("source_table").agg(F.count(F.lit(1)).alias("rejected"))
    joined = staged.join(loaded, "source_table").join(rejected, "source_table", "left")
    rej = F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint")
    return joined.select(
        "_pos",
        F.col("source_table").alias("table_name"),
        "staged",
        "loaded",
        rej.alias("rejected"),
        (F.col("staged") == F.col("loaded") + rej).alias("balanced"),
    ).orderBy("_pos").drop("_pos")


def orphan_key_report_rows(judged_enrollments: DataFrame) -> DataFrame:
    unknown = judged_enrollments.filter(
        F.col(REASON).isin("user_unknown", "course_unknown", "campaign_unknown")
    )
    dimension = F.regexp_extract(F.col(REASON), r"^([a-z]+)_unknown$", 1)
    value = (
        F.when(F.col(REASON) == "user_unknown", F.col("email_key"))
        .when(F.col(REASON) == "course_unknown", F.col("course_key"))
        .otherwise(F.col("campaign_key"))
    )
    return unknown.groupBy(dimension.alias("dimension"), value.alias("value")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def duplicate_email_report_rows(stg_users: DataFrame) -> DataFrame:
    df = stg_users.withColumn("email_key", normalize_email("email"))
    valid = df.filter((F.col("email_key") != "") & F.col("email_key").contains("@"))
    return (
        valid.groupBy(F.col("email_key").alias("email"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(ORDER).alias("first_load_seq"),
            F.max(ORDER).alias("last_load_seq"),
            F.countDistinct("email").alias("distinct_raw"),
        )
        .filter(F.col("lines") >= 2)
    )


def campaign_date_anomalies_rows(dim_campaign: DataFrame) -> DataFrame:
    issue = (
        F.when(F.col("start_date").isNull(), "start_missing")
        .when(F.col("end_date").isNull(), "end_missing")
        .when(F.col("end_date") < F.col("start_date"), "ends_before_start")
    )
    return dim_campaign.select("campaign_name", "start_date", "end_date", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def unmapped_city_rows(judged_users: DataFrame) -> DataFrame:
    accepted = judged_users.filter(F.col(REASON).isNull())
    raw = F.col("city")
    unmapped = accepted.filter(raw.isNotNull() & (raw != "") & ~city_is_mapped(raw))
    return unmapped.groupBy(strip_text(raw).alias("value")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("email_key").alias("users")
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """nulls, blanks, distinct raw values and longest value of every text column."""
    text_cols = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    rows = df.count()
    long = df.select(ORDER, *text_cols).unpivot([ORDER], text_cols, "column_name", "value")
    profile = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & (strip_text("value") == "")).alias("blanks"),
        F.countDistinct("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    return profile.select(
        F.lit(table_name).alias("table_name"), "column_name", F.lit(rows).cast("bigint").alias("rows"),
        "nulls", "blanks", "distinct_values", "max_length",
    )


def note_conflict_rows(stg_notes: DataFrame) -> DataFrame:
    best = F.max(F.struct(ORDER, "owner", "objective")).alias("_best")
    grouped = stg_notes.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("notes"),
        F.countDistinct("owner").alias("owners"),
        F.countDistinct(F.struct("owner", "objective")).alias("_pairs"),
        best,
    )
    return grouped.filter((F.col("notes") >= 2) & (F.col("_pairs") > 1)).select(
        "campaign_name", "notes", "owners",
        F.col("_best.owner").alias("winning_owner"),
        F.col("_best.objective").alias("winning_objective"),
    )


def late_enrollment_rows(enrollment_rows: DataFrame) -> DataFrame:
    lines = drop_blank_rows(enrollment_rows, STAGING_COLUMNS["stg_enrollments"])
    dated = lines.select(
        "landed_at", parse_date("enrolled_on").alias("d")
    ).filter(F.col("d").isNotNull())
    landed_day = utc_date("landed_at")
    lag = F.datediff(landed_day, F.col("d"))
    return (
        dated.select(F.trunc(landed_day, "month").alias("landed_month"), lag.alias("lag_days"))
        .groupBy("landed_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lag_days") > LATE_AFTER_DAYS).alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


# -- jobs over a landing folder -----------------------------------------


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejects per staging table and reason, with their share of staged lines."""
    landing = Landing(spark, source_dir)
    return reject_summary_report(landing.staging(), Warehouse(landing.staging()).reject_log)


def stage_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged, loaded and rejected counts of the four validated tables."""
    landing = Landing(spark, source_dir)
    return stage_reconciliation_report(landing.staging(), Warehouse(landing.staging()))


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment lines per unknown cleaned user, course or campaign value."""
    return orphan_key_report_rows(warehouse_from(spark, source_dir).judged_enrollments)


def duplicate_email_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised e-mails held by more than one valid user line."""
    return duplicate_email_report_rows(Landing(spark, source_dir).stg_users)


def campaign_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded campaigns with missing or reversed dates."""
    return campaign_date_anomalies_rows(warehouse_from(spark, source_dir).dim_campaign)


def unmapped_city_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw city spellings of loaded users that no state label covers."""
    return unmapped_city_rows(warehouse_from(spark, source_dir).judged_users)


def staging_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, blanks and distinct raw values of every text column of the inputs."""
    union = None
    for table in PROFILED_TABLES:
        one = column_profile(read_landing(spark, source_dir, table), table)
        union = one if union is None else union.unionByName(one)
    return union


def note_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns whose report-document notes disagree, with the winning note."""
    return note_conflict_rows(Landing(spark, source_dir).stg_campaign_notes)


def late_enrollment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines landing more than 14 days after their enrollment date, per month."""
    return late_enrollment_rows(read_landing(spark, source_dir, "enrollment_rows"))

