"""Column-level jobs: one cleansing function or rule over a whole landing table.

Each job reads one landing table, applies one built-in column expression to
every line (blank and repeated lines included unless stated) and returns
`load_seq` with the result, so a cleansing rule can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleanse import (
    amount_stored,
    date_or_default,
    digits_or_null,
    digits_or_zero,
    normalize_email,
    parse_amount,
    parse_date,
    strip_text,
    title_case,
)
from starforge.functions.labels import normalize_channel, normalize_city, normalize_modality
from starforge.operators.quality import (
    Rule,
    first_failure,
    min_width_filter,
    route_column,
    rule_contains,
    rule_numeric,
    rule_positive,
    rule_required,
    rule_valid_date,
    stage_as_text,
)
from starforge.sources.landing import (
    ORDER,
    STAGING_COLUMNS,
    read_landing,
    stage_sheet,
)


def _apply(spark: SparkSession, source_dir: str, table: str, **columns) -> DataFrame:
    raw = read_landing(spark, source_dir, table)
    return raw.select(ORDER, *[expr.alias(name) for name, expr in columns.items()])


def strip_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """User names without surrounding Unicode whitespace."""
    return _apply(spark, source_dir, "user_rows", name=strip_text("name"))


def normalize_email_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical e-mail of every user line."""
    return _apply(spark, source_dir, "user_rows", email=normalize_email("email"))


def title_case_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title-cased course categories."""
    return _apply(spark, source_dir, "course_rows", category=title_case("category"))


def parse_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course costs as an unrounded double and as stored decimal(10,2)."""
    return _apply(
        spark, source_dir, "course_rows",
        value=parse_amount("base_cost"), stored=amount_stored("base_cost"),
    )


def parse_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment dates parsed from the four accepted layouts."""
    return _apply(spark, source_dir, "enrollment_rows", enrolled_on=parse_date("enrolled_on"))


def date_or_default_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup dates, with the default date where unparsable."""
    return _apply(spark, source_dir, "user_rows", signup_date=date_or_default("signup_date"))


def normalize_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """User cities mapped to state labels."""
    return _apply(spark, source_dir, "user_rows", city=normalize_city("city"))


def normalize_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign channels mapped to channel labels."""
    return _apply(spark, source_dir, "campaign_rows", channel=normalize_channel("channel"))


def normalize_modality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course modalities classified by substring."""
    return _apply(spark, source_dir, "course_rows", modality=normalize_modality("modality"))


def digits_or_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment source ids as integers where all digits."""
    return _apply(spark, source_dir, "enrollment_rows", source_id=digits_or_null("source_id"))


def digits_or_zero_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment progress as an integer, 0 where not all digits."""
    return _apply(spark, source_dir, "enrollment_rows", progress=digits_or_zero("progress"))


def stage_as_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """User lines bound by position to the six staging columns, as text."""
    raw = read_landing(spark, source_dir, "user_rows")
    return stage_as_text(raw, STAGING_COLUMNS["stg_users"], ORDER)


def drop_blank_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment lines that are not blank."""
    raw = read_landing(spark, source_dir, "enrollment_rows")
    return stage_sheet(raw, "stg_enrollments").select(ORDER, "email", "amount")


def min_width_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report-document rows with at least five cells."""
    raw = read_landing(spark, source_dir, "campaign_note_rows")
    return min_width_filter(raw, "cells", 5).select(ORDER, "cells")


def _failing(df: DataFrame, rule: Rule) -> DataFrame:
    return df.filter(rule.fails).select(ORDER, F.lit(rule.code).alias("reason_code"))


def rule_required_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course lines whose name is missing, empty or whitespace only."""
    raw = read_landing(spark, source_dir, "course_rows")
    return _failing(raw, rule_required("course_name", "course_empty"))


def rule_contains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """User lines whose normalised e-mail has no @."""
    raw = read_landing(spark, source_dir, "user_rows")
    return _failing(raw, rule_contains(normalize_email("email"), "@", "email_no_at"))


def rule_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course lines whose base cost cannot be parsed."""
    raw = read_landing(spark, source_dir, "course_rows")
    return _failing(raw, rule_numeric("base_cost", "cost_invalid"))


def rule_valid_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment lines whose date cannot be parsed."""
    raw = read_landing(spark, source_dir, "enrollment_rows")
    return _failing(raw, rule_valid_date("enrolled_on", "date_invalid"))


def rule_positive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment lines whose amount is missing, unparsable or not above zero."""
    raw = read_landing(spark, source_dir, "enrollment_rows")
    return _failing(raw, rule_positive("amount", "amount_invalid"))


def validate_and_route_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course lines routed valid or rejected by the first failing rule."""
    stg = stage_sheet(read_landing(spark, source_dir, "course_rows"), "stg_courses")
    reason = first_failure(
        [rule_required("course_name", "course_empty"), rule_numeric("base_cost", "cost_invalid")]
    )
    return stg.select(ORDER, route_column(reason).alias("route"), reason.alias("reason_code"))


def table_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chosen columns of the stored enrollment table, unchanged."""
    from starforge.sources.tables import table_scan

    path = f"{source_dir.rstrip('/')}/enrollment_rows.parquet"
    return table_scan(spark, path, ["load_seq", "email", "campaign_name", "amount"])
