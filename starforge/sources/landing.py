"""Landing tables and the all-text staging tables derived from them.

The landing tables hold every source line as typed, plus `load_seq`, its
position in landing order. Staging binds the business columns by position
as text, keeps `load_seq` as the order column and drops blank lines, as the
spreadsheet and CSV loaders do. Document note rows keep only data rows
(row_no > 0) with at least five cells, stripped, and the first five cells.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleanse import strip_text
from starforge.operators.quality import drop_blank_rows, min_width_filter, stage_as_text

ORDER = "load_seq"

# Staging column names, bound by position to the source columns.
STAGING_COLUMNS: dict[str, list[str]] = {
    "stg_users": ["source_id", "name", "email", "city", "signup_date", "signup_channel"],
    "stg_courses": ["source_id", "course_name", "category", "instructor", "modality", "base_cost"],
    "stg_campaigns": ["source_id", "campaign_name", "channel", "budget", "start_date", "end_date"],
    "stg_enrollments": [
        "source_id", "email", "course_name", "campaign_name", "enrolled_on", "amount", "progress",
    ],
    "stg_payments": ["payment_id", "email", "paid_on", "amount", "method", "payment_ref", "status"],
    "stg_campaign_notes": ["campaign_name", "reported_channel", "owner", "objective", "remark"],
}

# Which landing table feeds which staging table.
LANDING_TABLES: dict[str, str] = {
    "stg_users": "user_rows",
    "stg_courses": "course_rows",
    "stg_campaigns": "campaign_rows",
    "stg_enrollments": "enrollment_rows",
    "stg_payments": "payment_rows",
    "stg_campaign_notes": "campaign_note_rows",
}

NOTE_MIN_CELLS = 5


def read_landing(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landing table stored as `<source_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stage_sheet(raw: DataFrame, table: str) -> DataFrame:
    """Bind a sheet or CSV landing table as text and drop blank lines."""
    names = STAGING_COLUMNS[table]
    return drop_blank_rows(stage_as_text(raw, names, ORDER), names)


def note_data_rows(raw: DataFrame) -> DataFrame:
    """Data rows of report-document tables: row_no > 0 and wide enough."""
    return min_width_filter(raw.filter(F.col("row_no") > 0), "cells", NOTE_MIN_CELLS)


def stage_notes(raw: DataFrame) -> DataFrame:
    """Staged note rows: stripped cells, the first five bound by position."""
    rows = note_data_rows(raw)
    stripped = F.transform(F.col("cells"), lambda c: strip_text(c))
    names = STAGING_COLUMNS["stg_campaign_notes"]
    return rows.select(
        F.col(ORDER), *[F.element_at(stripped, i + 1).alias(n) for i, n in enumerate(names)]
    )


@dataclass
class Landing:
    """Lazily read landing tables and their staging views for one source folder."""

    spark: SparkSession
    source_dir: str

    def raw(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.source_dir, name)

    @cached_property
    def stg_users(self) -> DataFrame:
        return stage_sheet(self.raw("user_rows"), "stg_users")

    @cached_property
    def stg_courses(self) -> DataFrame:
        return stage_sheet(self.raw("course_rows"), "stg_courses")

    @cached_property
    def stg_campaigns(self) -> DataFrame:
        return stage_sheet(self.raw("campaign_rows"), "stg_campaigns")

    @cached_property
    def stg_enrollments(self) -> DataFrame:
        return stage_sheet(self.raw("enrollment_rows"), "stg_enrollments")

    @cached_property
    def stg_payments(self) -> DataFrame:
        return stage_sheet(self.raw("payment_rows"), "stg_payments")

    @cached_property
    def stg_campaign_notes(self) -> DataFrame:
        return stage_notes(self.raw("campaign_note_rows"))

    def staging(self) -> Mapping[str, DataFrame]:
        """The six staging tables by name, each built on first use."""
        return LazyStaging(self)


class LazyStaging(Mapping):
    """A read-only mapping of staging table names to DataFrames built on demand."""

    def __init__(self, landing: Landing):
        self.landing = landing

    def __getitem__(self, name: str) -> DataFrame:
        if name not in STAGING_COLUMNS:
            raise KeyError(name)
        return getattr(self.landing, name)

    def __iter__(self):
        return iter(STAGING_COLUMNS)

    def __len__(self) -> int:
        return len(STAGING_COLUMNS)
