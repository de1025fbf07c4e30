"""Reports over the star schema.

Every aggregate is a partial (map-side) aggregate, so a hot campaign or a
heavy user is pre-aggregated before the shuffle. Fact rows are aggregated
by surrogate key first and joined to dimension names afterwards, which
keeps the joins small. Windows only run over already-aggregated rows.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.warehouse import Warehouse, star_course, warehouse_from
from starforge.sources.landing import Landing


def zero_money():
    return F.lit(0).cast("decimal(20,2)")


def revenue_by_campaign_report(wh: Warehouse) -> DataFrame:
    """Enrollments and revenue per campaign and channel, highest revenue first."""
    per_campaign = wh.fact_enrollment.groupBy("campaign_sk").agg(
        F.count(F.lit(1)).alias("enrollments"), F.sum("amount").alias("revenue")
    )
    joined = per_campaign.join(wh.dim_campaign, "campaign_sk", "inner")
    return joined.select("campaign_name", "channel", "enrollments", "revenue").orderBy(
        F.desc("revenue"), "campaign_name"
    )


def revenue_by_course_report(wh: Warehouse) -> DataFrame:
    """Enrollments, revenue and mean progress per course, highest revenue first."""
    per_course = wh.fact_enrollment.groupBy("course_sk").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.sum("amount").alias("revenue"),
        F.avg(F.col("progress").cast("double")).alias("avg_progress"),
    )
    joined = per_course.join(wh.dim_course, "course_sk", "inner")
    return joined.select(
        "course_name", "category", "modality", "enrollments", "revenue", "avg_progress"
    ).orderBy(F.desc("revenue"), "course_name")


def order_by_revenue_report(report: DataFrame) -> DataFrame:
    """Positions 1..N by revenue, highest first, over a per-campaign report.

    The report holds one row per campaign, so the ordering window runs over
    that small aggregate, not over fact rows.
    """
    w = Window.orderBy(F.desc("revenue"), F.col("campaign_name"))
    return report.select(
        F.row_number().over(w).cast("bigint").alias("position"), "campaign_name", "revenue"
    )


def reject_report_rows(reject_log: DataFrame) -> DataFrame:
    """Every reject by ascending id, with the total count on each row."""
    total = reject_log.count()
    return reject_log.select(
        "reject_id", "source_table", "source_id", "reason", "rejected_at",
        F.lit(total).cast("bigint").alias("total"),
    ).orderBy("reject_id")


def _labelled_counts(parts: list[tuple[str, DataFrame]], value: str) -> DataFrame:
    union = None
    for i, (label, df) in enumerate(parts):
        one = df.agg(F.count(F.lit(1)).alias(value)).select(
            F.lit(i).alias("_pos"), F.lit(label).alias("table_name"), value
        )
        union = one if union is None else union.unionByName(one)
    return union.orderBy("_pos").drop("_pos")


def control_totals_report(stg_users: DataFrame, wh: Warehouse) -> DataFrame:
    """The five load-control counts; source users count staging again."""
    return _labelled_counts(
        [
            ("src_users", stg_users),
            ("stg_users", stg_users),
            ("dim_user", wh.dim_user),
            ("fact_enrollment", wh.fact_enrollment),
            ("reject_log", wh.reject_log),
        ],
        "total",
    )


def load_counts_report(staging: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Rows written to each of the eleven warehouse tables."""
    parts = list(staging.items()) + list(wh.tables().items())
    return _labelled_counts(parts, "rows")


# The formatting function runs in Python workers; ship it with the task so a
# worker needs no copy of this package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _percent_text(values: pd.Series) -> pd.Series:
    # Python's float formatting rounds the exact binary value, ties to even.
    return values.map(lambda v: None if pd.isna(v) else f"{v:.1f}%")


_one_decimal_percent = F.pandas_udf(_percent_text, T.StringType())


def format_measures_report(course_report: DataFrame) -> DataFrame:
    """Revenue as '$1,234.50' and mean progress as '25.0%'.

    The percentage goes through a vectorised pandas function because it
    must round the exact binary double, ties to even; it runs on the
    per-course report, one row per course.
    """
    return course_report.select(
        "course_name",
        F.concat(F.lit("$"), F.format_number(F.col("revenue"), 2)).alias("revenue_text"),
        _one_decimal_percent(F.col("avg_progress")).alias("progress_text"),
    )


# -- analytic reports ----------------------------------------------------


def revenue_by_month_report(fact: DataFrame) -> DataFrame:
    month = F.trunc("enrolled_on", "month").alias("month")
    return fact.groupBy(month).agg(
        F.count(F.lit(1)).alias("enrollments"), F.sum("amount").alias("revenue")
    )


def revenue_by_city_report(wh: Warehouse) -> DataFrame:
    per_user = wh.fact_enrollment.groupBy("user_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    joined = per_user.join(wh.dim_user.select("user_sk", "city"), "user_sk", "inner")
    return joined.groupBy("city").agg(
        F.sum("n").alias("enrollments"),
        F.count(F.lit(1)).alias("users"),
        F.sum("s").cast("decimal(20,2)").alias("revenue"),
    )


def campaign_budget_return_report(wh: Warehouse) -> DataFrame:
    per_campaign = wh.fact_enrollment.groupBy("campaign_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    joined = wh.dim_campaign.join(per_campaign, "campaign_sk", "left")
    revenue = F.coalesce(F.col("s"), zero_money())
    return joined.select(
        "campaign_name",
        "budget",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("enrollments"),
        revenue.alias("revenue"),
        F.when(F.col("budget") != 0, revenue.cast("double") / F.col("budget").cast("double"))
        .alias("return_ratio"),
    )


def user_activity_summary_report(wh: Warehouse) -> DataFrame:
    per_user = wh.fact_enrollment.groupBy("user_sk").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.countDistinct("course_sk").alias("courses"),
        F.sum("amount").alias("revenue"),
        F.min("enrolled_on").alias("first_enrolled"),
        F.max("enrolled_on").alias("last_enrolled"),
    )
    joined = per_user.join(wh.dim_user.select("user_sk", "email"), "user_sk", "inner")
    return joined.select(
        "user_sk", "email", "enrollments", "courses", "revenue", "first_enrolled", "last_enrolled"
    )


LEVELS = {0: "category_modality", 1: "category", 3: "total"}


def course_category_rollup_report(star: DataFrame) -> DataFrame:
    """Rollup of (category, modality) with a level label per grouping set."""
    gid = F.grouping_id("category", "modality")
    agg = star.rollup("category", "modality").agg(
        gid.alias("_gid"),
        F.count(F.lit(1)).alias("enrollments"),
        F.sum("amount").alias("revenue"),
    )
    level = F.when(F.col("_gid") == 0, LEVELS[0]).when(F.col("_gid") == 1, LEVELS[1]).otherwise(
        LEVELS[3]
    )
    return agg.select(level.alias("level"), "category", "modality", "enrollments", "revenue")


def signup_cohort_revenue_report(wh: Warehouse) -> DataFrame:
    per_user_month = wh.fact_enrollment.groupBy(
        "user_sk", F.trunc("enrolled_on", "month").alias("activity_month")
    ).agg(F.sum("amount").alias("s"))
    cohorts = wh.dim_user.select("user_sk", F.trunc("signup_date", "month").alias("cohort_month"))
    joined = per_user_month.join(cohorts, "user_sk", "inner")
    return joined.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("users"), F.sum("s").cast("decimal(20,2)").alias("revenue")
    )


def progress_band(progress) -> F.Column:
    p = F.col(progress) if isinstance(progress, str) else progress
    return (
        F.when(p <= 24, "0-24")
        .when(p <= 49, "25-49")
        .when(p <= 74, "50-74")
        .when(p <= 100, "75-100")
        .otherwise(">100")
    )


def progress_band_distribution_report(star: DataFrame) -> DataFrame:
    counts = star.groupBy("modality", progress_band("progress").alias("band")).agg(
        F.count(F.lit(1)).alias("enrollments")
    )
    per_modality = Window.partitionBy("modality")
    return counts.select(
        "modality",
        "band",
        "enrollments",
        (F.col("enrollments") / F.sum("enrollments").over(per_modality)).alias("share"),
    )


def top_courses_by_campaign_report(wh: Warehouse, top: int = 3) -> DataFrame:
    """Courses ranked by revenue within each campaign; ties share a rank."""
    pairs = wh.fact_enrollment.groupBy("campaign_sk", "course_sk").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("enrollments")
    )
    w = Window.partitionBy("campaign_sk").orderBy(F.desc("revenue"))
    ranked = pairs.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= top)
    named = ranked.join(wh.dim_campaign.select("campaign_sk", "campaign_name"), "campaign_sk").join(
        wh.dim_course.select("course_sk", "course_name"), "course_sk"
    )
    return named.select("campaign_name", "course_name", "revenue", "enrollments", "rank")


def monthly_running_revenue_report(wh: Warehouse) -> DataFrame:
    monthly = wh.fact_enrollment.groupBy(
        "campaign_sk", F.trunc("enrolled_on", "month").alias("month")
    ).agg(F.sum("amount").alias("revenue"))
    w = Window.partitionBy("campaign_sk").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = monthly.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(20,2)"))
    named = running.join(wh.dim_campaign.select("campaign_sk", "campaign_name"), "campaign_sk")
    return named.select("campaign_name", "month", "revenue", "running_revenue")


def price_deviation_report_rows(wh: Warehouse) -> DataFrame:
    costs = wh.dim_course.select("course_sk", "course_name", "base_cost")
    # The list price joins every fact row, so its course table is tiny next
    # to the fact; the planner decides the strategy from its real size.
    rows = wh.fact_enrollment.select("course_sk", "amount").join(costs, "course_sk", "inner")
    ratio = F.when(
        F.col("base_cost") != 0, F.col("amount").cast("double") / F.col("base_cost").cast("double")
    )
    return rows.groupBy("course_name", "base_cost").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_if(F.col("amount") < F.col("base_cost")).alias("below_list"),
        F.count_if(F.col("amount") > F.col("base_cost")).alias("above_list"),
        F.avg(ratio).alias("mean_ratio"),
    )


# -- jobs over a landing folder -----------------------------------------


def revenue_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment count and revenue per campaign and channel, highest first."""
    return revenue_by_campaign_report(warehouse_from(spark, source_dir))


def revenue_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment count, revenue and mean progress per course, highest first."""
    return revenue_by_course_report(warehouse_from(spark, source_dir))


def order_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign revenue report ranked 1..N by revenue."""
    return order_by_revenue_report(revenue_by_campaign_report(warehouse_from(spark, source_dir)))


def reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reject by ascending id with the total count."""
    return reject_report_rows(warehouse_from(spark, source_dir).reject_log)


def control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source users, staged users, user dimension, facts and rejects."""
    landing = Landing(spark, source_dir)
    wh = warehouse_from(spark, source_dir)
    return control_totals_report(landing.stg_users, wh)


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded into each of the eleven warehouse tables."""
    landing = Landing(spark, source_dir)
    wh = Warehouse(landing.staging())
    return load_counts_report(landing.staging(), wh)


def format_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The course report's revenue and progress as display text."""
    return format_measures_report(revenue_by_course_report(warehouse_from(spark, source_dir)))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly enrollment count and revenue."""
    return revenue_by_month_report(warehouse_from(spark, source_dir).fact_enrollment)


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments, distinct buyers and revenue per normalised city."""
    return revenue_by_city_report(warehouse_from(spark, source_dir))


def campaign_budget_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue against budget for every accepted campaign."""
    return campaign_budget_return_report(warehouse_from(spark, source_dir))


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buying user: enrollments, courses, revenue, first and last dates."""
    return user_activity_summary_report(warehouse_from(spark, source_dir))


def course_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments and revenue by category and modality with subtotals."""
    return course_category_rollup_report(star_course(warehouse_from(spark, source_dir)))


def signup_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers and revenue per signup cohort and enrollment month."""
    return signup_cohort_revenue_report(warehouse_from(spark, source_dir))


def progress_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments per modality and progress band, with shares."""
    return progress_band_distribution_report(star_course(warehouse_from(spark, source_dir)))


def top_courses_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three highest-revenue courses of each campaign, ties included."""
    return top_courses_by_campaign_report(warehouse_from(spark, source_dir))


def monthly_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and month: revenue and cumulative revenue."""
    return monthly_running_revenue_report(warehouse_from(spark, source_dir))


def price_deviation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course: rows paid below and above list, and the mean paid-to-list ratio."""
    return price_deviation_report_rows(warehouse_from(spark, source_dir))
