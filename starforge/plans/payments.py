"""Gateway payment jobs: cleansing, re-delivery deduplication and reconciliation.

A delivery is one distinct seven-field line; the gateway re-sends some
lines unchanged, so copies are counted once. All grouping is by partial
aggregates; the replayed reference that recurs everywhere is pre-aggregated
before any shuffle like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleanse import (
    blank_to_null,
    digits_or_null,
    lower_stripped,
    normalize_email,
    parse_date,
    signed_amount_stored,
    strip_text,
)
from starforge.plans.warehouse import Warehouse, warehouse_from
from starforge.sources.landing import ORDER, STAGING_COLUMNS, Landing

PAYMENT_FIELDS = STAGING_COLUMNS["stg_payments"]
PAID = "pagado"


def cleanse_payment_columns(df: DataFrame) -> list:
    """Typed payment columns computed from the raw text fields."""
    return [
        digits_or_null("payment_id").alias("payment_id"),
        normalize_email("email").alias("email"),
        parse_date("paid_on").alias("paid_on"),
        signed_amount_stored("amount").alias("amount"),
        blank_to_null(lower_stripped("method")).alias("method"),
        blank_to_null(lower_stripped("status")).alias("status"),
        blank_to_null(strip_text("payment_ref")).alias("payment_ref"),
    ]


def cleanse_payments(stg_payments: DataFrame) -> DataFrame:
    """One cleaned row per staged payment line, repeats included."""
    return stg_payments.select(ORDER, *cleanse_payment_columns(stg_payments))


def redelivery_groups(stg_payments: DataFrame) -> DataFrame:
    """One row per distinct delivery: raw fields, first load_seq and copies.

    Grouping treats NULL as equal to NULL, as a re-delivery would.
    """
    return stg_payments.groupBy(*PAYMENT_FIELDS).agg(
        F.min(ORDER).alias(ORDER), F.count(F.lit(1)).alias("copies")
    )


def cleansed_deliveries(stg_payments: DataFrame) -> DataFrame:
    """Distinct deliveries with their cleaned values."""
    groups = redelivery_groups(stg_payments)
    return groups.select(ORDER, "copies", *cleanse_payment_columns(groups))


def paid_by_email(deliveries: DataFrame) -> DataFrame:
    paid = deliveries.filter((F.col("status") == PAID) & F.col("amount").isNotNull())
    return paid.groupBy("email").agg(F.sum("amount").alias("paid"))


def reconciliation(wh: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Enrolled revenue against paid amount per known user e-mail."""
    users = wh.dim_user.select("user_sk", "email")
    enrolled = (
        wh.fact_enrollment.groupBy("user_sk")
        .agg(F.sum("amount").alias("enrolled"))
        .join(users, "user_sk", "inner")
        .select("email", "enrolled", F.lit(None).cast("decimal(20,2)").alias("paid"))
    )
    paid = (
        paid_by_email(deliveries)
        .join(users.select("email"), "email", "left_semi")
        .select("email", F.lit(None).cast("decimal(20,2)").alias("enrolled"), "paid")
    )
    zero = F.lit(0).cast("decimal(20,2)")
    both = enrolled.unionByName(paid).groupBy("email").agg(
        F.coalesce(F.sum("enrolled"), zero).cast("decimal(20,2)").alias("enrolled"),
        F.coalesce(F.sum("paid"), zero).cast("decimal(20,2)").alias("paid"),
    )
    return both.select(
        "email", "enrolled", "paid",
        (F.col("enrolled") - F.col("paid")).cast("decimal(21,2)").alias("difference"),
    )


def unmatched(deliveries: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Deliveries whose e-mail matches no loaded user, per e-mail."""
    orphans = deliveries.join(dim_user.select("email"), "email", "left_anti")
    return orphans.groupBy("email").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(20,2)"))
        .cast("decimal(20,2)")
        .alias("amount"),
        F.count_if(F.col("status") == PAID).alias("paid_deliveries"),
    )


def ref_repeats(deliveries: DataFrame) -> DataFrame:
    """References on two or more deliveries, with distinct e-mails and ids."""
    with_ref = deliveries.filter(F.col("payment_ref").isNotNull())
    return with_ref.groupBy("payment_ref").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct(blank_to_null(F.col("email"))).alias("emails"),
        F.countDistinct("payment_id").alias("payment_ids"),
    ).filter(F.col("deliveries") >= 2)


# -- jobs over a landing folder -----------------------------------------


def payments_cleansed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged payment line with typed, canonical values."""
    return cleanse_payments(Landing(spark, source_dir).stg_payments)


def payment_redelivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct delivery with its first position and copy count."""
    groups = redelivery_groups(Landing(spark, source_dir).stg_payments)
    return groups.select(ORDER, "payment_ref", "copies")


def payment_ref_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment references shared by several deliveries."""
    return ref_repeats(cleansed_deliveries(Landing(spark, source_dir).stg_payments))


def payment_enrollment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per known user, enrolled revenue against paid gateway amount."""
    landing = Landing(spark, source_dir)
    wh = warehouse_from(spark, source_dir)
    return reconciliation(wh, cleansed_deliveries(landing.stg_payments))


def unmatched_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment deliveries whose e-mail matches no loaded user."""
    landing = Landing(spark, source_dir)
    wh = warehouse_from(spark, source_dir)
    return unmatched(cleansed_deliveries(landing.stg_payments), wh.dim_user)
