"""Loads of single warehouse tables, each published together with the lines it rejected.

A load replaces the published table and its rejects in one commit, so a reader
never sees one without the other, and a load that is run again doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import surrogate_lookup
from starforge.operators.keys import surrogate_key
from starforge.operators.materialize import materialize
from starforge.operators.quality import Rule, mark_duplicates, tag_failures
from starforge.plans.payments import PAYMENT_FIELDS, cleanse_payment_columns
from starforge.plans.warehouse import (
    ORDER,
    REASON,
    build_dim_campaign,
    build_dim_course,
    build_dim_user,
    build_fact,
    rejects_of,
    warehouse_from,
)
from starforge.session import warehouse_root
from starforge.sources.landing import Landing
from starforge.sources.tables import RunPublisher, read_published

PAYMENT_COLUMNS = [
    "payment_sk", "user_sk", "payment_id", "paid_on", "amount", "method", "status", "payment_ref",
]


def tables_root(spark: SparkSession) -> str:
    """Where the tables of single loads are published."""
    return f"{warehouse_root(spark)}/tables"


def rejects_name(table: str) -> str:
    return f"{table}_rejects"


def publish_load(spark: SparkSession, root: str, name: str, table: DataFrame,
                 rejected: DataFrame | None = None) -> DataFrame:
    """Replace the published table `name` under `root`, and its rejects if there are any; returns the table."""
    publisher = RunPublisher(spark, root)
    tables = {name: table} | ({rejects_name(name): rejected} if rejected is not None else {})
    written = [publisher.write(n, df) for n, df in tables.items()]
    publisher.commit(list(tables))
    return written[0]


def published_table(spark: SparkSession, name: str) -> DataFrame:
    """The last published state of a loaded table, or of its rejects."""
    return read_published(spark, tables_root(spark), name)


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the user dimension: valid, first-per-e-mail users numbered in load order."""
    wh = warehouse_from(spark, source_dir)
    rejected = rejects_of(wh.judged_users, "stg_users", wh.rejected_at).drop("_stage")
    return publish_load(spark, tables_root(spark), "dim_user", build_dim_user(wh.judged_users), rejected)


def dim_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the course dimension: the first line per exact name with a parsable cost."""
    wh = warehouse_from(spark, source_dir)
    rejected = rejects_of(wh.judged_courses, "stg_courses", wh.rejected_at).drop("_stage")
    return publish_load(spark, tables_root(spark), "dim_course", build_dim_course(wh.judged_courses), rejected)


def dim_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the campaign dimension, with owner and objective from report notes."""
    wh = warehouse_from(spark, source_dir)
    rejected = rejects_of(wh.judged_campaigns, "stg_campaigns", wh.rejected_at).drop("_stage")
    table = build_dim_campaign(wh.judged_campaigns, wh.staging["stg_campaign_notes"])
    return publish_load(spark, tables_root(spark), "dim_campaign", table, rejected)


def fact_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the enrollment fact: valid, resolved, grain-unique lines in load order."""
    wh = warehouse_from(spark, source_dir)
    rejected = rejects_of(wh.judged_enrollments, "stg_enrollments", wh.rejected_at).drop("_stage")
    return publish_load(spark, tables_root(spark), "fact_enrollment", build_fact(wh.judged_enrollments), rejected)


def reject_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the log of every rejected staging line of the four builds, numbered in table order."""
    return publish_load(spark, tables_root(spark), "reject_log", warehouse_from(spark, source_dir).reject_log)


def judge_payments(stg_payments: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Payment lines with their cleaned values as `clean`, their user and their first failure, if any.

    A line is a duplicate if all its fields, as delivered, equal those of an earlier valid line.
    """
    lines = stg_payments.withColumn("clean", F.struct(*cleanse_payment_columns(stg_payments)))
    resolved = surrogate_lookup(lines, dim_user, F.col("clean.email"), "email", "user_sk")
    rules = [
        Rule("date_invalid", F.col("clean.paid_on").isNull()),
        Rule("amount_invalid", F.col("clean.amount").isNull()),
        Rule("user_unknown", F.col("user_sk").isNull()),
    ]
    tagged = materialize(tag_failures(resolved, rules, REASON), "tagged_payments")
    return mark_duplicates(tagged, PAYMENT_FIELDS, ORDER, "payment_duplicate", REASON)


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the gateway payments of known users as a fact, whatever their status."""
    wh = warehouse_from(spark, source_dir)
    judged = materialize(judge_payments(Landing(spark, source_dir).stg_payments, wh.dim_user), "judged_payments")
    accepted = judged.filter(F.col(REASON).isNull()).select(ORDER, "user_sk", "clean.*")
    fact = surrogate_key(accepted, "payment_sk", ORDER).select(*PAYMENT_COLUMNS)
    rejected = judged.filter(F.col(REASON).isNotNull()).select(ORDER, "payment_id", REASON)
    return publish_load(spark, tables_root(spark), "fact_payment", fact, rejected)
