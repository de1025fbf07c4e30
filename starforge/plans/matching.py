"""Rows of one group set against each other: payments for enrollments, courses with common users.

A group may hold a third of all rows, so no step needs a whole group in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.keys import surrogate_key
from starforge.operators.materialize import materialize
from starforge.plans.payments import PAID, cleansed_deliveries
from starforge.plans.warehouse import ORDER, warehouse_from
from starforge.sources.landing import Landing

COMPANIONS = 5

# Courses of one user that a task sets against as many others.
BLOCK = 512

# Pairs of courses, counted once for each common user, that a task forms on average.
TASK_PAIRS = 1_000_000


def match_payments(enrollments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each enrollment with the delivery that has the same place among those of its email and amount.

    `enrollments` has enrollment_sk, email, amount and enrolled_on, `deliveries` load_seq, email, amount and
    paid_on. Both are taken in order of date, undated ones last. Being joined by place, no
    delivery is used twice, and equal pairs of email and amount don't meet in one task.
    """
    pair = ("email", "amount")
    wanted = surrogate_key(enrollments, "nth", ["enrolled_on", "enrollment_sk"], within=pair)
    paid = deliveries.withColumn("_undated", F.col("paid_on").isNull())
    offered = surrogate_key(paid, "nth", ["_undated", "paid_on", ORDER], within=pair).select(
        *(F.col(c).alias(f"_{c}") for c in (*pair, "nth")), F.col(ORDER).alias("payment_seq"), "paid_on")
    same = [F.col(c) == F.col(f"_{c}") for c in (*pair, "nth")]
    return wanted.join(offered, same, "left").select("enrollment_sk", *pair, "payment_seq", "paid_on")


def enrollment_payment_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each enrollment with one paid delivery of its user and amount, to find those that none covers."""
    wh = warehouse_from(spark, source_dir)
    enrollments = wh.fact_enrollment.join(wh.dim_user.select("user_sk", "email"), "user_sk").select(
        "enrollment_sk", "email", "amount", "enrolled_on")
    deliveries = cleansed_deliveries(Landing(spark, source_dir).stg_payments)
    paid = deliveries.filter((F.col("status") == PAID) & F.col("amount").isNotNull())
    return match_payments(materialize(enrollments, "enrollments"), materialize(
        paid.select(ORDER, "email", "amount", "paid_on"), "paid"))


def shared_users(taken: DataFrame, block: int = BLOCK) -> DataFrame:
    """course_sk, other_sk and `shared_users` of all ordered pairs of courses with a common user.

    `taken` has distinct pairs of user_sk and course_sk. Courses are dealt to parts, and every two parts meet in a
    task of their own. It gets each user's courses in them as two lists of about `block` courses at most, and counts its
    pairs where it forms them. So the pairs, whose number grows with the square of a user's courses, are never shuffled.
    """
    size = F.col("count")
    most, pairs = taken.groupBy("user_sk").count().agg(F.max(size), F.sum(size * (size - 1) / 2)).first()
    parts = max(1, math.ceil((most or 0) / block), math.ceil(math.sqrt(2 * (pairs or 0) / TASK_PAIRS)))
    lists = taken.repartition("user_sk").groupBy(
        "user_sk", F.pmod(F.xxhash64("course_sk"), F.lit(parts)).cast("int").alias("part")
    ).agg(F.collect_list("course_sk").alias("courses"))
    users = lists.groupBy("user_sk").agg(F.collect_list(F.struct("part", "courses")).alias("lists"))
    left = users.select(F.explode("lists").alias("left"), "lists")
    met = left.select("left", F.explode(F.filter("lists", lambda x: x["part"] >= F.col("left.part"))).alias("right"))
    dealt = met.select(
        F.col("left.part").alias("row"), F.col("right.part").alias("column"),
        F.col("left.courses").alias("left"), F.col("right.courses").alias("right"),
    ).repartition(parts * (parts + 1) // 2, "row", "column")
    formed = dealt.select("row", "column", F.explode("left").alias("one"), "right").select(
        "row", "column", "one", F.explode("right").alias("two"))
    once = (F.col("row") < F.col("column")) | (F.col("one") < F.col("two"))
    counted = formed.filter(once).groupBy("row", "column", "one", "two").agg(F.count(F.lit(1)).alias("shared_users"))
    both = F.array(*(F.struct(F.col(a).alias("course_sk"), F.col(b).alias("other_sk"))
                     for a, b in (("one", "two"), ("two", "one"))))
    return counted.select(F.explode(both).alias("pair"), "shared_users").select("pair.*", "shared_users")


def course_companions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each course the five others that most of its users also took."""
    wh = warehouse_from(spark, source_dir)
    taken = materialize(wh.fact_enrollment.select("user_sk", "course_sk").distinct(), "taken")
    names = wh.dim_course.select("course_sk", "course_name")
    pairs = shared_users(taken).join(
        names.select(F.col("course_sk").alias("other_sk"), F.col("course_name").alias("companion")), "other_sk")
    best = Window.partitionBy("course_sk").orderBy(F.desc("shared_users"), "companion")
    return (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= COMPANIONS)
            .join(names, "course_sk").select("course_name", "rank", "companion", "shared_users"))
