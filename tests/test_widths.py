"""Enrollment lines stay narrow, and are shuffled no more often than needed (made-up rows)."""

import datetime as dt

import pytest

from starforge.operators.keys import surrogate_key
from starforge.operators.quality import mark_duplicates
from starforge.plans.warehouse import judge_resolved_enrollments, resolve_enrollment_keys
from starforge.sources.landing import STAGING_COLUMNS


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def exchanges(df) -> int:
    """Shuffles by hash above the scan of the left side, in the plan before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_resolved_lines_keep_a_name_only_where_the_dimension_lacks_it(spark):
    lines = spark.createDataFrame(
        [(1, "7", " Eva@x.org", "Yoga ", "Sol", "2026-02-03", "5", "1"), (2, "8", "no@x.org", "Box", None, "x", "5", "1")],
        "load_seq bigint, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS["stg_enrollments"]))
    resolved = resolve_enrollment_keys(
        lines, spark.createDataFrame([(1, "eva@x.org")], "user_sk bigint, email string"),
        spark.createDataFrame([(2, "Yoga")], "course_sk bigint, course_name string"),
        spark.createDataFrame([(3, "Sol")], "campaign_sk bigint, campaign_name string"))
    assert not {"email", "course_name", "campaign_name", "enrolled_on"} & set(resolved.columns)
    columns = ["user_sk", "course_sk", "campaign_sk", "email_key", "course_key", "campaign_key"]
    assert [tuple(r) for r in resolved.orderBy("load_seq").select(*columns).collect()] == [
        (1, 2, 3, None, None, None), (None, None, None, "no@x.org", "Box", "")]


def test_numbering_shuffles_rows_once(no_broadcast):
    rows = no_broadcast.createDataFrame([(5,), (None,), (40_000,), (3,)], "load_seq bigint")
    keyed = surrogate_key(rows, "key", "load_seq")
    # The rows, the same rows for the sizes of the buckets, and their offsets.
    assert exchanges(keyed) == 3
    assert sorted((r.key, r.load_seq) for r in keyed.collect()) == [(1, None), (2, 3), (3, 5), (4, 40_000)]


def test_first_positions_are_shuffled_once(no_broadcast):
    rows = no_broadcast.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, None, "bad"), (4, "b", None), (5, "a", "bad")],
        "load_seq bigint, name string, reason_code string")
    marked = mark_duplicates(rows, ["name"], "load_seq", "twice", null_keys=False)
    assert exchanges(marked) == 2
    assert [r.reason_code for r in marked.orderBy("load_seq").collect()] == [None, "twice", "bad", None, "bad"]


def test_rejected_lines_skip_the_duplicate_check(spark):
    line = "bigint, user_sk bigint, course_sk bigint, campaign_sk bigint, enrolled_date date, reason_code string"
    day = dt.date(2026, 1, 1)
    tagged = spark.createDataFrame(
        [(1, 1, 1, 1, day, "amount_invalid"), (2, 1, 1, 1, day, None), (3, 1, 1, 1, day, None)], f"load_seq {line}")
    judged = judge_resolved_enrollments(None, tagged=tagged)
    assert judged._jdf.queryExecution().optimizedPlan().nodeName() == "Union"
    assert sorted((r["load_seq"], r["reason_code"]) for r in judged.collect()) == [
        (1, "amount_invalid"), (2, None), (3, "enrollment_duplicate")]


def test_duplicates_are_found_where_users_were_looked_up(no_broadcast):
    emails = ["eva@x.org", " EVA@x.org", "eva@x.org", None, None, "no@x.org", "eva at x.org"]
    amounts = ["-", "5", "5", "5", "5", "5", "5"]
    lines = no_broadcast.createDataFrame(
        [(i, "7", e, "Yoga", "Sol", "2026-02-03", a, "1") for i, (e, a) in enumerate(zip(emails, amounts))],
        "load_seq bigint, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS["stg_enrollments"]))
    resolved = resolve_enrollment_keys(
        lines, no_broadcast.createDataFrame([(1, "eva@x.org")], "user_sk bigint, email string"),
        no_broadcast.createDataFrame([(2, "Yoga")], "course_sk bigint, course_name string"),
        no_broadcast.createDataFrame([(3, "Sol")], "campaign_sk bigint, campaign_name string"))
    judged = judge_resolved_enrollments(resolved)
    assert exchanges(judged) == exchanges(resolved)
    assert "user_key" not in judged.columns
    assert [(r.reason_code, r.email_key) for r in judged.orderBy("load_seq").collect()] == [
        ("amount_invalid", None), (None, None), ("enrollment_duplicate", None), ("user_unknown", ""), ("user_unknown", ""),
        ("user_unknown", "no@x.org"), ("user_unknown", "eva at x.org")]
