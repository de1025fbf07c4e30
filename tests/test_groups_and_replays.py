"""Matching, companions, profile versions and replays on small hand-made rows, dominant groups among them."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import permutations

from starforge.operators.keys import surrogate_key
from starforge.plans.history import user_versions
from starforge.plans.loads import judge_payments, publish_load, rejects_name
from starforge.plans.matching import match_payments, shared_users
from starforge.sources.landing import STAGING_COLUMNS
from starforge.sources.tables import read_published

DAY = dt.date(2026, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_numbering_within_a_group_spans_buckets(spark):
    rows = [("hot", i * 3) for i in range(500)] + [("a", 7), (None, 1), (None, 900)]
    keyed = surrogate_key(spark.createDataFrame(rows, "g string, at bigint"), "nth", "at", width=50, within=("g",))
    got = sorted((str(r.g), r.at, r.nth) for r in keyed.collect())
    assert got == sorted([("hot", 3 * i, i + 1) for i in range(500)] + [("a", 7, 1), ("None", 1, 1), ("None", 900, 2)])


def test_each_delivery_is_used_once_in_order_of_date(spark):
    price, other = Decimal("10.00"), Decimal("12.50")
    enrollments = [(i, "hot@x.org", price, day(i % 7)) for i in range(1, 301)] + [(900, "b@x.org", other, day(3))]
    deliveries = [(i, "hot@x.org", price, day(i % 5) if i % 50 else None) for i in range(1, 201)]
    deliveries += [(800, "b@x.org", price, day(1))]
    got = match_payments(
        spark.createDataFrame(enrollments, "enrollment_sk bigint, email string, amount decimal(10,2), enrolled_on date"),
        spark.createDataFrame(deliveries, "load_seq bigint, email string, amount decimal(10,2), paid_on date")).collect()
    used = [r.payment_seq for r in got if r.payment_seq is not None]
    assert len(got) == 301 and sorted(used) == list(range(1, 201))
    first = sorted((e[3], e[0]) for e in enrollments[:300])[:200]
    then = sorted((d[3] is None, d[3] or DAY, d[0]) for d in deliveries[:200])
    assert {r.enrollment_sk: r.payment_seq for r in got if r.payment_seq} == {
        e[1]: d[2] for e, d in zip(first, then)}


def test_courses_of_a_user_with_very_many(spark):
    taken = {(1, c) for c in range(60)} | {(u, c) for u in range(2, 9) for c in (u, u + 1, 5)}
    want = Counter((a, b) for u in range(1, 9) for a, b in permutations([c for v, c in taken if v == u], 2))
    got = shared_users(spark.createDataFrame(sorted(taken), "user_sk bigint, course_sk bigint"), block=7).collect()
    assert {(r.course_sk, r.other_sk): r.shared_users for r in got} == want and len(got) == len(want)


def test_pairs_of_courses_are_counted_in_the_task_that_forms_them(spark, capsys):
    shared_users(spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "user_sk bigint, course_sk bigint")).explain()
    after_last_shuffle = capsys.readouterr().out.split("Exchange")[0]
    assert "explode(left" in after_last_shuffle and "explode(right" in after_last_shuffle


def test_versions_open_only_when_a_profile_changes(spark):
    at = [dt.datetime(2026, 1, i + 1) for i in range(6)]
    profiles = [("Ana", "A"), ("Ana", "A"), ("Ana", None), ("Ana", None), ("Ana", "A"), ("Eva", "A")]
    rows = [(i, at[i], "a@x.org", *p, DAY) for i, p in enumerate(profiles)] + [(9, at[2], "b@x.org", None, None, None)]
    lines = spark.createDataFrame(
        rows, "load_seq bigint, landed_at timestamp, email string, name string, city string, signup_date date")
    got = sorted(tuple(r)[:4] + tuple(r)[5:] for r in user_versions(lines).collect())
    assert got == [
        ("a@x.org", 1, "Ana", "A", at[0], at[2]), ("a@x.org", 2, "Ana", None, at[2], at[4]),
        ("a@x.org", 3, "Ana", "A", at[4], at[5]), ("a@x.org", 4, "Eva", "A", at[5], None), ("b@x.org", 1, None, None, at[2], None)]


def test_payments_are_accepted_or_rejected_once(spark):
    fields = STAGING_COLUMNS["stg_payments"]
    line = dict(payment_id="1", email="A@x.org ", paid_on="2026-01-02", amount="-5", method=None, payment_ref="T", status="")
    changes = [{}, {}, {"paid_on": "?"}, {"amount": "free"}, {"email": "no@x.org"}, {"payment_ref": None}, {"payment_ref": None}]
    rows = [(i, *((line | c)[f] for f in fields)) for i, c in enumerate(changes)]
    stg = spark.createDataFrame(rows, "load_seq bigint, " + ", ".join(f"{f} string" for f in fields))
    users = spark.createDataFrame([(3, "a@x.org")], "user_sk bigint, email string")
    got = {r.load_seq: r.reason_code for r in judge_payments(stg, users).collect()}
    assert got == {0: None, 1: "payment_duplicate", 2: "date_invalid", 3: "amount_invalid", 4: "user_unknown",
                   5: None, 6: "payment_duplicate"}


def test_a_load_replaces_its_table_and_rejects_together(spark, tmp_path):
    root = str(tmp_path)
    for rows in (5, 3):
        publish_load(spark, root, "t", spark.range(rows), spark.range(2 * rows))
    publish_load(spark, root, "other", spark.range(1))
    assert [read_published(spark, root, n).count() for n in ("t", rejects_name("t"), "other")] == [3, 6, 1]
