"""Approximate, sampling and identity jobs checked against exact or brute-force answers."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from agreement import duckdb_over
from starforge.plans import identity
from starforge.plans.warehouse import warehouse_from


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return warehouse_from(spark, small_dir)


@pytest.fixture(scope="module")
def exact(small_dir):
    return duckdb_over(small_dir)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_payer_components_match_union_find(spark):
    # Made-up payer lines: a chain through shared references, a hub reference and loners.
    rows = [(i, e, r) for i, (e, r) in enumerate([
        ("d@x", "R1"), ("c@x", "R1"), ("c@x", "R2"), ("b@x", "R2"), ("b@x", "R3"), ("a@x", "R3"),
        ("z@x", "HUB"), ("y@x", "HUB"), ("w@x", "HUB"), ("q@x", None), ("", "R9"), ("v@x", "R9"),
    ])]
    df = spark.createDataFrame(rows, "load_seq long, email string, payment_ref string")
    got = {r["email"]: (r["component"], r["component_size"]) for r in identity.payer_components(df).collect()}
    nodes = {e for _, e, _ in rows if e}
    by_ref = defaultdict(list)
    for _, e, r in rows:
        if e and r:
            by_ref[r].append(e)
    pairs = [(g[0], x) for g in by_ref.values() for x in g[1:]]
    assert got == _union_find(pairs, nodes)


def test_payer_components_on_landing_data(spark, small_dir):
    from starforge.plans.payments import cleanse_payments
    from starforge.sources.landing import Landing

    cleaned = cleanse_payments(Landing(spark, small_dir).stg_payments)
    rows = cleaned.select("email", "payment_ref").collect()
    nodes = {r["email"] for r in rows if r["email"]}
    by_ref = defaultdict(set)
    for r in rows:
        if r["email"] and r["payment_ref"] is not None:
            by_ref[r["payment_ref"]].add(r["email"])
    pairs = [(min(g), x) for g in by_ref.values() for x in g]
    got = {r["email"]: (r["component"], r["component_size"])
           for r in identity.payer_components(cleaned).collect()}
    assert got == _union_find(pairs, nodes)


def test_near_duplicates_find_typed_at(spark):
    # Made-up user lines: one address typed with ' at ', one unrelated person.
    rows = [(1, "1", "Ana Ruiz", "ana.ruiz@x.test", "cdmx", "2026-01-01", "ig"),
            (2, "2", "Ana Ruiz", "ana.ruiz at x.test", "cdmx", "2026-01-01", "ig"),
            (3, "3", "Bo Li", "bo@x.test", "cdmx", "2026-01-01", "ig")]
    df = spark.createDataFrame(rows, "load_seq long, source_id string, name string, email string, "
                               "city string, signup_date string, signup_channel string")
    got = identity.near_duplicates(df).filter(F.col("matched_by") == "canonical_address").collect()
    assert sorted(r["load_seq"] for r in got) == [1, 2]
    assert {r["group_first_load_seq"] for r in got} == {1}


def test_city_classifier_held_out_accuracy(spark, small_dir):
    from starforge.functions.labels import city_is_mapped, normalize_city

    judged = warehouse_from(spark, small_dir).judged_users
    mapped = judged.filter(city_is_mapped("city"))
    held = F.pmod(F.xxhash64("load_seq"), F.lit(5)) == 0
    counts, constants = identity.train_city_model(mapped.filter(~held))
    test = mapped.filter(held).select(
        F.col("city").alias("value"), F.lower(F.trim("city")).alias("text"),
        normalize_city("city").alias("label"))
    predicted = identity.classify_cities(test.select("value", "text").distinct(), counts, constants)
    scored = test.join(predicted, "value").select((F.col("label") == F.col("predicted_label")).alias("ok"))
    total = scored.count()
    assert total > 0
    assert scored.filter("ok").count() / total >= 0.9
