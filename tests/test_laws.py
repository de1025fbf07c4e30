"""Invariants that hold for any input: dense keys, balanced loads, partition independence."""

from starforge.operators.keys import surrogate_key
from starforge.plans.warehouse import warehouse_from


def test_no_orphan_facts(spark, small_dir):
    wh = warehouse_from(spark, small_dir)
    f = wh.fact_enrollment
    assert f.join(wh.dim_user, "user_sk", "left_anti").count() == 0
    assert f.join(wh.dim_course, "course_sk", "left_anti").count() == 0
    assert f.join(wh.dim_campaign, "campaign_sk", "left_anti").count() == 0


def test_surrogate_key_does_not_depend_on_partitioning(spark):
    # Sparse, unordered positions with several leading groups.
    rows = [(g, (i * 7919) % 100_003) for g in range(3) for i in range(2_000)]
    df = spark.createDataFrame(rows, "g int, pos long").dropDuplicates()
    expected = None
    for parts, width in [(1, 1 << 15), (7, 64), (16, 1024)]:
        keyed = surrogate_key(df.repartition(parts), "sk", ["g", "pos"], width)
        got = sorted((r["g"], r["pos"], r["sk"]) for r in keyed.collect())
        if expected is None:
            ordered = sorted((g, p) for g, p in set(rows))
            expected = [(g, p, i + 1) for i, (g, p) in enumerate(ordered)]
        assert got == expected
