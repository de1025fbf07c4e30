"""Publishing: reset, atomic runs, incremental merges, partitioned fact, appends."""

import pytest
from pyspark.sql import functions as F

from agreement import differences, duckdb_over
from starforge.plans import duckdb_sql, publish
from starforge.sources.tables import RunPublisher, published_run, read_published


def test_unfinished_run_is_never_published(spark, tmp_path):
    root = str(tmp_path / "wh")
    publish.warehouse_reset(spark, root)
    first = published_run(spark, root)
    run = RunPublisher(spark, root)
    run.write("dim_user", spark.createDataFrame([(1, None, "x", "x@y", "c", None)], publish.TABLE_SCHEMAS["dim_user"]))
    assert published_run(spark, root) == first
    assert read_published(spark, root, "dim_user").count() == 0


def test_library_jobs_agree_with_duckdb(spark, small_dir):
    con = duckdb_over(small_dir)
    for job, sql in [
        (publish.incremental_enrollment_load, duckdb_sql.INCREMENTAL_ENROLLMENT_LOAD_SQL),
        (publish.fact_partitioned_write, duckdb_sql.FACT_PARTITIONED_WRITE_SQL),
        (publish.table_append_job, duckdb_sql.TABLE_APPEND_SQL),
        (publish.constraint_check, duckdb_sql.CONSTRAINT_CHECK_SQL),
    ]:
        only_spark, only_duckdb, same = differences(job(spark, small_dir), con, sql)
        assert same and only_spark == [] and only_duckdb == [], job.__name__


def test_a_stopped_merge_can_be_repeated(spark, small_dir, tmp_path, monkeypatch):
    from starforge.plans.warehouse import Warehouse
    from starforge.sources.landing import Landing

    staging = Landing(spark, small_dir).staging()
    lines = staging["stg_enrollments"]
    half = lines.agg(F.max("load_seq")).first()[0] // 2
    early, late = lines.filter(F.col("load_seq") <= half), lines.filter(F.col("load_seq") > half)
    wh = Warehouse({**staging, "stg_enrollments": early})
    clean, stopped = (publish.EnrollmentStore(spark, str(tmp_path / n)) for n in ("clean", "stopped"))
    for store in (clean, stopped):
        store.initialise(wh.fact_enrollment, wh.reject_log)
    assert clean.merge(wh, late, "late")

    def stop(*args):
        raise RuntimeError("stopped")

    for step in ("_write_rejects", "_log_batch"):
        with monkeypatch.context() as patch:
            patch.setattr(stopped, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                stopped.merge(wh, late, "late")
    assert stopped.merge(wh, late, "late")
    assert not stopped.merge(wh, late, "late")
    for table in ("fact", "rejects"):
        got, want = (getattr(s, table)().drop("rejected_at", "part") for s in (stopped, clean))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
    # Judged in two batches or at once, the same lines are accepted.
    whole = Warehouse(staging).fact_enrollment
    assert stopped.fact().select(*whole.columns).exceptAll(whole).isEmpty() and whole.count() == stopped.fact().count()


def test_fact_partitions_prune(spark, small_dir, tmp_path):
    from starforge.plans.warehouse import warehouse_from

    path = str(tmp_path / "fact")
    publish.write_fact_by_month(warehouse_from(spark, small_dir).fact_enrollment, path)
    one = spark.read.parquet(path).filter(F.col("month") == "2025-03-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
