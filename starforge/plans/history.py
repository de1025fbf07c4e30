"""What changes after a first load: versions of user profiles, and rejected enrollments that become valid."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleanse import date_or_default, normalize_email, strip_text
from starforge.functions.labels import normalize_city
from starforge.operators.keys import surrogate_key
from starforge.operators.materialize import materialize
from starforge.operators.quality import drop_blank_rows
from starforge.plans.loads import publish_load, tables_root
from starforge.plans.warehouse import (
    ORDER,
    REASON,
    Warehouse,
    fact_rows,
    judge_resolved_enrollments,
    resolve_enrollment_keys,
)
from starforge.session import fresh_folder, warehouse_root
from starforge.sources.landing import STAGING_COLUMNS, Landing, stage_sheet

PROFILE = ["name", "city", "signup_date"]


def user_versions(lines: DataFrame) -> DataFrame:
    """Every version of each user's profile, with its period of validity.

    `lines` has load_seq, landed_at, email and the PROFILE columns. A line opens a version if its profile
    differs from that of the line before it. Lines and versions are numbered within their
    email and joined to the next number, so an email with very many lines doesn't gather in one task.
    """
    lines = materialize(surrogate_key(lines, "nth", ORDER, within=("email",)), "user_lines")
    earlier = lines.select(F.col("email").alias("_email"), (F.col("nth") + 1).alias("_nth"),
                           F.struct(*PROFILE).alias("_profile"))
    opened = lines.join(earlier, (F.col("email") == F.col("_email")) & (F.col("nth") == F.col("_nth")), "left").filter(
        F.col("_email").isNull() | ~F.struct(*PROFILE).eqNullSafe(F.col("_profile")))
    versions = materialize(surrogate_key(
        opened.select("email", *PROFILE, ORDER, F.col("landed_at").alias("valid_from")), "version", ORDER, within=("email",)),
        "user_versions")
    later = versions.select(F.col("email").alias("_email"), (F.col("version") - 1).alias("_version"),
                            F.col("valid_from").alias("valid_to"))
    return versions.join(later, (F.col("email") == F.col("_email")) & (F.col("version") == F.col("_version")), "left").select(
        "email", F.col("version").cast("int").alias("version"), *PROFILE, "valid_from", "valid_to")


def dim_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every version of the users' profiles, where the user dimension keeps only the first line."""
    raw = drop_blank_rows(Landing(spark, source_dir).raw("user_rows"), STAGING_COLUMNS["stg_users"])
    lines = raw.select(
        ORDER, "landed_at", normalize_email("email").alias("email"), strip_text("name").alias("name"),
        normalize_city("city").alias("city"), date_or_default("signup_date").alias("signup_date"),
    ).filter(F.col("email").contains("@"))
    return publish_load(spark, tables_root(spark), "dim_user_history", user_versions(lines))


class VerdictStore:
    """A stored enrollment fact with the verdicts on the lines that it lacks.

    Each step writes new files and then one line in the log. The fact is made of the files of all logged
    steps, and the rejects are those of the last one. So a step that stopped left no trace, and both
    tables change together.
    """

    LOG = "step int, part string, last_key bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _steps(self) -> list:
        """One row for each step, in order."""
        return self.spark.read.schema(self.LOG).parquet(f"{self.root}/_log").orderBy("step").collect()

    def fact(self) -> DataFrame:
        """Fact rows with the `load_seq` of their line."""
        return self.spark.read.parquet(*[f"{self.root}/{s['part']}/fact" for s in self._steps()])

    def rejects(self) -> DataFrame:
        """load_seq and reason_code of every rejected line."""
        return self.spark.read.parquet(f"{self.root}/{self._steps()[-1]['part']}/rejects")

    def _store(self, step: int, accepted: DataFrame, rejects: DataFrame, last_key: int) -> DataFrame:
        part = f"p{uuid.uuid4().hex}"
        keyed = surrogate_key(fact_rows(accepted), "enrollment_sk", ORDER)
        keyed.withColumn("enrollment_sk", F.col("enrollment_sk") + last_key).write.parquet(f"{self.root}/{part}/fact")
        rejects.select(ORDER, REASON).write.parquet(f"{self.root}/{part}/rejects")
        added = self.spark.read.parquet(f"{self.root}/{part}/fact")
        last_key = added.agg(F.max("enrollment_sk")).first()[0] or last_key
        log = self.spark.createDataFrame([(step, part, last_key)], self.LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return added

    def initialise(self, judged: DataFrame) -> None:
        """Store the first verdicts on judged enrollment lines."""
        self._store(0, judged.filter(F.col(REASON).isNull()), judged.filter(F.col(REASON).isNotNull()), 0)

    def replay(self, wh: Warehouse, code: str) -> DataFrame:
        """Judge the lines rejected with `code` again, by the dimensions of `wh`; returns the fact rows they add.

        The stored rejects get the new verdicts. A replay that recovers nothing and changes no verdict stores nothing.
        """
        steps, rejects = self._steps(), self.rejects()
        waiting = rejects.filter(F.col(REASON) == code).select(ORDER)
        lines = wh.staging["stg_enrollments"].join(waiting, ORDER, "left_semi")
        resolved = resolve_enrollment_keys(lines, wh.dim_user, wh.dim_course, wh.dim_campaign)
        judged = materialize(judge_resolved_enrollments(resolved, accepted_before=self.fact()), "replay")
        changed = judged.filter(~F.col(REASON).eqNullSafe(F.lit(code)))
        if changed.isEmpty():
            return self.fact().limit(0)
        kept = rejects.join(changed.select(ORDER), ORDER, "left_anti")
        return self._store(
            steps[-1]["step"] + 1, judged.filter(F.col(REASON).isNull()),
            kept.unionByName(changed.filter(F.col(REASON).isNotNull()).select(ORDER, REASON)), steps[-1]["last_key"])


FIRST_RUN_UNTIL = "2026-07-01 00:00:00+00:00"


def enrollment_reject_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load enrollments that were rejected for an unknown user, once that user's line has landed.

    The first run sees the users and enrollments that landed before a cutoff, and the replay all users.
    """
    landing = Landing(spark, source_dir)
    until = F.lit(FIRST_RUN_UNTIL).cast("timestamp")

    def early(name: str, table: str) -> DataFrame:
        return stage_sheet(landing.raw(name).filter(F.col("landed_at") < until), table)

    staging = {**landing.staging(), "stg_enrollments": early("enrollment_rows", "stg_enrollments")}
    first = Warehouse({**staging, "stg_users": early("user_rows", "stg_users")})
    store = VerdictStore(spark, fresh_folder(warehouse_root(spark), "verdicts"))
    store.initialise(first.judged_enrollments)
    return store.replay(Warehouse(staging), "user_unknown").drop("enrollment_sk")
