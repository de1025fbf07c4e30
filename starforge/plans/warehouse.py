"""The star-schema build: three dimensions, the enrollment fact, the reject log.

Each staging table is first *judged*: every line gets the code of the first
rule it fails, or NULL when accepted. Dimensions and the fact are the
accepted lines, numbered 1..N in load order; rejects are the rest. Invalid
lines are split off before deduplication, so a blank key that many lines
share never gathers in one task and never claims a key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.cleanse import (
    amount_stored,
    date_or_default,
    digits_or_null,
    digits_or_zero,
    normalize_email,
    parse_date,
    strip_text,
    stripped_or_empty,
    title_case,
)
from starforge.functions.labels import normalize_channel, normalize_city, normalize_modality
from starforge.operators.joins import enrich_with_defaults, surrogate_lookup
from starforge.operators.keys import DEFAULT_BUCKET_WIDTH, surrogate_key
from starforge.operators.materialize import materialize
from starforge.operators.quality import (
    Rule,
    audit_stamp,
    dedup_keep_last,
    flag_first,
    mark_duplicates,
    rule_contains,
    rule_is_null,
    rule_numeric,
    rule_positive,
    tag_failures,
)
from starforge.sources.landing import Landing

REASON = "reason_code"
ORDER = "load_seq"

# Defaults for campaigns that no report-document note mentions.
NOTE_DEFAULTS = {"owner": "Marketing General", "objective": "Promoción General"}

# Reject log order and the staging-table label of each judged table.
REJECT_SOURCES = ["stg_users", "stg_courses", "stg_campaigns", "stg_enrollments"]

USER_COLUMNS = ["user_sk", "source_id", "name", "email", "city", "signup_date"]
COURSE_COLUMNS = [
    "course_sk", "source_id", "course_name", "category", "instructor", "modality", "base_cost",
]
CAMPAIGN_COLUMNS = [
    "campaign_sk", "source_id", "campaign_name", "channel", "budget", "owner", "objective",
    "start_date", "end_date",
]
FACT_COLUMNS = [
    "enrollment_sk", "user_sk", "course_sk", "campaign_sk", "source_id", "enrolled_on",
    "amount", "progress",
]
REJECT_COLUMNS = ["reject_id", "source_table", "source_id", "reason_code", "reason", "rejected_at"]
FACT_GRAIN = ["user_sk", "course_sk", "campaign_sk", "enrolled_on"]


def judge_with_dedup(
    df: DataFrame, rules: list[Rule], keys: list[str], duplicate_code: str
) -> DataFrame:
    """Tag each line with its first failed rule, duplicates last.

    Only lines passing `rules` take part in deduplication, so an invalid
    line claims no key. The rules reject lines whose key is NULL.
    """
    return mark_duplicates(tag_failures(df, rules, REASON), keys, ORDER, duplicate_code, REASON, null_keys=False)


# -- users ---------------------------------------------------------------


def judge_users(stg_users: DataFrame) -> DataFrame:
    """User lines with `email_key` and their first failure, if any.

    Columns that no later step reads are left out, as all others are shuffled and stored.
    """
    df = stg_users.withColumn("email_key", normalize_email("email")).drop("email", "signup_channel")
    rules = [
        Rule("email_empty", F.col("email_key") == ""),
        rule_contains("email_key", "@", "email_no_at"),
    ]
    return judge_with_dedup(df, rules, ["email_key"], "email_duplicate")


def build_dim_user(judged_users: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    # Cleansing runs before numbering, while the rows are still spread over
    # many tasks; a numbering bucket holds up to `width` rows in one task.
    accepted = judged_users.filter(F.col(REASON).isNull()).select(
        ORDER,
        digits_or_null("source_id").alias("source_id"),
        strip_text("name").alias("name"),
        F.col("email_key").alias("email"),
        normalize_city("city").alias("city"),
        date_or_default("signup_date").alias("signup_date"),
    )
    keyed = surrogate_key(accepted, "user_sk", ORDER, width)
    return keyed.select(*USER_COLUMNS)


# -- courses -------------------------------------------------------------


def judge_courses(stg_courses: DataFrame) -> DataFrame:
    """Course lines with `name_key` and their first failure, if any."""
    df = stg_courses.withColumn("name_key", stripped_or_empty("course_name"))
    rules = [Rule("course_empty", F.col("name_key") == ""), rule_numeric("base_cost", "cost_invalid")]
    return judge_with_dedup(df, rules, ["name_key"], "course_duplicate")


def build_dim_course(judged_courses: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    accepted = judged_courses.filter(F.col(REASON).isNull()).select(
        ORDER,
        digits_or_null("source_id").alias("source_id"),
        F.col("name_key").alias("course_name"),
        title_case("category").alias("category"),
        strip_text("instructor").alias("instructor"),
        normalize_modality("modality").alias("modality"),
        amount_stored("base_cost").alias("base_cost"),
    )
    keyed = surrogate_key(accepted, "course_sk", ORDER, width)
    return keyed.select(*COURSE_COLUMNS)


# -- campaigns -----------------------------------------------------------


def judge_campaigns(stg_campaigns: DataFrame) -> DataFrame:
    """Campaign lines with `name_key` and their first failure, if any."""
    df = stg_campaigns.withColumn("name_key", stripped_or_empty("campaign_name"))
    rules = [
        Rule("campaign_empty", F.col("name_key") == ""),
        rule_numeric("budget", "budget_invalid"),
    ]
    return judge_with_dedup(df, rules, ["name_key"], "campaign_duplicate")


def last_note_per_campaign(stg_notes: DataFrame) -> DataFrame:
    """The last staged note row per exact campaign name."""
    return dedup_keep_last(stg_notes, ["campaign_name"], ORDER, ["owner", "objective"])


def build_dim_campaign(
    judged_campaigns: DataFrame, stg_notes: DataFrame, width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    accepted = judged_campaigns.filter(F.col(REASON).isNull())
    notes = last_note_per_campaign(stg_notes)
    enriched = enrich_with_defaults(accepted, notes, "name_key", NOTE_DEFAULTS, "campaign_name")
    cleaned = enriched.select(
        ORDER,
        digits_or_null("source_id").alias("source_id"),
        F.col("name_key").alias("campaign_name"),
        normalize_channel("channel").alias("channel"),
        amount_stored("budget").alias("budget"),
        "owner",
        "objective",
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
    )
    keyed = surrogate_key(cleaned, "campaign_sk", ORDER, width)
    return keyed.select(*CAMPAIGN_COLUMNS)


# -- enrollments ---------------------------------------------------------


def resolve_enrollment_keys(
    stg_enrollments: DataFrame, dim_user: DataFrame, dim_course: DataFrame, dim_campaign: DataFrame
) -> DataFrame:
    """Enrollment lines with their parsed date and surrogate keys.

    Each line is shuffled several times from here on, so it keeps only what later steps
    read: a cleaned natural key stays where the dimension lacks it and is NULL elsewhere.
    The dimension with most rows comes last, when the lines are narrowest. Users are looked up
    by `user_key`, which stays on the lines: they are then dealt out by it, and the duplicate check
    needs no shuffle of its own. It is the e-mail address or, where the text has no @ and so
    names no user, the line's own position, so that the many blank ones don't gather in one task.
    """
    df = stg_enrollments.select(
        ORDER,
        "source_id",
        "amount",
        "progress",
        parse_date("enrolled_on").alias("enrolled_date"),
        normalize_email("email").alias("email_key"),
        stripped_or_empty("course_name").alias("course_key"),
        stripped_or_empty("campaign_name").alias("campaign_key"),
    )
    for dim, key, name, sk in [
        (dim_campaign, "campaign_key", "campaign_name", "campaign_sk"),
        (dim_course, "course_key", "course_name", "course_sk"),
    ]:
        df = surrogate_lookup(df, dim, key, name, sk)
        df = df.withColumn(key, F.when(F.col(sk).isNull(), F.col(key)))
    address = F.col("email_key").contains("@")
    df = df.withColumns({
        "user_key": F.when(address, F.col("email_key")).otherwise(F.col(ORDER).cast("string")),
        "email_key": F.when(~address, F.col("email_key")),
    })
    df = surrogate_lookup(df, dim_user, "user_key", "email", "user_sk")
    unknown = F.coalesce("email_key", "user_key")
    return df.withColumn("email_key", F.when(F.col("user_sk").isNull(), unknown))


def enrollment_rules() -> list[Rule]:
    """The fact rules before the duplicate check, in evaluation order.

    They read `enrolled_date`, parsed once per line.
    """
    return [
        rule_is_null("enrolled_date", "date_invalid"),
        rule_positive("amount", "amount_invalid"),
        rule_is_null("user_sk", "user_unknown"),
        rule_is_null("course_sk", "course_unknown"),
        rule_is_null("campaign_sk", "campaign_unknown"),
    ]


def tag_enrollments(resolved: DataFrame) -> DataFrame:
    """Resolved enrollment lines with their first rule failure."""
    return tag_failures(resolved, enrollment_rules(), REASON)


def mark_repeated_enrollments(tagged: DataFrame) -> DataFrame:
    """Mark valid lines that repeat the grain of an earlier valid one.

    An address has one user at most, so `user_key` stands for the user. Lines that were
    looked up by it lie together already and are compared where they are.
    """
    valid = F.col(REASON).isNull()
    grain = Window.partitionBy("user_key", "course_sk", "campaign_sk", "enrolled_date", valid)
    repeats = valid & (F.col(ORDER) != F.min(ORDER).over(grain))
    return tagged.withColumn(REASON, F.when(repeats, F.lit("enrollment_duplicate")).otherwise(F.col(REASON)))


def judge_resolved_enrollments(
    resolved: DataFrame, accepted_before: DataFrame | None = None, tagged: DataFrame | None = None
) -> DataFrame:
    """Tag resolved enrollment lines with their first failure.

    Duplicates are judged on the grain (user, course, campaign, parsed
    date) among otherwise valid lines. `accepted_before` holds grains
    already in the fact (from earlier loads); a line repeating one of them
    is a duplicate too. `tagged` are lines tagged and stored before, in place of `resolved`.
    """
    keys = ["user_sk", "course_sk", "campaign_sk", "enrolled_date"]
    if tagged is None:
        judged = mark_repeated_enrollments(tag_enrollments(resolved)).drop("user_key")
    else:
        # Lines that failed a rule keep their verdict, so the join needn't shuffle them.
        valid = tagged.filter(F.col(REASON).isNull())
        judged = mark_duplicates(valid, keys, ORDER, "enrollment_duplicate", REASON, null_keys=False)
        judged = judged.unionByName(tagged.filter(F.col(REASON).isNotNull()))
    if accepted_before is not None:
        # Grains already in the fact: a line repeating one is a duplicate.
        # Grains are unique in a fact. When the stored fact is partitioned
        # by month, joining on the month too lets dynamic partition pruning
        # read only the months the new lines fall in.
        month = (
            F.col("month")
            if "month" in accepted_before.columns
            else F.trunc("enrolled_on", "month")
        )
        seen = accepted_before.select(
            *[F.col(k).alias(f"_s_{k}") for k in keys[:3]],
            F.col("enrolled_on").alias("_s_enrolled_date"),
            month.alias("_s_month"),
        )
        cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_s_{k}") for k in keys])
        cond = cond & (F.trunc("enrolled_date", "month") == F.col("_s_month"))
        judged = judged.join(seen, cond & F.col(REASON).isNull(), "left").withColumn(
            REASON,
            F.coalesce(
                F.col(REASON),
                F.when(F.col("_s_user_sk").isNotNull(), F.lit("enrollment_duplicate")),
            ),
        ).drop(*[f"_s_{k}" for k in keys], "_s_month")
    return judged


def fact_rows(accepted: DataFrame) -> DataFrame:
    """Typed fact columns of accepted enrollment lines (keys not yet numbered)."""
    return accepted.select(
        ORDER,
        "user_sk",
        "course_sk",
        "campaign_sk",
        digits_or_null("source_id").alias("source_id"),
        F.col("enrolled_date").alias("enrolled_on"),
        amount_stored("amount").alias("amount"),
        digits_or_zero("progress").alias("progress"),
    )


def build_fact(judged_enrollments: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    accepted = judged_enrollments.filter(F.col(REASON).isNull())
    keyed = surrogate_key(fact_rows(accepted), "enrollment_sk", ORDER, width)
    return keyed.select(*FACT_COLUMNS)


# -- reject log ----------------------------------------------------------


def rejects_of(judged: DataFrame, source_table: str, rejected_at: Column) -> DataFrame:
    """The rejected lines of one judged table, stamped for the audit log."""
    rejected = judged.filter(F.col(REASON).isNotNull()).select(
        F.lit(REJECT_SOURCES.index(source_table)).alias("_stage"), ORDER, "source_id", REASON
    )
    return audit_stamp(rejected, source_table, rejected_at)


def build_reject_log(
    parts: dict[str, DataFrame], rejected_at: Column, width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Union the rejects in table order and number them 1..N by (table, load_seq)."""
    union = None
    for table in REJECT_SOURCES:
        if table in parts:
            part = rejects_of(parts[table], table, rejected_at)
            union = part if union is None else union.unionByName(part)
    keyed = surrogate_key(union, "reject_id", ["_stage", ORDER], width)
    return keyed.select(*REJECT_COLUMNS)


def run_timestamp() -> Column:
    """One timestamp literal for a whole run."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return F.lit(now).cast("timestamp")


@dataclass
class Warehouse:
    """Lazily built star schema over one set of staging tables."""

    staging: Mapping[str, DataFrame]
    rejected_at: Column = field(default_factory=run_timestamp)
    # Write each intermediate table once and read it back (see materialize).
    cut_lineage: bool = True
    # Optional per-table surrogate-key bucket widths (rows per numbering task).
    widths: dict = field(default_factory=dict)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.cut_lineage else df

    # Written once, as both the dimension and the reject log read them.
    @cached_property
    def judged_users(self) -> DataFrame:
        return self._keep(judge_users(self.staging["stg_users"]), "judged_users")

    @cached_property
    def judged_courses(self) -> DataFrame:
        return self._keep(judge_courses(self.staging["stg_courses"]), "judged_courses")

    @cached_property
    def judged_campaigns(self) -> DataFrame:
        return self._keep(judge_campaigns(self.staging["stg_campaigns"]), "judged_campaigns")

    @cached_property
    def dim_user(self) -> DataFrame:
        dim = build_dim_user(self.judged_users, self.width("stg_users"))
        return self._keep(dim, "dim_user")

    @cached_property
    def dim_course(self) -> DataFrame:
        dim = build_dim_course(self.judged_courses, self.width("stg_courses"))
        return self._keep(dim, "dim_course")

    @cached_property
    def dim_campaign(self) -> DataFrame:
        dim = build_dim_campaign(
            self.judged_campaigns, self.staging["stg_campaign_notes"], self.width("stg_campaigns")
        )
        return self._keep(dim, "dim_campaign")

    def build_dimensions(self) -> None:
        """Build the three independent dimensions as concurrent Spark jobs."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=3) as pool:
            list(pool.map(lambda n: getattr(self, n), ["dim_user", "dim_course", "dim_campaign"]))

    @cached_property
    def resolved_enrollments(self) -> DataFrame:
        if self.cut_lineage:
            self.build_dimensions()
        return resolve_enrollment_keys(
            self.staging["stg_enrollments"], self.dim_user, self.dim_course, self.dim_campaign
        )

    @cached_property
    def judged_enrollments(self) -> DataFrame:
        # Written once, as both the fact and the reject log read it.
        return self._keep(judge_resolved_enrollments(self.resolved_enrollments), "judged_enrollments")

    @cached_property
    def fact_enrollment(self) -> DataFrame:
        fact = build_fact(self.judged_enrollments, self.width("stg_enrollments"))
        return self._keep(fact, "fact_enrollment")

    def width(self, table: str) -> int:
        """Surrogate-key bucket width for lines of one staging table."""
        return self.widths.get(table, DEFAULT_BUCKET_WIDTH)

    @cached_property
    def reject_log(self) -> DataFrame:
        parts = {
            "stg_users": self.judged_users,
            "stg_courses": self.judged_courses,
            "stg_campaigns": self.judged_campaigns,
            "stg_enrollments": self.judged_enrollments,
        }
        return build_reject_log(parts, self.rejected_at, self.width("stg_enrollments"))

    def tables(self) -> dict[str, DataFrame]:
        """The five published warehouse tables."""
        return {
            "dim_user": self.dim_user,
            "dim_course": self.dim_course,
            "dim_campaign": self.dim_campaign,
            "fact_enrollment": self.fact_enrollment,
            "reject_log": self.reject_log,
        }


def warehouse_from(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from the landing tables in `source_dir`."""
    return Warehouse(Landing(spark, source_dir).staging())


# -- jobs over a landing folder -----------------------------------------


def audit_stamp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejects tagged with staging table, raw id text, message and run time."""
    return warehouse_from(spark, source_dir).reject_log


def surrogate_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """User, course and campaign surrogate keys of every enrollment line."""
    wh = warehouse_from(spark, source_dir)
    return wh.resolved_enrollments.select(ORDER, "user_sk", "course_sk", "campaign_sk")


def orphan_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per enrollment line and dimension its reference is missing from."""
    wh = warehouse_from(spark, source_dir)
    resolved = wh.resolved_enrollments
    missing = F.filter(
        F.array(
            F.when(F.col("user_sk").isNull(), F.lit("user")),
            F.when(F.col("course_sk").isNull(), F.lit("course")),
            F.when(F.col("campaign_sk").isNull(), F.lit("campaign")),
        ),
        lambda x: x.isNotNull(),
    )
    return resolved.select(ORDER, F.explode(missing).alias("dimension"))


def enrich_with_defaults_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner and objective of every accepted campaign, or the fixed defaults."""
    return warehouse_from(spark, source_dir).dim_campaign.select(
        "campaign_name", "owner", "objective"
    )


def dedup_keep_last_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last staged report-document note per exact campaign name."""
    notes = Landing(spark, source_dir).stg_campaign_notes
    return last_note_per_campaign(notes).select("campaign_name", "owner", "objective", ORDER)


def dedup_fact_grain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Otherwise valid enrollment lines with their grain and whether they are kept."""
    wh = warehouse_from(spark, source_dir)
    candidates = tag_enrollments(wh.resolved_enrollments).filter(F.col(REASON).isNull())
    flagged = flag_first(candidates, ["user_sk", "course_sk", "campaign_sk", "enrolled_date"], ORDER)
    return flagged.select(
        ORDER, "user_sk", "course_sk", "campaign_sk",
        F.col("enrolled_date").alias("enrolled_on"), "kept",
    )


def dedup_keep_first_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid user lines, flagged kept for the first line per normalised e-mail."""
    stg = Landing(spark, source_dir).stg_users
    df = stg.withColumn("email", normalize_email("email"))
    valid = df.filter((F.col("email") != "") & F.col("email").contains("@"))
    flagged = flag_first(valid, ["email"], ORDER)
    return flagged.select(
        ORDER,
        "email",
        "kept",
        F.when(~F.col("kept"), F.lit("email_duplicate")).cast("string").alias(REASON),
    )


def surrogate_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense 1..N course keys of the lines dim_course accepts, by load order."""
    judged = judge_courses(Landing(spark, source_dir).stg_courses)
    accepted = judged.filter(F.col(REASON).isNull())
    return surrogate_key(accepted, "course_sk", ORDER).select(ORDER, "course_sk")


def star_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row joined to its course dimension row."""
    wh = warehouse_from(spark, source_dir)
    return star_course(wh)


def star_course(wh: Warehouse) -> DataFrame:
    """Fact rows with course name, category and modality."""
    return wh.fact_enrollment.join(wh.dim_course, "course_sk", "inner").select(
        "enrollment_sk", "course_name", "category", "modality", "amount", "progress"
    )
