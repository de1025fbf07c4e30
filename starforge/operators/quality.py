"""Validation rules, routing, deduplication and audit stamping.

A rule is a reason code plus a boolean Column that is true when a row fails.
Rules are evaluated in order inside one CASE expression, so a row records
only its first failure and every row lands on exactly one side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.cleanse import _col, parse_amount, parse_date, strip_text

# The stored audit message for every reason code, in Spanish as the
# warehouse reports show them.
REASON_MESSAGES: dict[str, str] = {
    "email_empty": "Correo de usuario vacío",
    "email_no_at": "Correo de usuario no contiene @",
    "email_duplicate": "Correo de usuario duplicado",
    "course_empty": "Nombre de curso vacío",
    "cost_invalid": "Costo base de curso no numérico",
    "course_duplicate": "Curso duplicado",
    "campaign_empty": "Nombre de campaña vacío",
    "budget_invalid": "Presupuesto de campaña no numérico",
    "campaign_duplicate": "Campaña duplicada",
    "date_invalid": "Fecha de inscripción inválida",
    "amount_invalid": "Monto pagado inválido o <= 0",
    "user_unknown": "Usuario inexistente en dim_usuario",
    "course_unknown": "Curso inexistente en dim_curso",
    "campaign_unknown": "Campaña inexistente en dim_campania",
    "enrollment_duplicate": "Inscripción duplicada",
}


@dataclass(frozen=True)
class Rule:
    """A named check: `fails` is true for rows that break it."""

    code: str
    fails: Column


def rule_required(c: Column | str, code: str) -> Rule:
    """Fails NULL, '' and whitespace-only values."""
    return Rule(code, F.coalesce(strip_text(c), F.lit("")) == "")


def rule_contains(c: Column | str, text: str, code: str) -> Rule:
    """Fails values that do not contain `text` (NULL fails too)."""
    return Rule(code, ~F.coalesce(_col(c).contains(text), F.lit(False)))


def rule_numeric(c: Column | str, code: str) -> Rule:
    """Fails money text that parse_amount cannot read. Zero passes."""
    return Rule(code, parse_amount(c).isNull())


def rule_valid_date(c: Column | str, code: str) -> Rule:
    """Fails date text that parse_date cannot read."""
    return Rule(code, parse_date(c).isNull())


def rule_positive(c: Column | str, code: str) -> Rule:
    """Fails an unrounded amount that is NULL or at most zero."""
    return Rule(code, ~F.coalesce(parse_amount(c) > 0, F.lit(False)))


def rule_is_null(c: Column | str, code: str) -> Rule:
    """Fails rows whose value is NULL, such as an unresolved key."""
    return Rule(code, _col(c).isNull())


def first_failure(rules: list[Rule]) -> Column:
    """The code of the first failing rule, or NULL when all pass."""
    expr = None
    for rule in rules:
        expr = (
            F.when(rule.fails, F.lit(rule.code))
            if expr is None
            else expr.when(rule.fails, F.lit(rule.code))
        )
    return expr if expr is not None else F.lit(None).cast("string")


def tag_failures(df: DataFrame, rules: list[Rule], reason: str = "reason_code") -> DataFrame:
    """Add the first failing rule's code to each row."""
    return df.withColumn(reason, first_failure(rules))


def validate_and_route(
    df: DataFrame, rules: list[Rule], reason: str = "reason_code"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by ordered rules."""
    tagged = tag_failures(df, rules, reason)
    return tagged.filter(F.col(reason).isNull()), tagged.filter(F.col(reason).isNotNull())


def route_column(reason: Column) -> Column:
    """'valid' or 'rejected' from a reason code column."""
    return F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected"))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def flag_first(df: DataFrame, keys: list[str], order: str, flag: str = "kept") -> DataFrame:
    """Mark the row with the smallest `order` per key; keep every row.

    The first position per key is a partial (map-side) aggregate, so a hot
    key holding a large share of rows is pre-aggregated before the shuffle.
    The flag comes from joining rows to those firsts on the key; adaptive
    execution splits a skewed key's partition on the row side of that join.
    NULL keys compare equal to each other.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first_order"))
    firsts = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first_order")
    cond = reduce(
        lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    )
    joined = df.join(firsts, cond, "inner")
    return joined.withColumn(flag, F.col(order) == F.col("_first_order")).drop(
        "_first_order", *[f"_k_{k}" for k in keys]
    )


def mark_duplicates(
    df: DataFrame, keys: list[str], order: str, code: str, reason: str = "reason_code", null_keys: bool = True
) -> DataFrame:
    """Give `code` to every still-valid row that is not the first of its key.

    Rows that already carry a reason take no part: they neither claim a
    key nor become duplicates. One pass: a left join of all rows to the
    first position per key among valid rows (a partial aggregate). NULL keys
    compare equal. Where valid rows have none, `null_keys=False` saves a shuffle
    of the first positions, which are then already dealt out by the join's keys.
    """
    firsts = (
        df.filter(F.col(reason).isNull())
        .groupBy(*keys)
        .agg(F.min(order).alias("_first_order"))
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first_order")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) if null_keys else F.col(k) == F.col(f"_k_{k}") for k in keys]
    cond = reduce(lambda a, b: a & b, same) & F.col(reason).isNull()
    joined = df.join(firsts, cond, "left")
    marked = joined.withColumn(
        reason,
        F.coalesce(
            F.col(reason),
            F.when(F.col(order) != F.col("_first_order"), F.lit(code)),
        ),
    )
    return marked.drop("_first_order", *[f"_k_{k}" for k in keys])


def dedup_keep_first(
    df: DataFrame, keys: list[str], order: str, code: str, reason: str = "reason_code"
) -> tuple[DataFrame, DataFrame]:
    """Keep the first row per key; later rows are returned as rejects."""
    flagged = flag_first(df, keys, order)
    kept = flagged.filter(F.col("kept")).drop("kept")
    dupes = flagged.filter(~F.col("kept")).drop("kept").withColumn(reason, F.lit(code))
    return kept, dupes


def dedup_keep_last(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest `order`.

    Uses a partial aggregate of max(struct(order, values)), so no key is
    ever gathered into one task.
    """
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{v}").alias(v) for v in values], F.col("_best._o").alias(order)
    )


def reason_message(code: Column | str) -> Column:
    """The fixed audit message of a reason code."""
    pairs = [x for kv in REASON_MESSAGES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]
    return F.element_at(F.create_map(*pairs), _col(code))


def audit_stamp(
    df: DataFrame,
    source_table: str,
    rejected_at: Column,
    source_id: str = "source_id",
    reason: str = "reason_code",
) -> DataFrame:
    """Tag rejected rows with their table, raw id text, message and time."""
    return df.select(
        F.lit(source_table).alias("source_table"),
        F.coalesce(F.col(source_id), F.lit("None")).alias("source_id"),
        F.col(reason).alias("reason_code"),
        reason_message(F.col(reason)).alias("reason"),
        rejected_at.cast("timestamp").alias("rejected_at"),
        *[c for c in df.columns if c not in (source_id, reason)],
    )


def drop_blank_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows whose every listed text cell is NULL or ''."""
    has_content = reduce(
        lambda a, b: a | b, [F.coalesce(F.col(c) != "", F.lit(False)) for c in columns]
    )
    return df.filter(has_content)


def is_blank(columns: list[str]) -> Column:
    """True when every listed text cell is NULL or ''."""
    return ~reduce(
        lambda a, b: a | b, [F.coalesce(F.col(c) != "", F.lit(False)) for c in columns]
    )


def stage_as_text(df: DataFrame, names: list[str], order: str | None = "load_seq") -> DataFrame:
    """Bind the first business columns by position, as text, under `names`.

    The order column, when given, is carried first; it is not counted as a
    business column.
    """
    business = [c for c in df.columns if c != order]
    if len(business) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, got {len(business)}")
    cols = [F.col(src).cast("string").alias(dst) for src, dst in zip(business, names)]
    return df.select(*([F.col(order)] if order else []), *cols)


def min_width_filter(df: DataFrame, cells: str, n: int) -> DataFrame:
    """Keep rows whose array of cells has at least `n` elements."""
    return df.filter(F.size(F.col(cells)) >= n)
