"""Identity jobs: payer identities, near-duplicate users, city spelling classifier.

Payer identities are the connected components of the graph whose nodes are
payer e-mails and whose edges join e-mails that used the same payment
reference. Grouped values that are joined back to the rows they come from
are written as a table first. Both sides of the join are then dealt out anew,
and adaptive execution can split the replayed reference and the large component
that it makes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleanse import lower_stripped, normalize_email, strip_text
from starforge.functions.labels import CITY_ALIASES, city_is_mapped, normalize_city
from starforge.operators.components import connected_components
from starforge.operators.materialize import materialize
from starforge.plans.payments import cleanse_payments
from starforge.plans.warehouse import REASON, warehouse_from
from starforge.sources.landing import ORDER, Landing


def payer_components(payments: DataFrame) -> DataFrame:
    """E-mails grouped into identities linked by shared payment references."""
    cleaned = payments.filter(F.col("email") != "")
    nodes = cleaned.select(F.col("email").alias("node")).distinct()
    with_ref = materialize(
        cleaned.filter(F.col("payment_ref").isNotNull()).select("payment_ref", "email").distinct(),
        "payer_refs")
    # A star per reference: each e-mail links to the reference's smallest e-mail.
    centre = materialize(with_ref.groupBy("payment_ref").agg(F.min("email").alias("v")), "ref_centres")
    edges = with_ref.join(centre, "payment_ref").select(F.col("email").alias("u"), "v")
    comps = materialize(connected_components(nodes, edges), "payer_components")
    sizes = materialize(
        comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "component_sizes")
    return comps.join(sizes, "component").select(
        F.col("node").alias("email"), "component", "component_size"
    )


def payer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer e-mails with the identity (smallest e-mail) they belong to."""
    return payer_components(cleanse_payments(Landing(spark, source_dir).stg_payments))


# -- near-duplicate users -------------------------------------------------


def canonical_address(email_col) -> F.Column:
    """An address with ' at ' typed for '@' and all spaces removed."""
    at = F.regexp_replace(email_col, r"\s+(?:at|\(at\)|\[at\])\s+", "@")
    return F.regexp_replace(at, r"\s+", "")


def near_duplicates(stg_users: DataFrame) -> DataFrame:
    """User lines that share a person key despite differing normalised e-mails.

    Two keys are used, each a plain grouping (no pairs are formed): the
    canonical address (' at ' typed for '@', spaces dropped), and the
    address's local part together with the name's letters. A line is
    reported when its group holds two or more distinct normalised e-mails.
    """
    df = stg_users.select(
        ORDER,
        normalize_email("email").alias("email"),
        F.lower(strip_text("name")).alias("_name"),
    ).filter(F.col("email") != "")
    df = df.withColumn("_canon", canonical_address(F.col("email")))
    name_letters = F.regexp_replace(F.coalesce("_name", F.lit("")), r"[^\p{L}]", "")
    local = F.substring_index("_canon", "@", 1)
    keyed = df.select(
        ORDER, "email", F.lit("canonical_address").alias("matched_by"), F.col("_canon").alias("match_key")
    ).unionByName(
        df.filter(F.col("_canon").contains("@")).select(
            ORDER, "email", F.lit("local_part_and_name").alias("matched_by"),
            F.concat_ws("|", local, name_letters).alias("match_key"),
        )
    )
    groups = keyed.groupBy("matched_by", "match_key").agg(
        F.countDistinct("email").alias("group_emails"),
        F.count(F.lit(1)).alias("group_lines"),
        F.min(ORDER).alias("group_first_load_seq"),
    ).filter(F.col("group_emails") >= 2)
    return keyed.join(groups, ["matched_by", "match_key"]).select(
        ORDER, "email", "matched_by", "match_key", "group_lines", "group_emails", "group_first_load_seq"
    )


def near_duplicate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User lines that are probably one person under differing e-mails."""
    return near_duplicates(Landing(spark, source_dir).stg_users)


# -- city spelling classifier ---------------------------------------------

LABELS = list(CITY_ALIASES)


def trigrams(text_col) -> F.Column:
    """Character trigrams of ' text ' (padded so short words still have some)."""
    padded = F.concat(F.lit("  "), text_col, F.lit(" "))
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
        lambda i: F.substring(padded, i, 3),
    )


def train_city_model(lines: DataFrame) -> tuple[DataFrame, dict]:
    """Trigram counts per label from mapped city spellings, and per-label constants."""
    mapped = lines.filter(city_is_mapped("city")).select(
        normalize_city("city").alias("label"), lower_stripped("city").alias("text")
    )
    grams = mapped.select("label", F.explode(trigrams(F.col("text"))).alias("gram"))
    counts = grams.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("n"))
    stats = {r["label"]: (r["lines"], r["grams"]) for r in (
        mapped.groupBy("label").agg(F.count(F.lit(1)).alias("lines"))
        .join(grams.groupBy("label").agg(F.count(F.lit(1)).alias("grams")), "label")
        .collect()
    )}
    vocabulary = counts.select("gram").distinct().count()
    total_lines = sum(v[0] for v in stats.values()) or 1
    constants = {
        label: (
            math.log((stats.get(label, (0, 0))[0] + 1) / (total_lines + len(LABELS))),
            -math.log(stats.get(label, (0, 0))[1] + vocabulary + 1),
        )
        for label in LABELS
    }
    return counts, constants


def classify_cities(values: DataFrame, counts: DataFrame, constants: dict) -> DataFrame:
    """Multinomial naive Bayes over trigrams: the most likely label per value.

    `values` has `value` (the raw text) and `text` (lower-cased). The six
    labels are a fixed vocabulary, so each value's scores are one array
    column, not a join against every label.
    """
    grams = values.select("value", F.explode(trigrams(F.col("text"))).alias("gram"))
    n_grams = grams.groupBy("value").agg(F.count(F.lit(1)).alias("_n"))
    matched = grams.join(counts, "gram").groupBy("value").pivot("label", LABELS).agg(
        F.sum(F.log1p(F.col("n")))
    )
    scored = n_grams.join(matched, "value", "left")
    score_structs = [
        F.struct(
            (F.lit(prior) + F.col("_n") * F.lit(per_gram) + F.coalesce(F.col(f"`{label}`"), F.lit(0.0)))
            .alias("score"),
            F.lit(label).alias("label"),
        )
        for label, (prior, per_gram) in constants.items()
    ]
    best = F.greatest(*score_structs)
    denom = F.aggregate(
        F.array(*[s.getField("score") for s in score_structs]),
        F.lit(0.0),
        lambda acc, x: acc + F.exp(x - best.getField("score")),
    )
    return scored.select(
        "value",
        best.getField("label").alias("predicted_label"),
        (F.lit(1.0) / denom).alias("probability"),
    )


def city_value_classifier_rows(judged_users: DataFrame) -> DataFrame:
    accepted = judged_users.filter(F.col(REASON).isNull())
    counts, constants = train_city_model(accepted)
    raw = F.col("city")
    unmapped = accepted.filter(raw.isNotNull() & (strip_text(raw) != "") & ~city_is_mapped(raw))
    values = unmapped.groupBy(strip_text(raw).alias("value")).agg(F.count(F.lit(1)).alias("lines"))
    values = values.withColumn("text", F.lower("value"))
    predicted = classify_cities(values, counts, constants)
    return values.join(predicted, "value").select("value", "lines", "predicted_label", "probability")


def city_value_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmapped raw city spellings of loaded users with a predicted state label."""
    return city_value_classifier_rows(warehouse_from(spark, source_dir).judged_users)
