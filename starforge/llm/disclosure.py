"""Personal data, and terms that give it away.

Mail and network addresses, card and phone numbers are found by their form. Each
one is a protected entity. A term that stands near an entity in different passages may reveal it
even where the entity itself isn't named, as a user name reveals a mail address.
How much it reveals is estimated from the corpus (after Sánchez and Batet, "C-sanitized", 2016): the pointwise mutual
information of term and entity, as a share of the information that the entity itself
carries. At a share of one the term appears only with the entity.

A term above the threshold is personal data too. In the sanitised text it is
generalised to its first letters if these reveal little enough, and else removed.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize

# Kinds of entities in the order in which they are listed, with their form. A possessive quantifier
# or a look behind only spares vain attempts: it never changes what is found.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
# What a text must hold for an entity of the kind.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

LETTER = r"[\p{L}\p{N}]"
LEAST_LETTERS = 4

# Characters on each side of an entity in which a term counts as near.
NEAR = 80

# Independent passages in which a term must stand near an entity.
LEAST_PASSAGES = 5

# Share of an entity's information that a term may reveal.
DISCLOSED = 0.95


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"\A{OCTET}(?:\.{OCTET}){{3}}\z")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column | str) -> Column:
    """All matches in order: the length of the text between this one and the last, what matched, and what is beside it."""
    form = F.lit(pattern) if isinstance(pattern, str) else pattern
    between = F.split(text, form, -1)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, form, F.lit(0)).alias("value"), between.alias("before"),
        F.slice(between, 2, F.greatest(F.size(between), F.lit(1))).alias("after"))
    found = F.filter(parts, lambda p: p["value"].isNotNull())
    return F.transform(found, lambda p: F.struct(
        F.length(p["before"]).alias("gap"), p["value"].alias("value"),
        F.right(p["before"], F.lit(NEAR)).alias("left"), F.left(p["after"], F.lit(NEAR)).alias("right")))


def _placed(found: DataFrame, group: list[str]) -> DataFrame:
    """Add `start` and `end` to rows that hold `nth`, `gap` and `value` of the matches of each group."""
    until = Window.partitionBy(*group).orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(until)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def _identified(docs: DataFrame) -> DataFrame:
    """doc_id, text and `key`, which tells texts with one doc_id apart. Equal rows have equal results."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))


def entities(docs: DataFrame) -> DataFrame:
    """doc_id, key, kind, start, end, value, left and right of every valid entity; one row for equal rows of `docs`."""
    texts = _identified(docs)
    by_kind = {kind: _matches(F.col("text"), form) for kind, form in KINDS.items()}
    by_kind |= {kind: F.when(F.col("text").contains(sign), by_kind[kind]) for kind, sign in SIGNS.items()}
    some = texts.select("doc_id", "key", *(m.alias(kind) for kind, m in by_kind.items())).filter(
        " or ".join(f"size({kind}) > 0" for kind in KINDS))
    once = materialize(some.groupBy("doc_id", "key").agg(*(F.any_value(kind).alias(kind) for kind in KINDS)), "matches")
    found = None
    for kind in KINDS:
        rows = once.select("doc_id", "key", F.lit(kind).alias("kind"), F.posexplode(kind).alias("nth", "match")).select(
            "doc_id", "key", "kind", "nth", "match.*")
        found = rows if found is None else found.unionByName(rows)
    valid = F.coalesce(*(F.when(F.col("kind") == kind, _valid(kind, F.col("value"))) for kind in KINDS))
    return _placed(found, ["doc_id", "key", "kind"]).filter(valid).drop("nth", "gap")


def _terms(text: Column) -> Column:
    """The distinct terms of a text in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"{LETTER}{{{LEAST_LETTERS},}}"), F.lit(0)))


def _general(term: Column) -> Column:
    return F.left(term, F.ceil(F.length(term) / 2))


def _independent(rows: GroupedData, *counts: Column) -> DataFrame:
    """Groups of mentions with LEAST_PASSAGES passages or more whose text differs on both sides.

    Near copies of a passage mostly differ on one side only, so groups that consist of them are left out.
    """
    left, right, both = F.count_distinct("left"), F.count_distinct("right"), F.count_distinct("left", "right")
    own = F.col("_own")
    return (rows.agg(*counts, (left + right - both).alias("_own"), both.alias("_passages"))
            .filter((own >= LEAST_PASSAGES) & (2 * own >= F.col("_passages"))).drop("_own", "_passages"))


def revealing_terms(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Terms that reveal more than DISCLOSED of an entity, and `general`, their first half if it reveals less.

    `mentions` are the `entities` of `docs`. Copies of a passage count as one.
    """
    # Words that the limit of nearness cuts are left out.
    cut = [F.when(F.length(c) == NEAR, F.regexp_replace(c, edge, "")).otherwise(F.col(c))
           for c, edge in (("left", rf"\A{LETTER}+"), ("right", rf"{LETTER}+\z"))]
    entity = F.concat_ws(":", "kind", F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("value", "[^0-9]", ""))
                         .otherwise(F.lower("value")))
    near = mentions.select(entity.alias("entity"), F.struct("doc_id", "key").alias("doc"),
                           F.xxhash64("left").alias("left"), F.xxhash64("right").alias("right"),
                           _terms(F.concat_ws("\n", *cut)).alias("terms"))
    known = materialize(_independent(near.groupBy("entity"), F.count_distinct("doc").alias("n_entity")), "entities")
    pairs = near.join(known.select(F.col("entity").alias("_entity")), F.col("entity") == F.col("_entity"), "left_semi")
    together = materialize(_independent(
        pairs.select("entity", "doc", "left", "right", F.explode("terms").alias("term")).groupBy("entity", "term"),
        F.count_distinct("doc").alias("n_both")), "together")
    counts = materialize(docs.select(F.explode(_terms(F.col("text").cast("string"))).alias("term"))
                         .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")), "term_counts")
    total = docs.count()

    def share(both: str, single: str) -> Column:
        information = F.log(F.lit(total) / F.col("n_entity"))
        return F.log(F.lit(total) * F.col(both) / (F.col("n_entity") * F.col(single))) / F.nullif(information, F.lit(0.0))

    judged = (together.join(counts, "term").join(known.select("entity", "n_entity"), "entity")
              .filter(share("n_both", "n_term") >= DISCLOSED).withColumn("general", _general(F.col("term"))))
    wide = counts.groupBy(_general(F.col("term")).alias("general")).agg(F.sum("n_term").alias("n_general"))
    wide_both = together.groupBy("entity", _general(F.col("term")).alias("general")).agg(F.sum("n_both").alias("n_general_both"))
    enough = judged.join(wide, "general").join(wide_both, ["entity", "general"]).groupBy("term").agg(
        F.max(share("n_general_both", "n_general")).alias("most"), F.any_value("general").alias("general"))
    return materialize(enough.select("term", F.when(F.col("most") < DISCLOSED, F.col("general")).alias("general")), "revealing")


def revealed_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """doc_id, key, kind, start, end, value and general of all places where one of `terms` stands."""
    texts = _identified(docs)
    held = texts.select("doc_id", "key", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term")
    # Written, so that the few texts it names are known before the join, and the others needn't be dealt out.
    by_text = materialize(held.distinct().groupBy(F.col("doc_id").alias("_doc"), F.col("key").alias("_key")).agg(
        F.array_join(F.collect_list("term"), "|").alias("any")), "revealed_texts")
    form = F.concat(F.lit(rf"(?iu)(?<!{LETTER})(?:"), F.col("any"), F.lit(rf")(?!{LETTER})"))
    some = texts.join(by_text, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("key") == F.col("_key"))).select(
        "doc_id", "key", "text", form.alias("form"))
    found = (some.select("doc_id", "key", _matches(F.col("text"), F.col("form")).alias("matches"))
             .groupBy("doc_id", "key").agg(F.any_value("matches").alias("matches"))
             .select("doc_id", "key", F.posexplode("matches").alias("nth", "match")).select("doc_id", "key", "nth", "match.*"))
    placed = _placed(found, ["doc_id", "key"]).select("doc_id", "key", F.lit(TERM).alias("kind"), "start", "end", "value")
    return placed.join(terms, F.lower("value") == F.col("term")).drop("term")


def _listed_spans(docs: DataFrame) -> DataFrame:
    """_doc, _key and `spans` of every text with personal data, ordered by kind and place."""
    base = materialize(entities(docs), "personal_data")
    spans = base.select("doc_id", "key", "kind", "start", "end", "value", F.lit(None).cast("string").alias("general"))
    both = spans.unionByName(revealed_spans(docs, revealing_terms(docs, base)))
    text = Window.partitionBy("doc_id", "key").rowsBetween(Window.unboundedPreceding, 0)
    named = F.col("kind") != TERM
    earlier = F.max(F.when(named, F.col("end"))).over(text.orderBy("start", F.col("kind") == TERM))
    later = F.min(F.when(named, F.col("start"))).over(text.orderBy(F.desc("start"), F.col("kind") == TERM))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    spans = both.withColumn("_free", free).filter(named | F.col("_free")).drop("_free")
    order = F.array_position(F.array(*map(F.lit, [*KINDS, TERM])), F.col("kind"))
    return spans.groupBy(F.col("doc_id").alias("_doc"), F.col("key").alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", "value", "general"))).alias("spans"))


def _same_text(listed: DataFrame) -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("key") == F.col("_key"))


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and `spans` (kind, start, end, value, general) of every row of `docs`.

    Places are counted in characters from 0, and `end` is exclusive. Spans are ordered by kind, as in KINDS and
    terms last, and then by place. Terms within an entity are left out. A null or empty text has an
    empty list. Repeated rows are kept, and other columns left out.
    """
    listed = _listed_spans(docs)
    fields = ["kind", "start", "end", "value", "general"]
    spans = F.transform("spans", lambda s: F.struct(*(s[f].alias(f) for f in fields)))
    return _identified(docs).drop("text").join(listed, _same_text(listed), "left").select(
        "doc_id", F.coalesce(spans, F.array()).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with all their columns; in `text` personal data is replaced.

    An entity gives way to its kind in angle brackets, and a term to its first letters and a star, or to nothing
    but the star. Of overlapping entities the first to start is replaced, with what the others add to it.
    """
    listed = _listed_spans(docs)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        "row", F.col("row.doc_id").alias("doc_id"), F.coalesce(F.col("row.text").cast("string"), F.lit("")).alias("text"))
    joined = rows.withColumn("key", F.xxhash64("text")).join(listed, _same_text(listed), "left")
    by_place = F.sort_array(F.transform("spans", lambda s: F.struct(
        s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"),
        F.when(s["kind"] == TERM, F.concat(F.coalesce(s["general"], F.lit("")), F.lit("*")))
        .otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">"))).alias("label"))))

    def add(done, span):
        before = F.substring(F.col("text"), done["until"] + 1, span["start"] - done["until"])
        return F.struct(
            F.greatest(done["until"], span["end"]).alias("until"),
            F.when(span["start"] >= done["until"], F.concat(done["parts"], F.array(before, span["label"])))
            .otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("until"), F.array().cast("array<string>").alias("parts"))
    text = F.aggregate(by_place, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(F.col("text"), done["until"] + 1, F.length("text"))))
    return joined.select(F.when(F.col("spans").isNull(), F.col("row"))
                         .otherwise(F.col("row").withField("text", text)).alias("row")).select("row.*")
