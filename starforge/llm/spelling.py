"""Grouping spelling variants: words that differ by one letter from a much more common one.

Words one edit apart are found by pivotal grams (Deng, Li and Feng, 2014). All
letter pairs have one order, rare ones first. The *prefix* of a word is its
three rarest pairs, and its two *pivots* are those of them that don't overlap and are
rarest together. One edit can destroy only one pivot, and the other is then in the
prefix of the other word, or the same holds with the words swapped. So each word
meets only the words whose prefix has one of its pivots.

The edit lies on one side of the pivot that is left. So the words agree in all
letters on its other side and in half of those on this side, and the pivot's places
differ by at most one. These limits are part of the key on which the words meet,
which keeps groups small even for very common pairs. What meets is then verified.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize

LETTERS = "a-zA-ZÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# One edit touches two pairs at most, so of three rarest pairs one is left.
PREFIX = 3
PIVOTS = 2

# Pairs are counted in so many classes, whatever the alphabet. Classes only order the pairs.
CLASSES = 1 << 16


def words_of(docs: DataFrame, least_letters: int) -> DataFrame:
    """doc_id and `word`, each run of at least `least_letters` letters of every text, A to Z in lower case.

    Letters are those of Latin-1. A null text has no words.
    """
    lowered = F.translate(F.col("text").cast("string"), CAPITALS, CAPITALS.lower())
    runs = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def common_words(words: DataFrame, least_letters: int, least_often: int) -> DataFrame:
    """`word` and its number `n` of rows in `words`, without short, rare and null words."""
    return (words.filter(F.char_length("word") >= least_letters).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_often))


def pair_counts(words: DataFrame) -> np.ndarray:
    """In how many places of the distinct `words` each class of letter pairs stands."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    pairs = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
    rows = (pairs.groupBy("pair").count()  # few, unlike the places
            .groupBy((F.crc32(F.encode("pair", "utf-8")) % CLASSES).alias("kind")).agg(F.sum("count").alias("n")))
    counts = np.zeros(CLASSES, np.int64)
    for row in rows.collect():  # CLASSES rows at most
        counts[row["kind"]] = row["n"]
    return counts


def pivots(places: list[int], costs: list[int]) -> list[int]:
    """The PIVOTS pairs, by index into the ascending `places`, that don't overlap and cost least together.

    best[k] is the cheapest choice of k pairs among those seen so far.
    """
    best: list[list[tuple[int, list[int]]]] = [[(0, [])] * (len(places) + 1)]
    for k in range(PIVOTS):
        row: list[tuple[int, list[int]]] = [(1 << 62, [])]
        for i, place in enumerate(places):
            before = i  # pairs that end before this one
            while before and places[before - 1] > place - 2:
                before -= 1
            cost, chosen = best[k][before]
            row.append(min(row[-1], (cost + costs[i], [*chosen, i])))
        best.append(row)
    return best[-1][-1][1]


def prefix_places(word: str, counts: np.ndarray) -> tuple[list[int], list[int]]:
    """Where the pivots of `word` stand, and all pairs of its prefix."""
    order = [(int(counts[zlib.crc32(pair.encode()) % CLASSES]), pair) for pair in
             (word[i:i + 2] for i in range(len(word) - 1))]
    last = sorted(order)[PREFIX - 1]
    # With every place of the last pair, as equal pairs can't be told apart.
    prefix = [i for i, key in enumerate(order) if key <= last]
    return [prefix[i] for i in pivots(prefix, [order[i][0] for i in prefix])], prefix


def _keys(letters: Column) -> Column:
    """What a `word` with a pair at `place` must share with a word of `letters` letters that is one edit away.

    The edit comes after the pair or before it, and in the first or the second half of the letters there.
    """
    place, after = F.col("place"), letters - F.col("place") - 2
    tail = F.char_length("word") - place  # letters from the pair on
    before = letters - tail
    keys = [
        F.xxhash64(F.lit(1), letters, place, F.left("word", place + 2 + F.floor(after / 2))),
        F.xxhash64(F.lit(2), letters, place, F.left("word", place + 2), F.right("word", F.ceil(after / 2))),
        F.xxhash64(F.lit(3), letters, tail, F.right("word", tail + F.ceil(before / 2))),
        F.xxhash64(F.lit(4), letters, tail, F.right("word", tail), F.left("word", F.floor(before / 2))),
    ]
    # A shorter word may have no room for the pair on one side.
    fits = [after >= 0, after >= 0, before >= 0, before >= 0]
    return F.array_compact(F.array(*(F.when(fit, key) for fit, key in zip(fits, keys))))


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n`, `other`, `other_n`: all ordered pairs of `words` that are one edit apart, once each.

    `words` holds distinct words of four letters or more, with their counts. It is read
    twice, so it should be a stored table.
    """
    counts = words.sparkSession.sparkContext.broadcast(pair_counts(words))  # half a megabyte

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [prefix_places(word, counts.value) for word in batch.column("word").to_pylist()]
            chosen, prefix = (pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, chosen, prefix], ["word", "n", "pivots", "prefix"])

    placed = materialize(words.select("word", "n").mapInArrow(
        places, "word string, n bigint, pivots array<int>, prefix array<int>"), "word_pairs")
    size = F.char_length("word")
    own = (placed.select("word", "n", F.explode("pivots").alias("place"))
           .select("*", F.explode(F.array(size - 1, size, size + 1)).alias("letters"))
           .select("word", "n", F.explode(_keys(F.col("letters"))).alias("key")))
    others = placed.select("word", "n", F.explode("prefix").alias("place")).select(
        F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(_keys(size)).alias("_key"))
    # Words that share a key by chance fail here too. Spark guesses the size of `others` from the stored words,
    # each of which it holds a dozen times, and would send it whole to every task.
    met = own.join(others.hint("merge"), (F.col("key") == F.col("_key")) & (F.levenshtein("word", "other", 1) == 1))
    pair = F.struct("word", "n", "other", "other_n")
    swapped = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                       F.col("n").alias("other_n"))
    return met.select(F.explode(F.array(pair, swapped)).alias("pair")).select("pair.*").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """`word` and its last form, for each `word` and `form` of `forms`.

    Each round doubles the steps that are taken at once.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("_word"), F.col("root").alias("_next"))
        joined = roots.join(ahead, F.col("root") == F.col("_word"), "left")
        longer = materialize(joined.select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        roots = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return roots


def variant_groups(words: DataFrame, times: int) -> DataFrame:
    """Each word with its commoner form and the root of its group.

    `words` holds distinct words and their counts `n`, as `common_words` gives them. Columns:
    word, form (the commonest of the words one edit away, ties to the first in code-point order, if it
    is at least `times` as common; else null), root (the last form reached from word by word, or
    the word itself), n, n_near (words one edit away), form_n. An empty table gives none.
    """
    words = materialize(words.select("word", "n"), "words")
    nearest = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy(F.col("word").alias("_near")).agg(
        F.count(F.lit(1)).alias("n_near"), nearest.alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    judged = materialize(words.join(near, F.col("word") == F.col("_near"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(enough, F.col("best.other")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(judged.filter("form is not null")).select(F.col("word").alias("_word"), "root")
    return judged.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
