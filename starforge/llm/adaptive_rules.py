"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs fit one kind of text and harm another. Here quantile sketches
of four measures are kept for each language and source. A document is rejected
if a measure lies far outside the middle half of the documents of its kind.
The sketches can be merged, so the thresholds of a whole language come from the same
sketches without another look at the data. A source leans on those of its language, and the less so
the more documents it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import (
    covered, counted, split_words, text_slices, window_names, window_starts,
)
from starforge.operators.materialize import materialize

SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# With this many documents, a source's own quantiles weigh as much as those of its language.
# The rank of a quartile that is taken from 50 documents is off by about 6 %.
EVEN_DOCUMENTS = 50

# Widths of the middle half by which a measure may lie outside of it.
FENCE = 4.0


def _measures() -> dict[str, tuple[Column, float, float]]:
    """Each measure with the share of documents whose values are usual in any case, and a distance allowed beyond.

    The share matters where most documents have the same value, so the middle half has no
    width. Many signs mark poor texts, which may be a tenth of all, but a few repeated lines are common in good ones.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_char": (F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)), 0.85, 0.02),
        "dup_lines_share": (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.99, 0.25),
        "repeated_share": (F.col("n_repeat_words") / words, 0.75, 0.3),
        "chars_per_word": (F.col("word_chars") / words, 0.75, 4.0),
    }


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use, for every whole text.

    n_words, word_chars (their characters), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in windows of
    three that occur twice or more in the text) and n_lines (lines with a word).
    A null or empty text has zeros.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = pc.fill_null(part.column("text"), "")
                codes, bounds, vocabulary = split_words(texts)
                chars = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False)
                symbols = pc.count_substring_regex(vocabulary, SYMBOLS).to_numpy(zero_copy_only=False)
                repeated, lines = _repeated_lines(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in ("doc_id", "lang", "source")]
                    + [pa.array(x, pa.int64()) for x in (
                        np.diff(bounds), counted(chars[codes], bounds), counted(symbols[codes], bounds),
                        repeated, _repeated_words(codes, bounds), lines)],
                    ["doc_id", "lang", "source", *COUNTS])

    columns = [F.col("doc_id").cast("bigint"), *[F.col(c).cast("string") for c in ("lang", "source", "text")]]
    return docs.select(*columns).mapInArrow(
        count, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the lines that equal an earlier one, and all lines with a word."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    text = pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    text = text[filled.to_numpy(zero_copy_only=False)]
    coded = lines.filter(filled).dictionary_encode()
    distinct = np.unique(text * (len(coded.dictionary) + 1) + coded.indices.to_numpy())
    count = np.bincount(text, minlength=len(texts))
    return count - np.bincount(distinct // (len(coded.dictionary) + 1), minlength=len(texts)), count


def _repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(window_starts(bounds, 3))
    names = window_names(codes, 3)[starts]
    text = np.searchsorted(bounds, starts, "right") - 1
    order = np.argsort(names, kind="stable")  # equal windows of a text stay side by side
    same = (np.diff(names[order]) == 0) & (np.diff(text[order]) == 0)
    twice = np.zeros(len(codes), bool)
    twice[starts[order[1:][same]]] = True
    twice[starts[order[:-1][same]]] = True
    return counted(covered(twice, 3, len(codes)), bounds)


def thresholds(counts: DataFrame) -> DataFrame:
    """For each language and source the least and greatest allowed value of every measure.

    Documents that fail the base rule say nothing about what is usual.
    """
    measures = _measures()
    sketches = counts.filter(~_base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("documents"),
        *[F.kll_sketch_agg_double(m.cast("double")).alias(n) for n, (m, *_) in measures.items()])
    # Sketches are drawn by chance, so they are stored and not made twice.
    sketches = materialize(sketches, "sketches")
    merged = sketches.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(n).alias(f"_{n}") for n in measures])
    both = sketches.join(merged, F.col("lang").eqNullSafe(F.col("_lang")))
    weight = F.col("documents") / (F.col("documents") + EVEN_DOCUMENTS)
    limits = []
    for name, (_, usual, margin) in measures.items():
        own, shared = ([F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75, usual)]
                       for sketch in (name, f"_{name}"))
        low, high, most = (weight * a + (1 - weight) * b for a, b in zip(own, shared))
        fence = FENCE * (high - low)
        limits += [(low - fence - margin).alias(f"{name}_least"),
                   (F.greatest(high + fence, most) + margin).alias(f"{name}_most")]
    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def judge(counts: DataFrame) -> DataFrame:
    """Add `base_failed` and `kept` to the rows of `text_counts`.

    The base rule rejects texts of fewer than 50 words, and those of which more
    than half lies in repeated windows. The thresholds of the text's language
    and source decide about the others. `counts` is read twice.
    """
    limits = thresholds(counts)
    failed = _base_failed()
    usual = F.lit(True)
    for name, (measure, *_) in _measures().items():
        usual &= measure.between(F.col(f"{name}_least"), F.col(f"{name}_most"))
    kind = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return counts.join(limits, kind, "left").select(
        *counts.columns, failed.alias("base_failed"),
        (~failed & F.coalesce(usual, F.lit(False))).alias("kept"))


def judged_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of `docs` (doc_id, text, lang, source)."""
    return judge(materialize(text_counts(docs), "text_counts"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns."""
    kept = judged_documents(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
