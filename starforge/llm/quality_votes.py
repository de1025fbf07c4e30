"""Text quality by the votes of similar labelled texts.

A text is described by its words and by how it is written: the shapes of its words and
of pairs of neighbouring words, and how often words repeat. A singular value decomposition of a
bounded labelled sample turns these counts into short vectors in which texts of
like content and style lie close together. Every document is compared with every labelled
vector in blocks, and its nearest neighbours vote, weighted by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.labelled import labelled_texts
from starforge.llm.names import unused
from starforge.llm.texts import split_words, text_slices

# Labelled texts that vote, their dimensions, and the neighbours that are asked.
SAMPLE = 6_000
DIMENSIONS = 32
NEIGHBOURS = 15

# Documents compared with all labelled vectors at once.
BLOCK = 512

# Words are counted in this many hashed groups.
WORDS = 1024
SHAPES = 64
REPEATS = 8
LENGTHS = 20
FEATURES = WORDS + SHAPES + SHAPES * SHAPES + REPEATS + LENGTHS


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    """Six yes-or-no traits of every word, as a number below SHAPES."""
    lower = pc.utf8_lower(vocabulary)
    upper = pc.utf8_upper(vocabulary)
    cased = pc.not_equal(lower, upper)
    traits = [
        pc.and_(cased, pc.equal(vocabulary, upper)),
        pc.and_(cased, pc.not_equal(vocabulary, lower)),
        pc.match_substring_regex(vocabulary, r"[0-9]"),
        pc.match_substring_regex(vocabulary, r"[#*$%&|<>@{}\[\]=\\/_~^]"),
        pc.match_substring_regex(vocabulary, r"[.,;:!?]$"),
        pc.match_substring_regex(vocabulary, r"[!?.]{2}|\pL{25}"),
    ]
    return sum(t.to_numpy(zero_copy_only=False).astype(np.int64) << i for i, t in enumerate(traits))


def _groups(vocabulary: pa.Array) -> np.ndarray:
    """The hashed group of every word, whatever its case and the signs around it."""
    bare = pc.utf8_trim(pc.utf8_lower(vocabulary), characters=".,;:!?\"'()")
    return np.fromiter((crc32(w.encode()) % WORDS for w in bare.to_pylist()), np.int64, len(bare))


def text_traits(texts: pa.Array) -> np.ndarray:
    """For every text the weights of its traits; each family of traits has the same weight."""
    codes, bounds, vocabulary = split_words(texts)
    count = len(texts)
    text = np.repeat(np.arange(count), np.diff(bounds))
    words = np.maximum(np.diff(bounds), 1)
    shape = _shapes(vocabulary)[codes] if len(codes) else codes.astype(np.int64)
    group = _groups(vocabulary)[codes] if len(codes) else codes.astype(np.int64)

    def spread(rows: np.ndarray, traits: np.ndarray, size: int) -> np.ndarray:
        counted = np.bincount(rows * size + traits, minlength=count * size).reshape(count, size)
        return np.sqrt(counted / words[:, None])

    inside = text[1:] == text[:-1]
    pairs = shape[:-1] * SHAPES + shape[1:]
    same = inside & (codes[1:] == codes[:-1])
    # Shares of words that repeat the one before, and of different words and pairs of words.
    width = len(vocabulary) + 1
    different = np.bincount(np.unique(text * width + codes) // width, minlength=count) / words
    joined = ((text[:-1] * width + codes[:-1])[inside], codes[1:][inside])
    order = np.lexsort(joined[::-1])
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(joined[0][order]) != 0) | (np.diff(joined[1][order]) != 0)
    different_pairs = np.bincount(joined[0][order][fresh] // width, minlength=count) / words
    repeats = np.zeros((count, REPEATS))
    repeats[:, 0] = np.sqrt(np.bincount(text[1:][same], minlength=count) / words)
    repeats[:, 1], repeats[:, 2] = 1 - different, different
    repeats[:, 3], repeats[:, 4] = 1 - different_pairs, different_pairs
    lengths = np.zeros((count, LENGTHS))
    lengths[np.arange(count), np.minimum(np.log2(np.diff(bounds) + 1).astype(int), LENGTHS - 1)] = 0.3
    return np.hstack([spread(text, group, WORDS), spread(text, shape, SHAPES),
                      spread(text[1:][inside], pairs[inside], SHAPES * SHAPES), repeats, lengths]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _parts(texts: pd.Series) -> Iterator[np.ndarray]:
    """Traits of the texts, for at most BLOCK of them at once."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
    for part in text_slices(batch):
        for start in range(0, part.num_rows, BLOCK):
            yield text_traits(part.column("text").slice(start, BLOCK))


def learn_space(docs: DataFrame, labels: DataFrame, label: str) -> tuple[np.ndarray, ...]:
    """The mean and projection of the traits, and vectors and labels of at most SAMPLE texts."""

    @F.pandas_udf("binary")
    def traits(texts: pd.Series) -> pd.Series:
        return pd.Series([row.astype(np.float16).tobytes() for part in _parts(texts) for row in part])

    sample = labelled_texts(docs, labels, label, SAMPLE)
    rows = sample.select("label", traits("text").alias("traits")).toPandas()  # SAMPLE rows of 11 KB at most
    if rows.empty:
        return np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1)), np.zeros(0)
    counts = np.frombuffer(b"".join(rows["traits"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    mean = counts.mean(0)
    used = np.flatnonzero(counts.any(0))
    centred = counts[:, used] - mean[used]
    _, axes = np.linalg.eigh(centred.T @ centred)
    projection = np.zeros((FEATURES, min(DIMENSIONS, len(used))), np.float32)
    projection[used] = axes[:, ::-1][:, :DIMENSIONS]
    return mean, projection, _unit((counts - mean) @ projection), rows["label"].to_numpy(float)


def votes(vectors: np.ndarray, voters: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The mean label of each vector's nearest voters, weighted by cosine; 0.5 without voters."""
    if not len(voters):
        return np.full(len(vectors), 0.5)
    cosines = vectors @ voters.T
    asked = min(NEIGHBOURS, len(voters))
    near = np.argpartition(-cosines, asked - 1, axis=1)[:, :asked]
    weights = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6).astype(float)
    return (weights * labels[near]).sum(1) / weights.sum(1)


def quality_scores(docs: DataFrame, learn_from: DataFrame, label: str = "quality",
                   name: str = "score") -> DataFrame:
    """Add the column `name`, from 0 (poor) to 1 (good), to every row of `docs`.

    `learn_from` holds doc_id and the label of some of the documents. A null text
    is scored like an empty one. Without any label all scores are 0.5.
    Repeated rows have equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_space(docs, learn_from, label))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        mean, projection, voters, labels = shared.value
        for texts in batches:
            found = [votes(_unit((part - mean) @ projection), voters, labels) for part in _parts(texts)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(name, score(F.col("text").cast("string")))


def keep_good(docs: DataFrame, learn_from: DataFrame, threshold: float) -> DataFrame:
    """The rows of `docs` that score at least `threshold`, with their columns."""
    name = unused("quality", docs)
    return quality_scores(docs, learn_from, name=name).filter(F.col(name) >= threshold).drop(name)
