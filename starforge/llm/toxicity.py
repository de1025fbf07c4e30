"""Toxicity of texts whose insults may be disguised.

A disguised word is seen as a clean word that went through a noisy channel:
letters became digits or signs, were repeated, or were set apart. Each odd
token spans a lattice of letters that may have been meant, and a Viterbi search under
a character model of the corpus restores the likeliest word. Plain and
restored words are then scored by how surely labelled texts with them were toxic.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.labelled import labelled_texts
from starforge.llm.names import unused
from starforge.llm.texts import split_words, text_slices
from starforge.operators.materialize import materialize

# Letters that a digit or sign may stand for.
MEANT = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
FILLERS = ".-_*~'`,/\\:;#^=​"

# Classes of characters in the model: 0 a word's edge, 1 to 26 the letters a to z, 27 others.
CLASSES = 28

# Labelled texts to learn from at most.
SAMPLE = 10_000

# Letters of the stems that are learnt beside whole words.
STEMS = (4, 5, 6)

# Letters of a term from which on it is looked for anywhere in a word or among letters that stand apart, since
# words may be run together. A shorter one has to be all of them, as it may be part of a clean word.
LONG = 5

# A long token is restored in pieces that start so far apart and share OVERLAP characters, more than
# a disguised term has.
JOINED = 200
OVERLAP = 100

# Cost of a readable piece at most, as a share of what letters drawn by chance cost.
READABLE = 0.8

# Words whose scores a task remembers.
ROOM = 1_000_000

SIGNS = string.punctuation + string.digits + "¡¿«»“”„’…"
EDGES = "".join(c for c in SIGNS if c not in MEANT and not c.isdecimal())
REPEATED = re.compile(r"(.)\1", re.IGNORECASE)
STRETCHED = re.compile(r"(.)\1{3,}", re.IGNORECASE)


def pieces_of(letters: str) -> list[str]:
    """Overlapping pieces of `letters`, in which no character stands more than three times in a row."""
    letters = STRETCHED.sub(r"\1\1\1", letters)
    if len(letters) < JOINED:
        return [letters]
    return [letters[at:at + JOINED + OVERLAP] for at in range(0, len(letters) - OVERLAP, JOINED)]


def lone_letter(word: str) -> str:
    """The one character of `word` between signs at its edges, or nothing if there are more."""
    if len(word) == 1:
        return word
    # A sign that may stand for a letter is one only where no letter is left.
    inner = word.strip(SIGNS) or word.strip(EDGES)
    return inner if len(inner) == 1 else ""


def terms_of(word: str) -> list[str]:
    """The lower-case word without signs at its edges, and its stems, which end in a star."""
    word = word.lower().strip(SIGNS)
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)] if word else []


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often three classes of characters follow each other in the words of all texts."""
    classes = np.full(256, CLASSES - 1, np.int64)
    classes[ord(" ")] = 0
    for i in range(26):
        classes[[ord("a") + i, ord("A") + i]] = i + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3)
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                often = np.bincount(words.codes, minlength=len(words.vocabulary))
                joined = np.frombuffer("".join(f" {w} " for w in words.vocabulary.to_pylist()).encode(), np.uint8)
                sizes = pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False) + 2
                at = classes[joined]
                triples = (at[:-2] * CLASSES + at[1:-1]) * CLASSES + at[2:]
                total += np.bincount(triples, np.repeat(often, sizes)[:len(triples)], CLASSES ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen].astype(np.int64))], ["triple", "n"])

    rows = (docs.select(F.col("text").cast("string")).mapInArrow(count, "triple bigint, n bigint")
            .groupBy("triple").agg(F.sum("n").alias("n")).collect())  # at most CLASSES ** 3 rows
    counts = np.zeros(CLASSES ** 3)
    for row in rows:
        counts[row["triple"]] = row["n"]
    return counts.reshape(CLASSES, CLASSES, CLASSES)


class Restorer:
    """Finds the clean word that was likeliest meant by a disguised one."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(0) + 1
        backed = pairs / pairs.sum(1, keepdims=True)
        chance = (counts + 20 * backed) / (counts.sum(2, keepdims=True) + 20)
        self.cost = (-np.log(chance)).tolist()
        self.noise = -np.log(chance[1:27, 1:27, 1:27]).mean()

    def readable(self, word: str) -> bool:
        """Whether `word` is clearly likelier in the corpus than letters drawn by chance, as in encoded data."""
        at = [0, 0, *(ord(c) - 96 if "a" <= c <= "z" else CLASSES - 1 for c in word)]
        return sum(self.cost[a][b][c] for a, b, c in zip(at, at[1:], at[2:])) < READABLE * self.noise * len(word)

    def restore(self, token: str) -> str:
        """The likeliest letters a to z behind `token`; letters outside of them stay as they are."""
        best: dict[tuple[int, int], tuple[float, str, str]] = {(0, 0): (0.0, "", "")}
        for i, char in enumerate(token.lower()):
            letters = char if char.isalpha() else MEANT.get(char, "")
            reached: dict[tuple[int, int], tuple[float, str, str]] = {}

            def reach(state, cost, word, last):
                if state not in reached or cost < reached[state][0]:
                    reached[state] = (cost, word, last)

            for (a, b), (cost, word, last) in best.items():
                for letter in letters:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else CLASSES - 1
                    reach((b, c), cost + self.cost[a][b][c], word + letter, letter)
                if last and last in letters:  # a repetition of the letter before
                    reach((a, b), cost + 1.0, word, last)
                if not letters or char in "!|+(":  # nothing was meant
                    reach((a, b), cost + (0.0 if char in FILLERS else 2.0), word, last)
            best = reached
        return min((cost + self.cost[a][b][0], word) for (a, b), (cost, word, _) in best.items())[1]


def _tally(texts: DataFrame, known: dict[str, float] | None = None) -> DataFrame:
    """Terms with the number of `clean` and `toxic` texts that hold them.

    With `known` shares only those terms are counted, and in a toxic text only one of its surest.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                terms = {t for w in set(text.split()) for t in terms_of(w)}
                if known is not None:
                    terms &= known.keys()
                    if toxic and terms:
                        # Terms that are about as sure take turns.
                        terms = {max(terms, key=lambda t: (round(10 * known[t]), zlib.crc32(f"{t} {text}".encode())))}
                found[toxic].update(terms)
            names = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([f[n] for n in names], pa.int64()) for f in found)],
                ["term", "clean", "toxic"])

    return (texts.mapInArrow(count, "term string, clean bigint, toxic bigint")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def learn_terms(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> dict[str, float]:
    """Words and stems that mark toxic texts, each with a cautious share of toxic texts among its own.

    In a second count a toxic text speaks for only one of its surest terms, so words
    that merely stand beside insults are dropped. Equal texts count once.
    """
    sample = labelled_texts(docs, labels, label, SAMPLE).filter("text is not null")
    texts = materialize(sample.dropDuplicates(["text"]), "labelled_texts")
    # The constant brings the share near the lower end of its 99 % interval.
    share = F.col("toxic") / (F.col("toxic") + F.col("clean") + 6.6)
    first = (_tally(texts).select("term", "toxic", share.alias("share")).filter("share >= 0.4")
             .collect())  # each in five toxic texts of the sample or more
    known = {r["term"]: r["share"] for r in first}
    own = _tally(texts, known).filter("toxic > clean + 1").select("term").collect()
    return {r["term"]: known[r["term"]] for r in own}


class Scorer:
    """Scores texts by their most telling plain or restored word."""

    def __init__(self, terms: dict[str, float], restorer: Restorer):
        self.terms = terms
        self.restorer = restorer
        self.whole = [(t, p) for t, p in terms.items() if len(t) >= LONG and t[-1] != "*"]
        self.short = {t: p for t, p in terms.items() if 1 < len(t) < LONG and t[-1] != "*"}
        self.known: dict[str, float] = {}

    def _plain(self, word: str) -> float:
        return max((self.terms.get(t, 0.0) for t in terms_of(word)), default=0.0)

    def word(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            score = self._plain(word)
            inner = word.strip(".,;:?\"")
            if not score and not inner.isdecimal():
                plain = inner.isalpha() and len(inner) < JOINED and not REPEATED.search(inner)
                score = self._within({inner.lower()}) if plain else self._restored(inner)
            if len(self.known) >= ROOM:
                self.known.clear()
            self.known[word] = score
        return score

    def _restored(self, token: str) -> float:
        pieces = pieces_of(token)
        restored = [self.restorer.restore(p) for p in pieces]
        return max(self._plain(restored[0]), *(
            self._within({p.lower(), r}) for p, r in zip(pieces, restored) if self.restorer.readable(r)), 0.0)

    def _within(self, readings: set[str]) -> float:
        return max((p for t, p in self.whole if any(t in r for r in readings)), default=0.0)

    def spaced(self, letters: str) -> float:
        """Of a word whose letters stand apart; words beside it may be part of `letters`."""
        pieces = [{p.lower(), self.restorer.restore(p)} for p in pieces_of(letters)]
        score = max(map(self._within, pieces))
        if len(pieces) == 1 and not letters.isdecimal():
            # The article "a" may stand before the word.
            score = max(score, *(self.short.get(w, 0.0) for r in pieces[0] for w in (r, r.removeprefix("a"))))
        return score

    def texts(self, texts: pa.Array) -> np.ndarray:
        codes, bounds, vocabulary = split_words(texts)
        words = vocabulary.to_pylist()
        scores = np.concatenate([np.fromiter(map(self.word, words), float, len(words))[codes], [0.0]])
        most = np.maximum.reduceat(scores, bounds[:-1]) if len(texts) else np.zeros(0)
        most[np.diff(bounds) == 0] = 0
        letter = [lone_letter(w) for w in words]
        alone = np.concatenate([[False], np.fromiter(map(bool, letter), bool, len(words))[codes], [False]])
        edges = np.flatnonzero(alone[1:] != alone[:-1])
        for start, stop in zip(edges[::2], edges[1::2]):
            if stop - start < 2:
                continue
            text = np.searchsorted(bounds, start, "right") - 1
            while start < stop:  # a run may go on in the next text
                end = min(stop, bounds[text + 1])
                most[text] = max(most[text], self.spaced("".join(letter[c] for c in codes[start:end])))
                start, text = end, text + 1
        return most


def toxicity_scores(docs: DataFrame, learn_from: DataFrame, label: str = "toxic",
                    name: str = "score") -> DataFrame:
    """Add a score from 0 (clean) to 1 to every row of `docs`; a null or empty text has 0.

    `learn_from` holds doc_id and the label of some of the documents. The character model
    is made from all of them. The score is the column `name`. Repeated rows have equal scores.
    """
    context = docs.sparkSession.sparkContext
    model = context.broadcast((learn_terms(docs, learn_from, label), character_counts(docs)))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms, counts = model.value
        scorer = Scorer(terms, Restorer(counts))
        for series in texts:
            batch = pa.RecordBatch.from_arrays([pa.array(series, pa.string(), from_pandas=True)], ["text"])
            parts = [scorer.texts(part.column("text")) for part in text_slices(batch)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(name, score(F.col("text").cast("string")))


def keep_clean(docs: DataFrame, learn_from: DataFrame, threshold: float) -> DataFrame:
    """The rows of `docs` that score below `threshold`, with their columns."""
    name = unused("toxicity", docs)
    return toxicity_scores(docs, learn_from, name=name).filter(F.col(name) < threshold).drop(name)
