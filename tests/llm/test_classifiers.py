"""Toxicity and quality classifiers on texts made up for the tests, with labels held out."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import quality_votes, toxicity

PLAIN = ("the river ran past old houses while children played near a small bridge and two dogs slept "
         "under trees until evening when lamps were lit along every street of town").split()


def sentence(chance, extra=()):
    words = chance.choices(PLAIN, k=40) + list(extra)
    chance.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 != 0)) for i in range(240)],
                                 "doc_id bigint, toxic int, quality int")


def test_disguised_insults_are_restored(documents, labels):
    # Invented texts; the insults are what the operator has to find.
    chance = random.Random(1)
    rows = [(i, sentence(chance, ["idiot", "loser"][i % 2:][:1] if i % 3 == 0 else ())) for i in range(240)]
    hidden = {1000: "1d10t", 1001: "l.o.s.e.r", 1002: "l o s e r", 1003: "idiooooot", 1004: "IDIOT!!", 1005: "lo$er"}
    rows += [(i, sentence(chance)[:60] + f" {w} " + sentence(chance)[:60]) for i, w in hidden.items()]
    rows += [(2000, ""), (2001, None), (2002, "a b c d e f"), (2003, "x1 22 3.5 zzz http://a.b/c_d?e=1"),
             (2004, sentence(chance)), (None, "loser"), (2005, "river " * 50_000)]
    docs = documents(rows).withColumn("score", F.lit("clash"))
    found = toxicity.toxicity_scores(docs, labels, name="found").collect()
    scores = {r.doc_id: r.found for r in found}
    assert len(found) == len(rows) and all(0 <= r.found <= 1 for r in found)
    assert {i for i, s in scores.items() if s >= 0.3 and i is not None and i >= 240} == set(hidden)
    assert scores[None] >= 0.3
    kept = toxicity.keep_clean(docs, labels, 0.3)
    assert kept.columns == docs.columns
    assert kept.filter("doc_id >= 2000").count() == 6
    assert toxicity.keep_clean(docs, labels.filter("false"), 0.3).count() == len(rows)
    assert toxicity.toxicity_scores(docs.filter("false"), labels, name="found").count() == 0


@pytest.fixture
def scorer():
    counts = np.zeros((toxicity.CLASSES,) * 3)
    for word in PLAIN * 50 + ["idiot", "loser", "scum"]:
        at = [0, 0, *(ord(c) - 96 for c in word), 0]
        for triple in zip(at, at[1:], at[2:]):
            counts[triple] += 1
    return toxicity.Scorer({"idiot": 0.9, "loser": 0.9, "scum": 0.9, "scum*": 0.9}, toxicity.Restorer(counts))


def toxic(scorer, texts):
    """Those of `texts` that score high; a plain text follows each, so runs of letters meet its border."""
    scores = scorer.texts(pa.array([t for text in texts for t in (text, "river")]))
    assert not scores[1::2].any()
    return [t for t, s in zip(texts, scores[::2]) if s >= 0.3]


def test_spaced_insults_are_found_whatever_their_length_and_signs(scorer):
    # Invented texts; the insults are what the operator has to find.
    insults = ["s c u m", "s c u m.", "old $ c u m!", "you are a s c u m", "l o s e r.", "(l o s e r)", "l, 0, s, e, r"]
    clean = ["d i s c u m b e r", "s c u", "a b c d", "1. 2. 3. 4.", "5 0 0 3", "a . b", "! ! ! !"]
    assert toxic(scorer, insults + clean) == insults


def test_doubled_stretched_and_joined_insults_are_found(scorer):
    # Invented texts; the insults are what the operator has to find.
    insults = ["iddiot", "lloosseerr", "Sscum", "l" + "o" * 5000 + "ser", "river" * 60 + "idiot" + "river" * 60,
               "the" * 65 + "l0$er" + "the" * 65, " ".join("l" + "o" * 500 + "ser")]
    chance = random.Random(4)
    noise = "".join(chance.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20_000))
    clean = ["street", "river" * 100, "o" * 5000, noise + "idiot" + noise]
    assert toxic(scorer, insults + clean) == insults


def test_quality_follows_similar_texts(documents, labels):
    chance = random.Random(2)

    def text(i):
        if i % 3:
            return sentence(chance).capitalize() + "."
        return " ".join(w.upper() + "!!" for w in sentence(chance).split()) if i % 2 else "buy " * 30 + "now " * 30

    rows = [(i, text(i)) for i in range(400)] + [(1000, ""), (1001, None), (1002, "river"), (None, text(1))]
    docs = documents(rows).withColumn("score", F.lit("clash"))
    scores = {r.doc_id: r.found for r in quality_votes.quality_scores(docs, labels, name="found").collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (i % 3 != 0) for i in range(240, 400))
    assert scores[1000] == scores[1001]
    kept = quality_votes.keep_good(docs, labels, 0.7)
    assert kept.columns == docs.columns and kept.filter("doc_id between 240 and 399").count() == 106
    unlabelled = quality_votes.quality_scores(docs, labels.filter("false"), name="found")
    assert {r.found for r in unlabelled.collect()} == {0.5}


def test_votes_match_a_plain_loop():
    chance = np.random.default_rng(3)
    voters, vectors = (quality_votes._unit(chance.normal(size=(n, 8))) for n in (60, 9))
    given = chance.integers(0, 2, 60).astype(float)
    for vector, vote in zip(vectors, quality_votes.votes(vectors, voters, given)):
        near = sorted(((float(vector @ v), y) for v, y in zip(voters, given)), reverse=True)[:quality_votes.NEIGHBOURS]
        assert vote == pytest.approx(sum(max(c, 1e-6) * y for c, y in near) / sum(max(c, 1e-6) for c, _ in near))
