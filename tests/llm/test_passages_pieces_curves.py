"""Repeated passages, piece encoding and vector search against plain Python."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import curve_search, passages, pieces


def plain_passages(rows, size):
    owners = {}
    for key, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - size + 1 if key is not None else 0):
            window = tuple(words[i:i + size])
            owners[window] = min(owners.get(window, key), key)
    found = []
    for key, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - size + 1 if key is not None else 0):
            if owners[tuple(words[i:i + size])] < key:
                gone.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        found.append((key, len(words), len(gone), kept))
    return sorted(found, key=str)


@pytest.mark.parametrize("size", [5, 13])
def test_repeated_passages_match_their_definition(documents, size):
    chance = random.Random(size)
    shared = [" ".join(chance.choices("abcdefgh", k=chance.randint(size - 2, 40))) for _ in range(12)]
    rows = [(i, " \n".join(chance.choices([*shared, "x é\x0by", "be " * 30, "Z\xa0q"], k=chance.randint(0, 6))))
            for i in range(80)]
    rows += [(200, None), (201, ""), (202, rows[5][1]), (202, rows[6][1]), (None, shared[0]), (203, "long word " * 40_000)]
    docs = documents(rows).withColumn("anchor", F.lit("clash"))
    found = passages.without_repeats(docs, size)
    got = [(r.doc_id, *r.passages) for r in found.select("doc_id", "passages").collect()]
    assert sorted(got, key=str) == plain_passages(rows, size)
    cleaned = passages.drop_repeats(docs, size)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    assert passages.drop_repeats(docs.filter("false"), size).count() == 0


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


ODD_PARTS = ["the", "ing", "a", "aa", "q", "é", "漢", "ation", " ", "  ", "\n", "0", "\U0001f600", "▁"]


def test_pieces_are_those_of_the_library(model):
    encoder = pieces.PieceEncoder(model)
    chance = random.Random(5)
    for _ in range(500):
        text = "".join(chance.choices(ODD_PARTS, k=chance.randint(0, 60)))
        assert encoder.encode(text) == encoder.library.encode(text)
        marked = "▁" + text.replace(" ", "▁")
        assert not text or encoder.trace(marked, 0, len(marked)) == encoder.library.encode(text)


def test_matrices_combine_in_any_order(model):
    encoder = pieces.PieceEncoder(model)
    text = "▁" + "".join(random.Random(6).choices(["the", "ing", "a", "ation", "▁"], weights=[9, 9, 9, 9, 1], k=60))
    borders = [0, 20, 41, 77, len(text)]
    a, b, c, d = (encoder.transfer(text, *ends) for ends in zip(borders, borders[1:]))
    join = pieces.combined
    assert join(join(join(a, b), c), d) == join(a, join(b, join(c, d))) == join(join(a, b), join(c, d))


def test_texts_in_chunks_have_the_pieces_of_the_library(spark, documents, tokenizer_dir, model):
    chance = random.Random(7)
    texts = ["", None, " ", "One two  three\n\tfour ", "漢字 \U0001f600 é\x00", "ab" * 5000, "word " * 3000, "word " * 3000,
             " " * 700, "a▁b", "a▁b" * 50, *("".join(chance.choices(ODD_PARTS, k=300)) for _ in range(20))]
    encoder = pieces.piece_encoder(spark, os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    docs = documents([*enumerate(texts), (5, "ab" * 5000), (None, "x" * 200)]).withColumn("name", F.lit(1))
    found = pieces.encode_pieces(docs, encoder, chunk=40).collect()
    library = pieces.PieceEncoder(model).library
    want = [(i, library.encode(t or ""), "▁" not in (t or "")) for i, t in [*enumerate(texts), (5, "ab" * 5000), (None, "x" * 200)]]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert pieces.encode_pieces(docs.filter("false"), encoder).count() == 0


def test_hilbert_neighbours_touch():
    places = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = curve_search.hilbert_keys(places, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(places[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(curve_search, "ROWS", 100)
    monkeypatch.setattr(curve_search, "QUERIES", 20)
    chance = np.random.default_rng(6)
    vectors = chance.normal(size=(600, 12))
    vectors[100:300] = vectors[7]  # one vector with very many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 12), (1020, [None] + [1.0] * 11), (1030, [float("nan")] * 12), (None, [1.0] * 12),
           (1040, [1.0]), (1050, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").withColumn("key", F.lit(1))
    got = {}
    for r in curve_search.nearest_vectors(table, 10, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {}
    for i in range(0, 600, 10):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        want[i] = [(int(j), distance[j]) for j in np.lexsort((np.arange(600), distance)) if j != i][:5]
    assert {i: [j for j, _ in n] for i, n in got.items()} == {i: [j for j, _ in n] for i, n in want.items()}
    assert all(a[1] == pytest.approx(b[1], abs=1e-12) for i in want for a, b in zip(got[i], want[i]))
    few = curve_search.nearest_vectors(table.filter("vec_id < 3"), 1, 5)
    assert few.count() == 6 and curve_search.nearest_vectors(table.filter("false"), 10, 5).count() == 0
