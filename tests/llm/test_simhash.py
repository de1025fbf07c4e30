"""Fingerprints and groups of near copies against plain Python."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starforge.llm import simhash
from starforge.operators.components import connected_components


def plain_print(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """The smallest place reachable from each place over links of close prints."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_their_definition(documents, size):
    chance = random.Random(1)
    texts = ["", None, " \n", "One", "two Words", "ÉA \xa0b\x1cC d", "a b c d", "a b c d e " * 30_000] + [
        "".join(chance.choices(["Ab ", "c\t", "é", "D\x0b", " x"], k=chance.randint(0, 50))) for _ in range(60)]
    got = {r.doc_id: r.print % (1 << 64) for r in simhash.fingerprints(documents(list(enumerate(texts))), size).collect()}
    assert got == {i: plain_print(t, size) for i, t in enumerate(texts)}


@pytest.mark.parametrize("distance, segments, block", [(4, 6, 1 << 15), (4, 6, 40), (3, 7, 40), (0, 3, 10)])
def test_links_connect_all_close_fingerprints(spark, distance, segments, block):
    chance = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        at = chance.getrandbits(64)
        for _ in range(12):  # chains and balls of near fingerprints
            prints.add(at)
            at ^= sum(1 << b for b in chance.sample(range(64), chance.randint(1, 6)))
    centre = chance.getrandbits(64)
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}  # one dense group
    prints = sorted(int(np.uint64(p).view(np.int64)) for p in prints)
    nodes = spark.createDataFrame([(p,) for p in prints], "print bigint").repartition(5)
    links = simhash.near_links(nodes, distance, segments, block)
    got = {r.node: r.component for r in connected_components(nodes.select(F.col("print").alias("node")), links).collect()}
    want = plain_groups([p % (1 << 64) for p in prints], distance)
    assert got == {p: prints[w] for p, w in zip(prints, want)}


def test_one_document_of_each_group_stays(documents):
    chance = random.Random(7)
    long = " ".join("".join(chance.choices("abcdef", k=6)) for _ in range(3000))
    other = " ".join("".join(chance.choices("ghijkl", k=6)) for _ in range(50))
    rows = [(5, long), (3, long + " tail"), (9, long), (4, other), (1, ""), (2, None), (None, other), (None, "alone")]
    docs = documents(rows).withColumn("print", F.lit("clash"))
    groups = {r.doc_id: r.group_id for r in simhash.near_duplicate_groups(docs, 4, 4).collect() if r.doc_id}
    assert groups == {5: 3, 3: 3, 9: 3, 4: 4, 1: 1, 2: 1}
    kept = simhash.keep_first_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "None", "None"]
    assert simhash.near_duplicate_groups(docs.filter("false"), 4, 4).count() == 0
