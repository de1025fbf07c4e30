"""Quality counts, adaptive verdicts and shard numbers against plain Python."""

import random
import re
from collections import Counter

import pytest

from starforge.llm.adaptive_rules import judged_documents, keep_good, text_counts
from starforge.llm.sharding import assign_shards, jump_hash, shard_of, write_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    hit = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(hit), len(lines))


def test_counts_match_plain_python(documents):
    chance = random.Random(2)
    texts = ["".join(chance.choices(["a ", "b ", "c\n", "é", "#", "\xa0", "\x0b", "<x> ", " \n"], k=chance.randint(0, 40)))
             for _ in range(200)] + ["", None, " ", "one", "a b c a b c", "\n\n", "z " * 4000]
    rows = list(enumerate(texts))
    got = {r[0]: tuple(r)[3:] for r in text_counts(documents(rows)).collect()}
    assert got == {i: counts_of(t) for i, t in rows}


def test_thresholds_follow_the_source(documents):
    chance = random.Random(3)

    def prose(mark=""):
        return " ".join("".join(chance.choices("abcdefgh", k=5)) + mark for _ in range(80))

    rows = [(i, prose(), "en", "web") for i in range(300)]
    rows += [(1000 + i, prose("#*%&"), "en", "code") for i in range(300)]  # symbols are usual here
    rows += [(2000, prose("#*%&"), "en", "web"), (2001, "short", "en", "web"), (2002, None, None, None),
             (2003, prose(), "en", "new"), (2004, "a b c " * 60, "en", "web")]
    docs = documents(rows)
    kept = {r.doc_id for r in judged_documents(docs).collect() if r.kept}
    assert kept == {*range(300), *range(1000, 1300), 2003}
    assert {r.doc_id for r in keep_good(docs).collect()} == kept
    assert judged_documents(docs.filter("false")).count() == 0


def test_unusual_signs_and_repeated_lines_are_rejected(documents):
    chance = random.Random(5)

    def prose(words):
        return " ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(words))

    def signs(count):
        return prose(80) + " #" * count

    # One in twelve texts is full of signs, and one in thirty repeats a line.
    rows = [(i, signs(35) if i % 12 == 0 else "\n".join([prose(40), "menu", prose(40), prose(9), "menu"])
             if i % 30 == 1 else prose(80)) for i in range(600)]
    rows += [(1000, signs(32)), (1001, signs(4)), (1002, prose(300) + "\nmenu" * 60)]
    kept = {r.doc_id for r in judged_documents(documents(rows)).collect() if r.kept}
    assert kept == {i for i in range(600) if i % 12} | {1001}


def plain_jump(key, shards):
    key, b, j = key % (1 << 64), -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_shards_number_every_row_and_move_only_into_a_new_one(spark, documents, tmp_path):
    rows = [(i * 37 - 500, "x") for i in range(3000)] + [(5, "again")] * 2000 + [(None, "y")] * 3
    docs = documents(rows)
    placed = assign_shards(docs, 16).withColumn("grown", shard_of(docs.doc_id, 17)).collect()
    assert len(placed) == len(rows)
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.shard == (0 if r.doc_id is None else plain_jump(r.doc_id, 16))
        assert r.grown in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    write_shards(docs, str(tmp_path / "s"), 4)
    assert spark.read.parquet(str(tmp_path / "s")).count() == len(rows)


@pytest.mark.parametrize("shards", [1, 2, 1000])
def test_jump_hash_matches_its_definition(shards):
    import numpy as np

    keys = np.array([0, 1, -1, 2**63 - 1, -2**63, 123456789])
    assert jump_hash(keys, shards).tolist() == [plain_jump(int(k), shards) for k in keys]
