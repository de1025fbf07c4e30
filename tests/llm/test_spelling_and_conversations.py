"""Spelling variants and conversation repair against brute force. All words and turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from starforge.llm import conversations, spelling
from starforge.llm.conversations import repair_summaries, repaired_turns
from starforge.llm.spelling import common_words, pivots, variant_groups, words_of


def one_edit(word, letters):
    for i in range(len(word) + 1):
        for c in letters:
            yield word[:i] + c + word[i:]
            yield word[:i] + c + word[i + 1:]
        yield word[:i] + word[i + 1:]


def test_variants_equal_brute_force(spark):
    chance = random.Random(3)
    counts = {}
    while len(counts) < 1500:
        word = "".join(chance.choices("abné", k=chance.randint(4, 9)))
        counts[word] = int(5 ** chance.uniform(1, 6))
    rows = list(counts.items())
    got = {r.word: r for r in variant_groups(spark.createDataFrame(rows, "word string, n bigint"), 5).collect()}
    assert len(got) == len(counts)
    forms = {}
    for word, n in counts.items():
        near = {w for w in one_edit(word, "abné") if w in counts and w != word}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        assert (got[word].n_near, got[word].form) == (len(near), forms[word])
        assert got[word].form_n == counts.get(forms[word])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_words_are_runs_of_letters(spark, documents):
    docs = documents([(1, "ÀÉabc-Straße straße2 é" + "x" * 5000), (2, None), (3, ""), (3, "Straße")])
    words = words_of(docs, 6)
    assert sorted(r.word[:6] for r in words.collect()) == ["straße", "straße", "straße", "éxxxxx"]
    assert [tuple(r) for r in common_words(words, 6, 3).collect()] == [("straße", 3)]
    assert variant_groups(common_words(words.filter("false"), 6, 1), 5).count() == 0


def test_pivots_do_not_overlap_and_cost_least():
    assert pivots([0, 1, 2], [1, 1, 9]) == [0, 2]
    assert pivots([0, 3, 4, 9], [5, 1, 2, 9]) == [0, 1]


def cheapest(rows):
    """Counts, cost, edits and result of one conversation, by trying all edits in order of cost."""
    seen, faults = set(), ""
    for _, role, text in rows:
        stop = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults += "b" if not stop else "d" if (role, text) in seen else "-" if stop[0] in ".!?" else "t"
        seen.add((role, text))
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    open_, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = min(open_)
        open_.remove((cost, edits, at, last, out))
        if at == len(rows) and last in ("", "a"):
            text = "\n".join(out)
            return (*(faults.count(f) for f in "bdt"), cost, edits, hashlib.sha256(text.encode()).hexdigest())
        if (at, last) in done:
            continue
        done.add((at, last))
        nxt = follow[last][-1]
        full = {"u": "user", "a": "assistant"}[nxt]
        open_.append((cost + 2, edits + "I", at, nxt, (*out, f"{full}:")))
        if at < len(rows):
            _, role, text = rows[at]
            open_.append((cost + 3, edits + "D", at + 1, last, out))
            if faults[at] not in "bd":
                more = cost + (faults[at] == "t")
                open_.append((more + 2, edits + "R", at + 1, nxt, (*out, f"{full}:{text}")))
                if role[:1] and role[0] in follow[last]:
                    open_.append((more, edits + "K", at + 1, role[0], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("block", [2, 1024])
def test_repairs_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "LEAST_BLOCK", block)
    chance = random.Random(block)
    rows = []
    for conv in range(60):
        for turn in range(chance.randint(0, 9) if conv else 40):
            text = chance.choice(["", " \n", f"{turn}.", f"{turn}?! ", f"{turn}", "again."])
            rows.append((conv, turn, chance.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), text))
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(60), 60, 60]], "conv_id int")
    got = {r.conv_id: r for r in repair_summaries(turns, ids).collect()}
    assert len(got) == 61
    for conv, r in got.items():
        own = sorted((t[1:] for t in rows if t[0] == conv), key=lambda t: t[0])
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) == cheapest(own)
        initials = [t[1][:1] for t in own]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_odd_turns(spark):
    rows = [(1, None, "user", "a."), (1, 5, None, None), (1, 5, "user", "a."), (1, 9, "user", "b."), (None, 1, "user", "x.")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in repair_summaries(turns, turns).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].audit) == (3, 1, 1, "KDDR")
    assert got[None].audit == "KI"
    lines = [r.repaired for r in repaired_turns(turns).filter("conv_id = 1").orderBy("place").collect()]
    assert [tuple(x) for part in lines for x in part] == [("user", "a."), ("assistant", "b.")]
    assert repair_summaries(turns.filter("false"), turns.filter("false")).count() == 0


def test_the_keys_of_all_words_are_never_sent_whole_to_every_task(spark, tmp_path):
    spark.createDataFrame([("planet", 9), ("plannet", 1)], "word string, n bigint").write.parquet(str(tmp_path / "words"))
    near = spelling.near_words(spark.read.parquet(str(tmp_path / "words")))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.word, r.other) for r in near.collect()) == [("planet", "plannet"), ("plannet", "planet")]
