"""Token files and packing against a plain encoding of each text."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm.packing import pack_documents, plan_sequences
from starforge.llm.token_files import (
    PerfectHash, Shard, fingerprints, look_up, read_token_files, write_shard, write_token_files,
)
from starforge.llm.word_tokens import word_tokenizer

ODD = ["", None, "  \n ", "word", "a\x0bb\x1cc\x85d\xa0e", "<|endoftext|> <|ENDOFTEXT|>", "Ünï ´e ' 's they're",
       "long " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    alphabet = list("abcXYZ  ''\n\t12!?-é´ß") + ["the ", "thing. "]
    made = ["".join(chance.choices(alphabet, k=chance.randint(0, 60))) for _ in range(120)]
    return [(7 * i - 30, text) for i, text in enumerate(ODD + made)]


@pytest.fixture(scope="module")
def plain(tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_dir):
    return word_tokenizer(spark, os.path.join(tokenizer_dir, "word_bpe_49k.json"))


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("shard_ids", [500, 10**7])
def test_files_give_back_every_document(spark, documents, rows, plain, encoder, tmp_path, shard_ids):
    path = str(tmp_path / "files")
    write_token_files(documents(rows), path, *encoder, shard_ids=shard_ids)
    got = [tuple(r) for r in read_token_files(spark, path).orderBy("start").collect()]
    want, start = [], 0
    for key, text in sorted(rows):
        ids = plain(text)
        want.append((key, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want
    found = {r.doc_id: r.ids for r in look_up(spark, path, [rows[3][0], rows[40][0], 10**15]).collect()}
    assert found == {rows[i][0]: plain(rows[i][1]) for i in (3, 40)}


def test_repeated_and_missing_keys_are_stored(spark, documents, plain, encoder, tmp_path):
    path = str(tmp_path / "files")
    rows = [(None, "no key"), (4, "first"), (4, "second copy"), (9, "x"), (None, "no key")]
    write_token_files(documents(rows), path, *encoder)
    got = sorted((str(r.doc_id), r.ids_crc32) for r in read_token_files(spark, path).collect())
    assert got == sorted((str(k), crc(plain(t))) for k, t in rows)


def test_empty_table(spark, documents, encoder, tmp_path):
    path = str(tmp_path / "files")
    empty = documents([(1, "a")]).filter("false")
    write_token_files(empty, path, *encoder)
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(empty, encoder[0], 64).count() == 0


def test_perfect_hash_has_one_slot_for_each_key():
    keys = fingerprints(np.arange(-20_000, 20_000) * 100_003)
    table = PerfectHash.build(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    ids = np.arange(6, dtype=np.uint16)
    shard = Shard(write_shard(np.array([5, -2]), np.array([True, True]), np.array([4, 2]), ids, {}) + b"\n")
    assert shard.get(5).tolist() == [0, 1, 2, 3] and shard.get(-2).tolist() == [4, 5]
    assert all(shard.get(k) is None for k in range(6, 200))


def test_packing_places_every_token_once(documents, rows, plain, encoder):
    capacity = 64
    packed = pack_documents(documents(rows), encoder[0], capacity).collect()
    texts = dict(rows)
    by_document, by_sequence = {}, {}
    for r in packed:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32
    assert by_document.keys() == texts.keys()
    for key, pieces in by_document.items():
        pieces.sort(key=lambda r: r.piece)
        ids = [i for r in pieces for i in np.frombuffer(r.ids, "<u4")]
        assert ids == plain(texts[key])
        assert [r.length for r in pieces[:-1]] == [capacity] * (len(pieces) - 1)
        assert [r.start for r in pieces] == [capacity * i for i in range(len(pieces))]
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    total = sum(r.length for r in packed)
    assert len(by_sequence) <= -(-total // capacity) + 1


def test_smallest_piece_gives_way_to_two_that_fit_better():
    # Greedily 70 and 29 share a sequence; 16 and 14 fill it completely.
    plan = plan_sequences({70: 1, 29: 1, 16: 1, 14: 1}, 100)
    assert plan[0] == ({70: 1, 16: 1, 14: 1}, 1)
    assert plan_sequences({}, 100) == []
