"""Encoding texts with the pieces of a SentencePiece vocabulary, and decoding them.

The ids are those of the SentencePiece library. A vocabulary made by merging has one
right split for every text: the one in which each piece can stand after the piece before
it, which is so if the library splits the text of the two into just these two. A step from
piece to piece therefore scores 0 if they can stand together and minus infinity if not, and
the right split is the only one whose total is 0.

A giant text is cut into chunks, which Spark deals to its tasks. A chunk's state at either
border is the piece that covers the character before that border. Each chunk yields a matrix
from the states in which it can be entered to those in which it can be left. The matrices
combine associatively under maximum and plus into the one way through the whole text, and
each chunk is then traced on its own between its two known states. Only the zeros of a matrix
are kept, as pairs of states.

No piece crosses the start of a word, so a text falls apart there by itself. Whole words
inside a chunk therefore go to the library, each distinct one once for many texts; what is cut by a
border is traced.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.texts import counted, runs, text_slices
from starforge.operators.materialize import materialize

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")

# Characters of a chunk. Longer texts are cut.
CHUNK = 1 << 18

# Words encoded in one call.
AT_ONCE = 20_000

# Words, and pairs of pieces, that a worker remembers.
ROOM = 400_000

# Stands for a character without a piece. It never merges, so it can stand beside any piece.
ALONE = -1

Pairs = set[tuple[int, int]]

_kept: dict[int, PieceEncoder] = {}


def combined(first: Pairs, second: Pairs) -> Pairs:
    """The product of two matrices: how the second chunk can be left for each way of entering the first."""
    onward: dict[int, list[int]] = {}
    for state, leave in second:
        onward.setdefault(state, []).append(leave)
    return {(enter, leave) for enter, state in first for leave in onward.get(state, ())}


def way_through(chunks: list[Pairs]) -> list[int]:
    """The states at all borders of a text, from its start to its end."""
    leads = list(accumulate(chunks, combined))
    states = [next(leave for enter, leave in leads[-1] if enter == 0)]
    for before, own in zip([{(0, 0)}, *leads[:-1]][::-1], chunks[::-1]):
        states.append(next(s for s, leave in own if leave == states[-1] and (0, s) in before))
    return states[::-1]


class PieceEncoder:
    """Splits texts into the pieces of a vocabulary; characters without a piece become bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        self.values = {i: b for b, i in self.bytes.items()}
        if len(self.bytes) != 256 or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("the vocabulary needs all bytes, and no piece may go on after the start of a word")
        self.ids = {p: i for i, (p, split) in enumerate(zip(self.pieces, self._split_all(self.pieces))) if split == [i]}
        self.longest = max(map(len, self.ids))
        self.known: dict[str, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _split_all(self, texts: list[str]) -> list[list[int]]:
        """The library's ids of texts that don't start a document; the line feed before each merges with nothing."""
        return [ids[2:] for ids in self.library.encode(["\n" + t for t in texts], num_threads=1)]

    def follows(self, first: int, second: int) -> bool:
        """Whether the second piece can stand after the first."""
        if first == ALONE or second == ALONE:
            return True
        found = self.pairs.get((first, second))
        if found is None:
            if len(self.pairs) >= ROOM:
                self.pairs.clear()
            found = self.library.encode(
                "\n" + self.pieces[first] + self.pieces[second])[2:] == [first, second]
            self.pairs[first, second] = found
        return found

    def piece(self, text: str) -> int | None:
        return self.ids.get(text, ALONE if len(text) == 1 else None)

    def trace(self, text: str, start: int, stop: int, before: int = ALONE) -> list[int]:
        """Ids of the one right split of a stretch that comes after the piece `before`.

        Tries long pieces first. Only one split leads to each place, so a place from which none goes on is never tried again.
        """
        places, found, sizes, dead = [start], [before], [self.longest], set()
        while places[-1] < stop:
            at = places[-1]
            for size in range(min(sizes[-1], stop - at), 0, -1):
                if at + size in dead:
                    continue
                piece = self.piece(text[at:at + size])
                if piece is not None and self.follows(found[-1], piece):
                    sizes[-1] = size - 1
                    places.append(at + size)
                    found.append(piece)
                    sizes.append(self.longest)
                    break
            else:
                dead.add(at)
                places.pop(), found.pop(), sizes.pop()
        ids: list[int] = []
        for at, piece in zip(places, found[1:]):
            ids.extend([piece] if piece != ALONE else [self.bytes[b] for b in text[at].encode()])
        return ids

    def transfer(self, text: str, start: int, stop: int) -> Pairs:
        """The states in which text[start:stop] can be entered, each with those in which it can then be left.

        A state is 256 times the characters that its piece has before the border, plus those after it.
        `text` has more characters on both sides, unless it starts or ends there.
        """
        # For each place: the pieces that can end there, each with the states that lead to it.
        ways: dict[int, dict[int, set[int]]] = {}
        for begin in range(max(0, start - self.longest), start):
            for end in range(start, min(begin + self.longest, len(text)) + 1):
                piece = self.piece(text[begin:end])
                if piece is not None:
                    ways.setdefault(end, {}).setdefault(piece, set()).add((start - begin) * 256 + end - start)
        if not start:
            ways[0] = {ALONE: {0}}
        first = WORD_START.search(text, start, stop)
        last = text.rfind(SPACE, start, stop)
        while last > start and text[last - 1] == SPACE:
            last -= 1
        left: Pairs = set()
        for at in range(start, stop):
            here = ways.pop(at, None)
            if not here:
                continue
            if first and at == first.start() < last:  # whole words lie between, with one way through them
                ways[last] = {ALONE: set().union(*here.values())}
                continue
            for size in range(1, min(self.longest, len(text) - at) + 1):
                piece = self.piece(text[at:at + size])
                if piece is None:
                    continue
                states = set().union(*(s for p, s in here.items() if self.follows(p, piece)))
                if at + size >= stop:
                    left |= {(s, (stop - at) * 256 + at + size - stop) for s in states}
                elif states:
                    ways.setdefault(at + size, {}).setdefault(piece, set()).update(states)
        return left

    def between(self, text: str, start: int, stop: int, enter: int, leave: int) -> tuple[list[int], bool]:
        """Ids of a chunk between two states, with the piece that leaves it, and whether they decode to its text."""
        begin, at, end = start - enter // 256, start + enter % 256, stop + leave % 256
        before = self.piece(text[begin:at]) if enter else ALONE
        word = WORD_START.search(text, at, end)
        cut = word.start() if word else end
        ids = self.trace(text, at, cut, before)
        ids.extend(chain.from_iterable(self.words(WORDS.findall(text, cut, end))))
        return ids, self._joined(ids) == text[at:end].replace(SPACE, " ")

    def words(self, words: list[str]) -> list[list[int]]:
        """Ids of each of some whole words."""
        found = [self.known.get(w) for w in words]
        new = list(dict.fromkeys(w for w, ids in zip(words, found) if ids is None))
        if not new:
            return found
        fresh: dict[str, list[int]] = {}
        for start in range(0, len(new), AT_ONCE):
            some = new[start:start + AT_ONCE]
            fresh.update(zip(some, self._split_all(some)))
        if len(self.known) + len(fresh) > ROOM:
            self.known.clear()
        self.known.update(islice(fresh.items(), ROOM))
        return [fresh[w] if ids is None else ids for w, ids in zip(words, found)]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; an empty text has none."""
        if not text:
            return []
        return list(chain.from_iterable(self.words(WORDS.findall(SPACE + text.replace(" ", SPACE)))))

    def encode_all(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Ids of all texts, and whether they decode to the same text; each distinct word is encoded once."""
        marked = pc.match_substring(texts, SPACE).to_numpy(zero_copy_only=False)
        spaced = pc.binary_join_element_wise("", pc.replace_substring(texts, SPACE, " "), " ")
        spaced = pc.if_else(pc.equal(texts, ""), "", spaced).cast(pa.large_binary())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False))])
        flat = np.frombuffer(b"".join(spaced.to_pylist()), np.uint8)
        blank = flat == ord(" ")
        start = blank.copy()
        start[1:] &= ~blank[:-1]
        start[ends[:-1][np.diff(ends) > 0]] = True  # a text starts a word even after a blank
        places = np.flatnonzero(start)
        words = pa.LargeStringArray.from_buffers(
            len(places), pa.py_buffer(np.append(places, len(flat)).astype(np.int64)), pa.py_buffer(flat))
        coded = words.dictionary_encode()
        codes, vocabulary = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        ids = self.words([w.replace(" ", SPACE) for w in vocabulary])
        same = np.fromiter((self._joined(i) == w for i, w in zip(ids, vocabulary)), bool, len(ids))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        every = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        bounds = np.searchsorted(places, ends)
        out = runs(every, (np.cumsum(sizes) - sizes)[codes], sizes[codes])
        cuts = np.concatenate([[0], np.cumsum(sizes[codes])])[bounds]
        return (pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(out)),
                (counted(~same[codes], bounds) == 0) & ~marked)

    def _joined(self, ids: Iterable[int]) -> str:
        raw = b"".join(bytes([self.values[i]]) if i in self.values else self.pieces[i].encode() for i in ids)
        return raw.decode(errors="replace").replace(SPACE, " ")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids. The sign that marks spaces in the vocabulary comes back as a space."""
        return self._joined(ids)[1:]


def piece_encoder(spark: SparkSession, path: str) -> Callable[[], PieceEncoder]:
    """A maker of encoders for use inside tasks, whose machines need no copy of the file.

    A Python worker keeps its encoder, with the words that it has met, from one task to the next.
    """
    shared = spark.sparkContext.broadcast(Path(path).read_bytes())

    def encoder() -> PieceEncoder:
        name = zlib.crc32(shared.value)
        if name not in _kept:
            _kept.clear()
            _kept[name] = PieceEncoder(shared.value)
        return _kept[name]

    return encoder


def _giant_texts(texts: DataFrame, encoder: Callable[[], PieceEncoder], chunk: int) -> DataFrame:
    """name, ids and restored for each distinct text of more than `chunk` characters."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = encoder().longest
        schema = pa.schema({"name": pa.string(), **dict.fromkeys(["number", "start", "stop"], pa.int32()), "part": pa.string()})
        for batch in batches:
            for name, text in zip(batch.column("name"), batch.column("text")):
                text = SPACE + text.as_py().replace(" ", SPACE)
                starts = [i * chunk for i in range(len(text) // chunk)]
                for number, (start, stop) in enumerate(zip(starts, [*starts[1:], len(text)])):
                    first = max(0, start - margin)
                    yield pa.RecordBatch.from_pylist([{
                        "name": name.as_py(), "number": number, "start": start - first, "stop": stop - first,
                        "part": text[first:stop + margin]}], schema)

    def transfer(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder()
        for batch in batches:
            pairs = [sorted(own.transfer(r.part, r.start, r.stop)) for r in batch.itertuples()]
            yield batch[["name", "number"]].assign(
                enters=[[a for a, _ in p] for p in pairs], leaves=[[b for _, b in p] for p in pairs])

    def combine(matrices: pd.DataFrame) -> pd.DataFrame:
        matrices = matrices.sort_values("number")
        states = way_through([set(zip(a, b)) for a, b in zip(matrices["enters"], matrices["leaves"])])
        return matrices[["name", "number"]].assign(enter=states[:-1], leave=states[1:])

    def trace(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder()
        for batch in batches:
            found = [own.between(r.part, r.start, r.stop, r.enter, r.leave) for r in batch.itertuples()]
            yield batch[["name", "number"]].assign(ids=[i for i, _ in found], same=[s for _, s in found])

    distinct = texts.groupBy("name").agg(F.any_value("text").alias("text"))
    chunks = materialize(distinct.mapInArrow(
        cut, "name string, number int, start int, stop int, part string").repartition("name", "number"), "chunks")
    states = (chunks.mapInPandas(transfer, "name string, number int, enters array<int>, leaves array<int>")
              .groupBy("name").applyInPandas(combine, "name string, number int, enter int, leave int"))
    traced = chunks.join(states, ["name", "number"]).mapInPandas(
        trace, "name string, number int, ids array<int>, same boolean")
    parts = F.array_sort(F.collect_list(F.struct("number", "ids")))
    return traced.groupBy("name").agg(F.flatten(parts["ids"]).alias("ids"), F.every("same").alias("restored"))


def encode_pieces(docs: DataFrame, encoder: Callable[[], PieceEncoder], chunk: int = CHUNK) -> DataFrame:
    """doc_id, the ids of each whole text, and whether they decode to the same text.

    A null text counts as empty and has no ids. Repeated rows each give a row. The sign that the
    vocabulary has for spaces is encoded as a space, so a text that holds it isn't restored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            for part in text_slices(batch):
                ids, restored = own.encode_all(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pa.array(restored)], ["doc_id", "ids", "restored"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    giant = F.length("text") > chunk
    short = texts.filter(~giant).mapInArrow(encode, "doc_id bigint, ids array<int>, restored boolean")
    long = texts.filter(giant).withColumn("name", F.sha2("text", 256))
    whole = long.select("doc_id", "name", F.contains("text", F.lit(SPACE)).alias("marked")).join(
        _giant_texts(long, encoder, chunk), "name")
    return short.unionByName(whole.select("doc_id", "ids", (F.col("restored") & ~F.col("marked")).alias("restored")))
