"""Words of many texts at once, for tasks that read Arrow batches.

A word is a run of characters other than ASCII white space. The helpers work
on slices of a batch that hold a few megabytes of text, so the memory of a
task doesn't depend on how long the documents are; a text longer than a
slice is handled alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

# For slices whose texts are encoded, which takes more memory for each byte.
ENCODED_BYTES = 4 << 20


class Words(NamedTuple):
    """`codes[bounds[i]:bounds[i + 1]]` are the words of text i, as places in `vocabulary`."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batch` in runs whose texts hold at most `limit` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(filled)])[offsets - offsets[0]]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.indices.to_numpy(), bounds, coded.dictionary)


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`values[starts[i]:starts[i] + sizes[i]]` for every i, one after the other."""
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)]


class WordEncoder:
    """Ids of whole texts, put together from the ids of their words.

    `encode` gives the ids of distinct words, one after the other, and how many each has.
    It must be a tokenizer that ignores the case of A to Z and never joins characters
    across white space. `end_id` follows every text. The words met so far, about `room`
    at most, are kept with their ids from one slice to the next, both in plain arrays.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], end_id: int,
                 room: int = 1_000_000):
        self.encode_words = encode
        self.room = room
        self.words = pa.array([], pa.string())
        self.again = np.zeros(0, bool)
        self.ids = np.array([end_id], np.uint32)
        self.ends = np.array([0, 1], np.int64)  # place 0 is the end of a text

    def _forget_rare(self) -> None:
        """Keep only the words that were met again since they came."""
        sizes = np.diff(self.ends)[1:][self.again]
        self.ids = np.concatenate([self.ids[:1], runs(self.ids, self.ends[1:-1][self.again], sizes)])
        self.ends = np.concatenate([[0, 1], 1 + np.cumsum(sizes)])
        self.words = self.words.filter(pa.array(self.again))
        self.again = np.zeros(len(self.words), bool)

    def _places_of(self, vocabulary: pa.Array) -> np.ndarray:
        if len(self.words) > self.room:
            self._forget_rare()
        found = pc.index_in(vocabulary, value_set=self.words)
        places = pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = places < 0
        self.again[places[~missing]] = True
        if missing.any():
            new = vocabulary.filter(pa.array(missing))
            places[missing] = np.arange(len(self.words), len(self.words) + len(new))
            ids, sizes = self.encode_words(new)
            self.words = pa.concat_arrays([self.words, new])
            self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return places + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the bounds of each text in them."""
        # What the slice before took goes back to the system, so a task's memory doesn't creep up.
        pa.default_memory_pool().release_unused()
        # Special tokens such as <|end|> are the one thing whose case matters.
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        words = split_words(texts)
        places = self._places_of(words.vocabulary)[words.codes]
        places = np.insert(places, words.bounds[1:], 0)
        sizes = self.ends[places + 1] - self.ends[places]
        ids = runs(self.ids, self.ends[places], sizes)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[words.bounds + np.arange(len(words.bounds))]


def counted(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of `values` within each of the consecutive runs that `bounds` delimit."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def window_names(codes: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of `size` codes; two runs share it only if they are equal."""
    count = max(0, len(codes) - size + 1)
    names = codes[:count].astype(np.int64)
    below = int(codes.max()) + 1 if len(codes) else 1
    most = below
    for i in range(1, size):
        if most * below >= 1 << 63:
            names = np.unique(names, return_inverse=True)[1]
            most = len(names)
        names = names * below + codes[i:i + count]
        most *= below
    return names


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether `size` words from each place on still belong to the same text."""
    inside = np.ones(max(0, int(bounds[-1]) - size + 1), bool)
    for i in range(1, size):
        at = bounds[1:-1] - i
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of `count` words lie in a window of `size` words that starts where `starts` is true."""
    steps = np.zeros(count + 1, np.int64)
    at = np.flatnonzero(starts)
    steps[at] += 1
    steps[at + size] -= 1
    return np.cumsum(steps)[:count] > 0
