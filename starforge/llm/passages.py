"""Passages that repeat across documents, found with compressed text indexes.

Texts are cut into overlapping snippets, so that every window of words lies in one
snippet, and equal windows meet in one shard: both follow from the window's
smallest hash of a few words. Each shard holds its distinct snippets in an FM-index,
a Burrows-Wheeler transform in a wavelet tree of bit vectors. Snippets are streamed
through it by backward search, which gives how far each window matches elsewhere.
Matches of a whole window are reported with the smallest document that has them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.names import whole_row
from starforge.llm.texts import covered, runs, split_words, text_slices, window_names, window_starts
from starforge.operators.materialize import materialize

# Words whose hash decides where a window goes. More of them
# make more and shorter snippets; few texts share five words by chance.
GRAM = 5

# Words in an index; a shard may hold several, each with whole groups of snippets.
INDEX_WORDS = 1 << 21

SNIPPETS = "doc_id bigint, version bigint, at int, anchor bigint, words string"


class BitVector:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class TextIndex:
    """An FM-index of word codes, in which patterns of up to `length` words can be found."""

    def __init__(self, codes: np.ndarray, length: int):
        padded = np.concatenate([codes, np.zeros(length - 1, codes.dtype)])
        self.places = np.argsort(window_names(padded, length), kind="stable")
        size = int(codes.max()) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=size))])
        row = codes[self.places - 1]  # the word before each place
        self.levels = []
        for shift in reversed(range(max(1, (size - 1).bit_length()))):
            bits = (row >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits)))
            row = np.concatenate([row[~bits], row[bits]])
        every = np.arange(size)
        self.start = self._walk(every, np.zeros(size, np.int64))

    def _walk(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(codes >> shift & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns that have `codes` before those of the ranges `low` to `high`."""
        first = self.smaller[codes] - self.start[codes]
        return first + self._walk(codes, low), first + self._walk(codes, high)


def smallest_elsewhere(codes: np.ndarray, starts: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """For each window at `starts` the smallest of `owners` (one for each word) of all equal windows."""
    index = TextIndex(codes, size)
    low = index.smaller[codes[starts + size - 1]]
    high = index.smaller[codes[starts + size - 1] + 1]
    open_ = np.arange(len(starts))
    for back in range(size - 2, -1, -1):
        more = high - low > 1  # a range of one holds only the window itself
        open_, low, high = open_[more], low[more], high[more]
        low, high = index.extend(codes[starts[open_] + back], low, high)
    least = owners[starts]
    if len(open_):
        ranges, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(ranges), np.int64)
        ends[which] = high
        held = np.append(owners[index.places], np.iinfo(np.int64).max)
        least[open_] = np.minimum.reduceat(held, np.column_stack([ranges, ends]).ravel())[::2][which]
    return least


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class Anchored:
    """The words of some texts, in runs of windows that have one anchor."""

    def __init__(self, texts: pa.Array, window: int):
        self.codes, self.bounds, self.vocabulary = split_words(texts)
        valid = window_starts(self.bounds, window)
        self.first = self.ends = self.row = np.zeros(0, np.int64)
        self.anchors = np.zeros(0, np.int64)
        if not valid.any():
            return
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.vocabulary.to_pylist()), np.uint64, len(self.vocabulary))
        words = hashes[self.codes]
        gram = min(GRAM, window)
        grams = words[:len(words) - gram + 1].copy()
        for i in range(1, gram):
            grams = _mixed(grams) + words[i:len(words) - gram + 1 + i]
        grams = _mixed(grams)
        anchors = grams[:len(valid)].copy()
        for i in range(1, window - gram + 1):
            np.minimum(anchors, grams[i:i + len(valid)], out=anchors)
        new = valid.copy()
        new[1:] &= (anchors[1:] != anchors[:-1]) | ~valid[:-1]
        self.first = np.flatnonzero(new)
        self.ends = np.flatnonzero(valid & ~np.append(valid[1:] & ~new[1:], False)) + window
        self.row = np.searchsorted(self.bounds, self.first, "right") - 1
        self.anchors = anchors[self.first].view(np.int64)


def shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """For each document (`_doc`) its anchors that another document has too.

    Only ids and hashes are dealt out here, so texts that repeat nothing cost little.
    """

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = Anchored(part.column("text"), window)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(found.row)), pa.array(found.anchors)], ["doc_id", "anchor"])

    found = docs.select("doc_id", "text").mapInArrow(anchors, "doc_id bigint, anchor bigint")
    # Written before it is joined, so an anchor that very many documents have can be split.
    shared = materialize(found.groupBy(F.col("anchor").alias("_anchor")).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").select("_anchor"),
        "shared_anchors")
    return (found.join(shared, F.col("anchor") == F.col("_anchor"), "left_semi")
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("anchor").alias("shared")))


def snippets(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows whose anchor several documents have, and the place of their first word.

    `version` tells texts apart that share a doc_id.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = Anchored(part.column("text"), window)
                lists = part.column("shared")
                owner = pc.list_parent_indices(lists).to_numpy()
                wanted = pa.table({"row": owner, "anchor": lists.flatten()})
                have = pa.table({"row": found.row, "anchor": found.anchors, "nth": np.arange(len(found.row))})
                use = np.sort(have.join(wanted, ["row", "anchor"], join_type="left semi").column("nth").to_numpy())
                first, sizes = found.first[use], (found.ends - found.first)[use]
                held = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                    found.vocabulary.take(pa.array(runs(found.codes, first, sizes))))
                rows = pa.array(found.row[use])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("version").take(rows),
                     pa.array(first - found.bounds[found.row[use]], pa.int32()), pa.array(found.anchors[use]),
                     pc.binary_join(held, " ")], ["doc_id", "version", "at", "anchor", "words"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).filter("doc_id is not null")
    return (texts.join(shared_anchors(texts, window), F.col("doc_id") == F.col("_doc"))
            .select("doc_id", "text", "shared", F.xxhash64("text").alias("version"))
            .mapInArrow(cut, SNIPPETS))


def repeated_snippets(found: DataFrame, window: int) -> DataFrame:
    """Distinct snippets of which a window lies in several documents.

    Columns: anchor, key (a hash of the words) and `owners`, the smallest doc_id of each window.
    """
    distinct = found.groupBy("anchor", "words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("words").nbytes
            if size > 6 * INDEX_WORDS:
                table = pa.Table.from_batches(held).combine_chunks()
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
                if whole:
                    yield matched(table.slice(0, whole))
                held, size = table.slice(whole).to_batches(), table.slice(whole).nbytes
        if held:
            yield matched(pa.Table.from_batches(held))

    def matched(table: pa.Table) -> pa.RecordBatch:
        anchors, first, last = (table.column(c).to_numpy() for c in ("anchor", "first", "last"))
        alone = np.ones(len(anchors) + 1, bool)
        alone[1:-1] = anchors[1:] != anchors[:-1]
        # A snippet of one document whose anchor no other snippet has repeats nothing.
        use = np.flatnonzero(~(alone[:-1] & alone[1:]) | (first < last))
        first, last, anchors = first[use], last[use], anchors[use]
        texts = table.column("words").take(pa.array(use)).combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        codes, bounds, _ = split_words(texts)
        owners = np.zeros(0, np.int64)
        counts = np.diff(bounds) - window + 1
        if len(use):
            # Code 0 stands between snippets and is part of no pattern.
            spaced = np.insert(codes.astype(np.int64) + 1, bounds[1:], 0)
            starts = np.flatnonzero(window_starts(bounds, window))
            snippet = np.searchsorted(bounds, starts, "right") - 1
            owners = smallest_elsewhere(spaced, starts + snippet, np.repeat(first, np.diff(bounds) + 1), window)
            keep = np.minimum.reduceat(owners, np.cumsum(counts) - counts) < last
            owners = owners[np.repeat(keep, counts)]
            anchors, counts, texts = anchors[keep], counts[keep], texts.filter(pa.array(keep))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors), texts,
             pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(owners))],
            ["anchor", "words", "owners"])

    return (distinct.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(search, "anchor bigint, words string, owners array<bigint>")
            .select("anchor", F.xxhash64("words").alias("key"), "owners"))


def without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Add `passages`, a struct of n_words, n_removed and `kept`, to every row of `docs`.

    A word is removed if it lies in a window of `window` words that also starts in a
    document with a smaller doc_id. `kept` holds the other words, joined by one
    space. A null text has no words. Rows without a doc_id are neither
    changed nor compared, and rows that share one count as one document.
    """
    found = materialize(snippets(docs, window), "snippets")
    repeated = materialize(repeated_snippets(found, window), "repeated_snippets").withColumnsRenamed(
        {"anchor": "_anchor", "key": "_key"})
    places = found.select("doc_id", "version", "at", "anchor", F.xxhash64("words").alias("key"))
    # Places of windows that a smaller document has too.
    hits = F.filter(F.transform("owners", lambda o, i: F.when(o < F.col("doc_id"), F.col("at") + i)),
                    lambda place: place.isNotNull())
    starts = (places.join(repeated, (F.col("anchor") == F.col("_anchor")) & (F.col("key") == F.col("_key")))
              .select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), hits.alias("hits"))
              .filter(F.size("hits") > 0)
              .groupBy("_doc", "_version").agg(F.flatten(F.collect_set("hits")).alias("_starts")))

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def remove(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at in zip(texts, starts):
            words = text.encode().split() if text else []
            count = len(words)
            if at is not None and len(at):
                begins = np.zeros(count, bool)
                begins[at] = True
                gone = covered(begins, window, count)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            rows.append((count, count - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    text = F.col("text").cast("string")
    same = (F.col("doc_id").cast("bigint") == F.col("_doc")) & (F.xxhash64(text) == F.col("_version"))
    return (docs.join(materialize(starts, "repeated_windows"), same, "left")
            .withColumn("passages", remove(text, "_starts")).drop("_doc", "_version", "_starts"))


def drop_repeats(docs: DataFrame, window: int) -> DataFrame:
    """`docs` with repeated passages taken out of `text`; other texts and columns stay as they are.

    `n_chars`, if there is such a column, follows the text.
    """
    done = without_repeats(docs.select(whole_row(docs).alias("row"), "doc_id", "text"), window)
    changed = F.col("row").withField("text", F.col("passages.kept"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("passages.kept").cast(docs.schema["n_chars"].dataType))
    return done.select(F.when(F.col("passages.n_removed") > 0, changed).otherwise(F.col("row")).alias("row")).select("row.*")
