"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint has a bit for each majority among the hashes of a text's word
shingles. Texts with equal fingerprints are one node from the start, so a group of
exact copies costs no more than one text.

Candidates are found on a ring of segments. If two fingerprints differ in at
most d of 64 bits, then at least `segments` - d segments are equal, and by the
pigeonring principle (Qin and Xiao, 2018) one equal segment starts a chain in which the
differences of the first l segments never exceed l * d / `segments`, for any l.
So nodes meet under every combination of that many equal segments. A pair is
dropped as soon as the chain from each of its segments breaks its budget, which spares
nearly all of them the comparison of whole fingerprints.

A group of nodes that meet is searched by growing components, so a dense group
yields one link for each node and not one for each pair. A group too large for a
task is cut into blocks, and every two of its blocks are searched together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.names import whole_row
from starforge.operators.components import component_roots
from starforge.operators.materialize import materialize

SEED = 42
SHINGLES_AT_ONCE = 1 << 16

# With six segments a pair shares two, 21 of 64 bits. More segments share more bits
# (eight: 32 bits, but 70 combinations), which pays for billions of texts.
SEGMENTS = 6

# Groups up to this size are compared pair by pair, larger ones by growing components.
SMALL_GROUP = 8

# Members of a group that one task compares with each other.
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the lower-cased text's shingles; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    take = min(shingle, len(words))
    places = list(zip(starts[:len(words) - take + 1].tolist(), ends[take - 1:].tolist()))
    totals = np.zeros(64, np.int64)
    for i in range(0, len(places), SHINGLES_AT_ONCE):
        some = places[i:i + SHINGLES_AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in some], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * totals > len(places), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, a hash of the text as `version`, and the fingerprint, a bigint with the same 64 bits, of every whole text.

    A null text has no words.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(prints.view(np.int64))],
                ["doc_id", "version", "print"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("version")).mapInArrow(
        compute, "doc_id bigint, version bigint, print bigint")


class Ring:
    """The segments of a fingerprint and the budgets of the chains that start at each."""

    def __init__(self, segments: int, distance: int):
        if not distance < segments <= 16:
            raise ValueError("the ring needs more segments than bits may differ, and at most 16")
        cuts = [64 * i // segments for i in range(segments + 1)]
        self.parts = list(zip(cuts, [b - a for a, b in zip(cuts, cuts[1:])]))  # shift and width
        self.combinations = list(combinations(self.parts, segments - distance))
        masks = [((1 << width) - 1) << shift for shift, width in self.parts]
        self.chains = [
            [(np.uint64(sum(masks[(start + i) % segments] for i in range(length))),
              length * distance // segments) for length in range(1, segments + 1)]
            for start in range(segments)]

    def near(self, differing: np.ndarray) -> np.ndarray:
        """Places in `differing` (xor of two fingerprints) with few enough bits.

        The last link of a chain is the whole ring, so what it leaves is within the distance.
        """
        found = np.zeros(len(differing), bool)
        for chain in self.chains:
            left = np.flatnonzero(~found)
            for mask, budget in chain:
                left = left[np.bitwise_count(differing[left] & mask) <= budget]
            found[left] = True
        return np.flatnonzero(found)

    def keys(self, prints: Column) -> Column:
        """For each combination of segments a bigint that holds the combination and its bits."""
        keys = []
        for number, parts in enumerate(self.combinations):
            key = F.lit(number).cast("bigint")
            for shift, width in parts:
                bits = F.shiftrightunsigned(prints, shift).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
                key = F.shiftleft(key, width).bitwiseOR(bits)
            keys.append(key)
        return F.array(*keys)

    def links(self, prints: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect the near members of each group; equal `groups` lie side by side."""
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]])
        sizes = np.repeat(np.diff(cuts), np.diff(cuts))
        here, there = [], []
        for step in range(1, SMALL_GROUP):
            first = np.flatnonzero((groups[:-step] == groups[step:]) & (sizes[:-step] <= SMALL_GROUP))
            hit = first[self.near(prints[first] ^ prints[first + step])]
            here.append(hit)
            there.append(hit + step)
        for at in np.flatnonzero(np.diff(cuts) > SMALL_GROUP):
            rest, waiting = np.arange(cuts[at], cuts[at + 1]), []
            while len(rest):
                if waiting:
                    one = waiting.pop()
                else:
                    one, rest = rest[0], rest[1:]
                hit = self.near(prints[rest] ^ prints[one])
                here.append(np.full(len(hit), one))
                there.append(rest[hit])
                waiting.extend(rest[hit].tolist())
                rest = np.delete(rest, hit)
        return np.concatenate(here), np.concatenate(there)


def near_links(nodes: DataFrame, distance: int, segments: int = SEGMENTS, block: int = BLOCK) -> DataFrame:
    """Links (u, v) that connect all fingerprints within `distance` bits of each other.

    `nodes` holds distinct fingerprints in the column `print`. Not every close
    pair has a link of its own, but its two members are always connected.
    """
    ring = Ring(segments, distance)
    met = nodes.select("print", F.explode(ring.keys(F.col("print"))).alias("key"))
    # Groups that one task can't compare: few, as each holds more than `block` nodes.
    large = materialize(met.groupBy(F.col("key").alias("_key")).count().filter(F.col("count") > block).select(
        "_key", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "large_groups")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.greatest(own, other) * F.col("blocks") + F.least(own, other))
    grouped = met.join(large, F.col("key") == F.col("_key"), "left").select(
        "print", "key", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("cell"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            new = np.column_stack([batch.column(c).to_numpy() for c in ("print", "key", "cell")])
            held = np.vstack([held, new])
            # The last group may go on in the next batch.
            ends = np.flatnonzero((np.diff(held[:, 1]) != 0) | (np.diff(held[:, 2]) != 0))
            whole = int(ends[-1]) + 1 if len(ends) else 0
            yield found(held[:whole])
            held = held[whole:]
        yield found(held)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        change = (np.diff(rows[:, 1]) != 0) | (np.diff(rows[:, 2]) != 0)
        groups = np.concatenate([[0], np.cumsum(change)])[:len(rows)]
        u, v = ring.links(rows[:, 0].view(np.uint64), groups) if len(rows) > 1 else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(rows[u, 0], pa.int64()), pa.array(rows[v, 0], pa.int64())],
                                          ["u", "v"])

    return (grouped.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(search, "u bigint, v bigint"))


def near_duplicate_groups(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """doc_id, version, `print` and `group_id`, the smallest doc_id that links of near copies reach.

    Every row of `docs` is kept. Rows without a doc_id take part, but never name a group.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "nodes")
    roots = component_roots(near_links(nodes, distance))
    rooted = nodes.join(roots, F.col("print") == F.col("u"), "left").select(
        F.col("print").alias("_print"), "first", F.coalesce("v", "print").alias("root"))
    # Written before they are joined, so a print that very many rows share can be split.
    names = materialize(rooted.groupBy(F.col("root").alias("_root")).agg(F.min("first").alias("group_id")), "names")
    groups = materialize(rooted.join(names, F.col("root") == F.col("_root")).select("_print", "group_id"), "groups")
    return prints.join(groups, F.col("print") == F.col("_print")).select("doc_id", "version", "print", "group_id")


def keep_first_of_each_group(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of their group, with all their columns.

    Rows without a doc_id can't be told apart, so they all stay. Where an id repeats, each text is judged on its own.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    dropped = groups.filter("doc_id <> group_id").select(F.col("doc_id").alias("id"), F.col("version").alias("of"))
    held = docs.select(whole_row(docs).alias("row")).withColumn("text", F.xxhash64(F.col("row.text").cast("string")))
    same = (F.col("row.doc_id").cast("bigint") == F.col("id")) & (F.col("text") == F.col("of"))
    return held.join(dropped, same, "left_anti").select("row.*")
