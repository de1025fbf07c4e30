"""Token ids in binary files with constant-time access by document key.

A data set is a folder of shard files. A shard holds the ids of some documents
one after the other, as raw little-endian integers, and an index:

* A minimal perfect hash of the keys. Each level is a row of bits, and a key
  whose bit no other key of the level shares is settled there; the others go
  on to the next level. The number of set bits before a key's own is its
  slot. This takes about four bits a key and a constant expected time.
* For each slot the key's fingerprint, which tells a stored key from a
  foreign one, and the offset and length of its ids. The fingerprint is a
  reversible mix of the 64-bit key, so there are no false matches and a
  reader can list the keys.

Documents are stored in ascending order of their keys across all shards.
Rows that repeat a key, and rows without a key, are stored as well, in a
list beside the slots.

Shards are written and read by Spark's own file sources, so they can lie in
any store that Spark reaches. The file source ends each file with one line
feed, which is not part of the shard.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.texts import ENCODED_BYTES, WordEncoder, text_slices
from starforge.operators.materialize import materialize

# A shard is cut after the slice of documents with which it reaches this many
# ids. At two bytes an id this is 16 MB, small enough to be handled whole.
SHARD_IDS = 8_000_000

MIX = 0x9E3779B97F4A7C15
UNMIX = pow(MIX, -1, 1 << 64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int64).view(np.uint64) * np.uint64(MIX)


def keys_of(prints: np.ndarray) -> np.ndarray:
    return (prints * np.uint64(UNMIX)).view(np.int64)


def _bits_at(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    x = prints + np.uint64((level + 1) * 0xD1B54A32D192ED03 % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots 0 to n - 1 for n distinct fingerprints."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # one byte for eight bits
        self.before = []  # set bits before each byte, earlier levels included
        total = 0
        for bits in levels:
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.before.append(total + counts - np.bitwise_count(bits))
            total += int(counts[-1])

    @classmethod
    def build(cls, prints: np.ndarray) -> PerfectHash:
        levels = []
        while len(prints):
            size = -(-2 * len(prints) // 8) * 8
            at = _bits_at(prints, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone))
            prints = prints[~alone[at]]
        return cls(levels)

    def slots(self, prints: np.ndarray) -> np.ndarray:
        """The slot of each stored fingerprint; for others any slot, or -1."""
        out = np.full(len(prints), -1, np.int64)
        left = np.arange(len(prints))
        for level, bits in enumerate(self.levels):
            at = _bits_at(prints[left], level, 8 * len(bits))
            byte, bit = at >> 3, (at & 7).astype(np.uint8)
            found = (bits[byte] >> (np.uint8(7) - bit)) & np.uint8(1) == 1
            earlier = np.bitwise_count(bits[byte] >> (np.uint8(8) - bit).astype(np.uint8))
            out[left[found]] = (self.before[level][byte] + earlier)[found]
            left = left[~found]
        return out


def write_shard(keys: np.ndarray, keyed: np.ndarray, lengths: np.ndarray, ids: np.ndarray,
                about: dict) -> bytes:
    """One shard: its ids, the arrays of its index, and a description with their places."""
    lengths = lengths.astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    prints = fingerprints(keys)
    first = np.zeros(len(keys), bool)
    named = np.flatnonzero(keyed)
    first[named[np.unique(prints[named], return_index=True)[1]]] = True
    table = PerfectHash.build(prints[first])
    slot = table.slots(prints[first])
    slots = np.empty((len(slot), 3), np.uint64)
    slots[slot] = np.column_stack([prints[first], starts[first], lengths[first]])
    more = np.column_stack([prints, starts, lengths, keyed.astype(np.uint64)])[~first]
    parts = {"ids": ids, "slots": slots, "more": more}
    parts |= {f"level{i}": bits for i, bits in enumerate(table.levels)}
    places, at = {}, 0
    for name, part in parts.items():
        places[name] = [at, part.size, part.dtype.newbyteorder("<").str]
        at += part.nbytes
    head = json.dumps(about | {"parts": places}).encode()
    body = [np.ascontiguousarray(p).astype(places[n][2], copy=False).tobytes()
            for n, p in parts.items()]
    return b"".join([*body, head, len(head).to_bytes(8, "little")])


class Shard:
    """A shard file's content, looked into without copying it."""

    def __init__(self, content: pa.Buffer | bytes):
        content = memoryview(content)
        end = len(content) - 9  # the length of the description, and a line feed
        size = int.from_bytes(content[end:end + 8], "little")
        self.about = json.loads(bytes(content[end - size:end]))
        parts = {n: np.frombuffer(content, kind, size, at)
                 for n, (at, size, kind) in self.about["parts"].items()}
        self.ids = parts["ids"]
        self.slots = parts["slots"].reshape(-1, 3)
        self.more = parts["more"].reshape(-1, 4)
        self.table = PerfectHash([p for n, p in parts.items() if n.startswith("level")])

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Key, whether there is one, offset and length of every document, in stored order."""
        rows = np.vstack([np.column_stack([self.slots, np.ones(len(self.slots), np.uint64)]),
                          self.more])
        rows = rows[np.argsort(rows[:, 1], kind="stable")]
        return (keys_of(rows[:, 0]), rows[:, 3] == 1, rows[:, 1].astype(np.int64),
                rows[:, 2].astype(np.int64))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which `keys` are stored, and where their ids start and how many there are.

        Each takes constant time. A key that several rows have gives its first row.
        """
        wanted = fingerprints(keys)
        slot = self.table.slots(wanted)
        known = slot >= 0
        known[known] = self.slots[slot[known], 0] == wanted[known]
        _, starts, lengths = self.slots[slot[known]].astype(np.int64).T
        return known, starts, lengths

    def get(self, key: int) -> np.ndarray | None:
        """The ids stored for `key`, if there are any."""
        known, starts, lengths = self.find(np.array([key]))
        return self.ids[starts[0]:starts[0] + lengths[0]] if known[0] else None


def write_token_files(docs: DataFrame, path: str, encoder: Callable[[], WordEncoder],
                      vocabulary: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode the texts of `docs` (doc_id, text) into the new folder `path`.

    A null text counts as empty, and rows without a doc_id come first. Other
    columns are left out. An empty table gives a folder without shards.
    """
    kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(), TaskContext.get().partitionId()
        held: list[tuple] = []
        written = 0

        def cut() -> pa.RecordBatch:
            keys, keyed, lengths, ids = (np.concatenate(x) for x in zip(*held))
            held.clear()
            about = {"order": [task, written], "documents": len(keys), "ids": len(ids)}
            return pa.RecordBatch.from_pydict(
                {"shard": [write_shard(keys, keyed, lengths, ids, about)]})

        for batch in batches:
            for part in text_slices(batch, limit=ENCODED_BYTES):
                ids, bounds = encode.encode(part.column("text"))
                key = part.column("doc_id")
                held.append((key.fill_null(0).to_numpy(), key.is_valid().to_numpy(False),
                             np.diff(bounds), ids.astype(kind)))
                if sum(len(x[3]) for x in held) >= shard_ids:
                    yield cut()
                    written += 1
        if held:
            yield cut()

    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
     .mapInArrow(shards, "shard binary")
     # The text source writes the bytes as they are, one shard to a file.
     .select(F.col("shard").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(path))


def _shard_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files, from the files alone.

    Columns: doc_id, `start` (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = Shard(content.as_buffer())
                keys, keyed, starts, lengths = shard.documents()
                # Keys of one row are fetched as any reader would, through the hash.
                once = np.flatnonzero(keyed & ~np.isin(starts, shard.more[:, 1]))
                known, starts[once], lengths[once] = shard.find(keys[once])
                if not known.all():
                    raise ValueError("a stored key is missing from its shard's index")
                sums = [zlib.crc32(shard.ids[a:a + n].astype("<u4")) for a, n in zip(starts, lengths)]
                task, part = shard.about["order"]
                yield pa.RecordBatch.from_pydict({
                    "task": np.full(len(keys), task), "part": np.full(len(keys), part),
                    "doc_id": pa.array(keys, mask=~keyed), "place": starts, "n_tokens": lengths,
                    "ids_crc32": pa.array(sums, pa.int64())})

    # Written, as the rows are few bytes each while a shard has many megabytes to read.
    rows = materialize(_shard_files(spark, path).mapInArrow(
        documents, "task bigint, part bigint, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"), "listing")
    # One row for each shard of many megabytes, so one task can add them up.
    order = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("task", "part").agg(F.sum("n_tokens").alias("ids")).select(
        "task", "part", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before"))
    return rows.join(before, ["task", "part"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """doc_id and ids of the stored documents among `keys`, a short list."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = Shard(content.as_buffer())
                hits = [(k, ids.tolist()) for k in keys if (ids := shard.get(k)) is not None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in hits], pa.int64()),
                     pa.array([ids for _, ids in hits], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return _shard_files(spark, path).mapInArrow(found, "doc_id bigint, ids array<bigint>")
