"""Packing documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. What is packed are lengths, and
there are no more different lengths than tokens in a sequence. So the plan is
made from a count of each length, and its size doesn't depend on how many
documents there are: a line of the plan says which lengths share a sequence
and how many sequences are filled that way. The documents then find their
places in the plan in parallel.

The plan is made by best two fit: a sequence is filled greedily with the longest
pieces that fit. If a gap stays, its smallest piece is replaced by the two
unpacked pieces that fill the widened gap most tightly, if they fill it better.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.numbering import number_within
from starforge.llm.texts import ENCODED_BYTES, WordEncoder, text_slices
from starforge.operators.materialize import materialize

PIECES = {"doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint",
          "ids": "binary"}


def cut_pieces(docs: DataFrame, encoder: Callable[[], WordEncoder], capacity: int,
               columns: list[str] | None = None) -> DataFrame:
    """The token ids of each text, in pieces of `capacity` tokens and a shorter last one.

    Columns: doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 and ids, both over little-endian unsigned 32-bit integers.
    A null text counts as empty and gives one piece that holds the end id. Only
    `columns` leave the tasks, all by default.
    """
    columns = columns or list(PIECES)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        for batch in batches:
            for part in text_slices(batch, limit=ENCODED_BYTES):
                ids, bounds = encode.encode(part.column("text"))
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                raw = memoryview(ids.astype("<u4")).cast("B")
                at = 4 * (bounds[row] + start)
                held = [raw[a:b] for a, b in zip(at, at + 4 * length)]
                found = {"doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                         "start": start, "length": length,
                         "ids_crc32": pa.array([zlib.crc32(x) for x in held], pa.int64())}
                if "ids" in columns:
                    found["ids"] = pa.array(held, pa.binary())
                yield pa.RecordBatch.from_pydict({c: found[c] for c in columns})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        cut, ", ".join(f"{c} {PIECES[c]}" for c in columns))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Which lengths share a sequence, longest first, and how many sequences do so."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] += count
    plan = []
    while len(open_ := np.flatnonzero(left)):
        used: Counter[int] = Counter()
        gap = capacity
        at = len(open_)
        while at := int(np.searchsorted(open_[:at], gap, "right")):
            length = int(open_[at - 1])
            take = min(gap // length, int(left[length]))
            used[length] += take
            gap -= take * length
            at -= 1
        if gap:
            _replace_smallest(used, left, open_, gap)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= times * n
        plan.append((dict(sorted(used.items(), reverse=True)), times))
    return plan


def _replace_smallest(used: Counter, left: np.ndarray, open_: np.ndarray, gap: int) -> None:
    """Put the two free pieces that leave the least gap in the place of the smallest one."""
    smallest = min(used)
    room = smallest + gap
    free = left.copy()
    for length, n in used.items():
        free[length] -= n
    lengths = open_[(free[open_] > 0) & (open_ < room)]
    if not len(lengths):
        return
    # For each piece the longest one beside it; a pair of equals needs two of them.
    at = np.searchsorted(lengths, room - lengths, "right") - 1
    at = np.where((at >= 0) & (lengths[at] == lengths) & (free[lengths] < 2), at - 1, at)
    both = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(np.argmax(both))
    if both[best] > smallest:
        used[smallest] -= 1
        used += Counter()  # drops a count of zero
        used[int(lengths[best])] += 1
        used[int(lengths[at[best]])] += 1


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset`, the piece's place in its sequence, to `pieces`.

    `pieces` needs doc_id, piece and length, from 1 to `capacity`. Every row is
    kept. It is read twice, so it should be a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows, first_rank, sequence = [], Counter(), 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length, n in lengths.items():
            rows.append((length, first_rank[length], sequence, offset, n))
            first_rank[length] += times * n
            offset += n * length
        sequence += times
    # At most a few thousand lines of fewer than a hundred lengths each.
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = shared.value
        size, nth = length.to_numpy(), rank.to_numpy()
        line = plan[np.searchsorted((plan[:, 0] << 48) + plan[:, 1], (size << 48) + nth, "right") - 1]
        copy, inside = np.divmod(nth - line[:, 1], line[:, 4])
        return pd.DataFrame({"sequence_id": line[:, 2] + copy, "offset": line[:, 3] + inside * size})

    ranked = number_within(pieces, "length", "doc_id", ["doc_id", "piece"], "_rank")
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, encoder: Callable[[], WordEncoder], capacity: int,
                   columns: list[str] | None = None) -> DataFrame:
    """Cut and pack whole texts; `columns` of the pieces are kept, all by default."""
    return pack(materialize(cut_pieces(docs, encoder, capacity, columns), "pieces"), capacity)
