"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is empty, or a system turn if any and then pairs of a user
and an assistant turn. Turns that are blank or repeat an earlier one must be deleted.
Other edits change a turn's role or insert an empty turn. The cheapest edits come from a dynamic
program over four states: what the turn before was. Among equally cheap edits the first in
ASCII order win, so the costs are computed from the end and the edits chosen from the start.

Only checkpoints keep their costs: a conversation is cut into blocks of about the square
root of the longest one's length. Tasks work on blocks, not on conversations:

1. Each block yields what it costs to pass it from any state to any other.
2. These small tables, combined from the last block to the first, give the costs at each checkpoint.
3. Each block computes its own costs again from the checkpoint after it, and chooses the edits for
   each state in which it may begin.
4. From the first block to the last, the edits that apply are picked.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize

# Turns of a block at least, so that ordinary conversations are not cut. A power of two.
LEAST_BLOCK = 1024

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
SYMBOLS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ALLOWED = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# The one state that an inserted or changed turn can lead to.
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}

DELETE, INSERT, CHANGE, CUT_OFF = 3, 2, 2, 1
NEVER = 1 << 40

WORD = r"[^\x20\x09-\x0D]"


def closed(costs: list[int]) -> list[int]:
    """`costs` of the rest from each state, if turns may be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


END = closed([0, NEVER, NEVER, 0])


def before(turn: str, after: list[int]) -> list[int]:
    """The costs of the rest before a turn, from those after it. `turn` is its role's initial and its fault."""
    costs = [DELETE + cost for cost in after]
    if turn[1] not in "bd":
        extra = CUT_OFF if turn[1] == "t" else 0
        own = SYMBOLS.get(turn[0])
        for state in STATES:
            costs[state] = min(costs[state], CHANGE + extra + after[NEXT[state]])
            if (state, own) in ALLOWED:
                costs[state] = min(costs[state], extra + after[own])
    return closed(costs)


def turns_of(codes: str) -> list[str]:
    return [codes[i:i + 2] for i in range(0, len(codes), 2)]


def passage(codes: str) -> list[int]:
    """What it costs to pass a block: for each state after it, the costs from each state before it."""
    table = []
    for last in STATES:
        costs = [0 if state == last else NEVER for state in STATES]
        for turn in reversed(turns_of(codes)):
            costs = before(turn, costs)
        table += costs
    return table


def combined(table: list[int], after: list[int]) -> list[int]:
    """The costs before a block, from its passage and the costs after it."""
    return [min(table[4 * last + state] + after[last] for last in STATES) for state in STATES]


def choose(turn: str | None, state: int, now: list[int], after: list[int]) -> tuple[str, str, int]:
    """The edits up to and with `turn` (or the end), the resulting states, and the last of them.

    Of the edits that keep the least cost, the first in ASCII order is taken: D, I, K, R.
    """
    edits, states = "", ""
    while True:
        if turn is None:
            if not now[state]:
                return edits, states, state
        elif now[state] == DELETE + after[state]:
            return edits + "D", states + "-", state
        if now[state] == INSERT + now[NEXT[state]]:
            state = NEXT[state]
            edits, states = edits + "I", states + str(state)
            continue
        own = SYMBOLS.get(turn[0])
        extra = CUT_OFF if turn[1] == "t" else 0
        if (state, own) in ALLOWED and now[state] == extra + after[own]:
            return edits + "K", states + str(own), own
        return edits + "R", states + str(NEXT[state]), NEXT[state]


def walk(codes: str, after: list[int], state: int, closing: bool) -> tuple[list[str], int]:
    """For each turn of a block its edits and, after a colon, the states they lead to; and the last state."""
    turns = turns_of(codes)
    costs = [after]
    for turn in reversed(turns):
        costs.append(before(turn, costs[-1]))
    costs.reverse()
    chosen = []
    for i, turn in enumerate(turns):
        edits, states, state = choose(turn, state, costs[i], costs[i + 1])
        if closing and i == len(turns) - 1:
            more, reached, state = choose(None, state, after, after)
            edits, states = edits + more, states + reached
        chosen.append(f"{edits}:{states}")
    return chosen, state


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and `place`, which puts the turns of each conversation in order.

    A null role or text counts as empty. Turns without a number come first; those with the same one
    are ordered by role and then by a digest of role and text. A conversation may span many tasks.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    # The last column spreads rows that are equal in all others.
    rows = rows.select("*", F.unhex(F.sha2(F.concat_ws("\n", "role", "text").cast("binary"), 256)).alias("digest"),
                       F.monotonically_increasing_id().alias("_row"))
    order = ["conv_id", "turn", "role", "digest", "_row"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row").withColumn(
        "place", F.monotonically_increasing_id())


def with_faults(ordered: DataFrame) -> DataFrame:
    """Add `fault`, the first of each turn: b (blank), d (repeats an earlier turn), t (cut off) or - (none)."""
    # Joined by place, so a turn that very many rows repeat doesn't gather in one task.
    firsts = ordered.groupBy("conv_id", "digest").agg(F.min("place").alias("_first"))
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return ordered.join(firsts.select("_first"), F.col("place") == F.col("_first"), "left").select(
        *ordered.columns,
        F.when(~F.col("text").rlike(WORD), "b").when(F.col("_first").isNull(), "d").when(~ended, "t")
        .otherwise("-").alias("fault"))


def _blocks(turns: DataFrame) -> DataFrame:
    """The turns of each block as one short text, and whether the block opens or closes its conversation."""
    longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    size = max(LEAST_BLOCK, 1 << math.isqrt(longest).bit_length())
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin(*SYMBOLS), initial).otherwise("?"), "fault")
    blocks = turns.groupBy("conv_id", F.floor(F.col("place") / size).alias("block")).agg(
        F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", code.alias("code")))).alias("turns"))
    order = Window.partitionBy("conv_id").orderBy("first")
    return blocks.select(
        "conv_id", "first", F.array_join(F.col("turns.code"), "").alias("codes"),
        F.lag("first").over(order).isNull().alias("opening"), F.lead("first").over(order).isNull().alias("closing"))


def _batch(columns: list[str], rows: list[tuple], known: pa.Schema) -> pa.RecordBatch:
    """`rows` as a batch, in which conv_id keeps the type that it has in `known`."""
    types = [known.field(c).type if c == "conv_id" else None for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], columns)


def _each(function, columns: list[str]):
    """A function over Arrow batches that calls `function` with each row; what it returns are `columns` of a row."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _batch(columns, [function(**row) for row in batch.to_pylist()], batch.schema)

    return apply


def chosen_edits(turns: DataFrame) -> DataFrame:
    """`place` and `edits` for every turn of `turns`, which has conv_id, place, role and fault."""
    blocks = materialize(_blocks(turns), "blocks")

    def pass_(first, codes, opening, **_):
        return first, passage(codes) if not opening else None

    passages = blocks.mapInArrow(_each(pass_, ["_first", "passage"]), "_first bigint, passage array<bigint>")

    def check(batches):
        after = END

        def one(first, passage, closing):
            nonlocal after
            here = END if closing else after
            # The costs before the opening block are not needed.
            after = combined(passage, here) if passage else END
            return first, here

        yield from _each(one, ["_first", "after"])(batches)

    # One short row for each block, from the last to the first.
    checkpoints = (blocks.join(passages, F.col("first") == F.col("_first")).repartition("conv_id")
                   .sortWithinPartitions("conv_id", F.desc("first")).select("first", "passage", "closing")
                   .mapInArrow(check, "_first bigint, after array<bigint>"))

    def walk_all(conv_id, first, codes, opening, closing, after, **_):
        walks = [walk(codes, after, state, closing) for state in ([START] if opening else STATES)]
        return conv_id, first, opening, [w[0] for w in walks], [w[1] for w in walks]

    walks = blocks.join(checkpoints, F.col("first") == F.col("_first")).mapInArrow(
        _each(walk_all, ["conv_id", "first", "opening", "edits", "ends"]),
        f"conv_id {dict(turns.dtypes)['conv_id']}, first bigint, opening boolean, edits array<array<string>>, ends array<bigint>")

    def pick(batches):
        state = START

        def one(first, opening, edits, ends):
            nonlocal state
            at = 0 if opening else state
            state = ends[at]
            return first, edits[at]

        yield from _each(one, ["first", "edits"])(batches)

    picked = (walks.repartition("conv_id").sortWithinPartitions("conv_id", "first")
              .select("first", "opening", "edits", "ends").mapInArrow(pick, "first bigint, edits array<string>"))
    return picked.select("first", F.posexplode("edits").alias("nth", "edits")).select(
        (F.col("first") + F.col("nth")).alias("place"), "edits")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of `turns` (conv_id, turn, role, text) with its fault and its cheapest edits.

    Columns: conv_id, place (the order in a conversation), turn, role, text, fault, `edits` and `repaired`. An edit is one
    letter: D (delete), I (insert an empty turn), K (keep) or R (change the role). Inserted turns
    belong to the turn before which they stand, or to the last one. `repaired` holds the role and
    text of the turns that result. Repeated rows count as repeated turns; other columns are left out.
    """
    faulty = materialize(with_faults(materialize(ordered_turns(turns), "turns")).drop("digest"), "faults")
    edits = chosen_edits(faulty).select(F.col("place").alias("_place"), F.split("edits", ":").alias("_edits"))
    letters, states = (F.split(F.element_at("_edits", i), "") for i in (1, 2))

    def result(letter, state):
        role = F.when(state == str(USER), ROLES[USER]).otherwise(ROLES[ASSISTANT])
        return F.when(letter != "D", F.struct(
            F.when(letter == "K", F.col("role")).otherwise(role).alias("role"),
            F.when(letter == "I", "").otherwise(F.col("text")).alias("text")))

    return faulty.join(edits, F.col("place") == F.col("_place")).select(
        *faulty.columns, F.element_at("_edits", 1).alias("edits"),
        F.array_compact(F.zip_with(letters, states, result)).alias("repaired"))


SUMMARY = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
           "repaired_sha256 string")


class _Summary:
    """Counts of one conversation, whose turns come one by one."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.turns, self.lowest, self.turn = 0, None, None
        self.faults = dict.fromkeys("bdt-", 0)
        self.illegal = self.cost = 0
        self.initial = None
        self.edits: list[str] = []
        self.hash, self.lines = hashlib.sha256(), 0

    def add(self, turn, role, fault, edits, lines) -> None:
        if turn is not None and turn != self.turn:
            self.turns += 1
            self.lowest = turn if self.lowest is None else self.lowest
            self.turn = turn
        self.faults[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.cost += DELETE * edits.count("D") + INSERT * edits.count("I") + CHANGE * edits.count("R")
        self.cost += CUT_OFF * (fault == "t" and "D" not in edits)
        self.edits.append(edits)
        for line in lines:
            self.hash.update(("\n" * (self.lines > 0) + line).encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.turn - self.lowest + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(self.faults[f] for f in "bdt"), self.illegal, self.cost, "".join(self.edits),
                self.hash.hexdigest())


def repair_summaries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct conv_id of `conversations`, on how its `turns` were repaired.

    `gaps` is how many numbers are missing between the first turn and the last, `illegal` how many turns follow a
    role that they must not follow, `cost` that of all edits and `audit` their letters in order.
    `repaired_sha256` is the digest of the lines `role:text` that result. A conversation without turns has
    zeros, an empty audit and the digest of nothing. One task reads the turns of a conversation one by one, since
    a digest can't be put together from parts; it holds no more than their edits.
    """
    kind = dict(conversations.dtypes)["conv_id"]
    names = ["conv_id", *(c.split()[0] for c in SUMMARY.split(", "))]

    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv_id != now.conv_id:
                    if now:
                        done.append(now.row())
                    now = _Summary(conv_id)
                now.add(*turn)
            if done:
                yield _batch(names, done, batch.schema)
        if now:
            yield _batch(names, [now.row()], batch.schema)

    lines = F.transform("repaired", lambda r: F.concat(r["role"], F.lit(":"), r["text"]))
    found = (repaired_turns(turns).select("conv_id", "place", "turn", "role", "fault", "edits", lines.alias("lines"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
             .mapInArrow(sum_up, f"conv_id {kind}, {SUMMARY}"))
    ids = conversations.select(F.col("conv_id").alias("_conv")).distinct()
    nothing = {name: F.lit(0) for name in names[1:7]} | {"audit": F.lit(""), "repaired_sha256": F.lit(_Summary(None).row()[-1])}
    return ids.join(found, F.col("_conv").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_conv").alias("conv_id"), *(F.coalesce(name, other).alias(name) for name, other in nothing.items()))
