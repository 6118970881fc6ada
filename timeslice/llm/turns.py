"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in alternation, a user first and an assistant last.  Keeping a turn is free; giving it
the role ``user`` or ``assistant`` costs 3, deleting it 4, and inserting an empty turn of
either role 3.  Blank and repeated turns must go; a truncated one that stays costs 3 more.

The edits are found by dynamic programming from the last turn back to the first: for every
place in the conversation and every state of the alternation, what the rest will cost.  Only
about the square root of these cost vectors is stored, at checkpoints.  Walking forward, the
vectors between two checkpoints are worked out again, and of the edits that keep the cost at
its minimum the first in the alphabet is taken.

Turns are read in order of ``turn``, those without one first; turns with the same number
follow each other by role and text.  NULL roles and texts count as one space.  The turns of
a conversation stream through one task, which holds one byte for each, no more than the
list of its edits takes; their texts are never held together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE = " \t\n\x0b\x0c\r"
RETAG, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States: at the beginning, after the system's turn, after a user's, after an assistant's.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The only state that a user's or an assistant's turn can lead to from each state.
FOLLOWING = (USER, USER, ASSISTANT, USER)
# Where a turn leads that keeps its role, by the role's initial.
KEPT = {"s": {BEGIN: SYSTEM}, "u": {BEGIN: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "?": {}}
# A turn is one byte: its initial here, and whether it is sound, must go or is truncated.
INITIALS = "sua?"
SOUND, GOES, CUT = range(3)
AT_END = (0, 2 * INSERT, INSERT, 0)

PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _choices(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state, but for insertions before it: letter, cost and next state."""
    initial, fault = INITIALS[turn // 3], turn % 3
    yield "D", DELETE, state
    if fault != GOES:
        extra = TRUNCATED if fault == CUT else 0
        if state in KEPT[initial]:
            yield "K", extra, KEPT[initial][state]
        yield "R", RETAG + extra, FOLLOWING[state]


CHOICES = [[[*_choices(turn, state)] for state in range(4)] for turn in range(3 * len(INITIALS))]


def _costs_before(turn: int, after: tuple) -> tuple:
    """What the rest costs in each state before ``turn``, from what it costs after it."""
    costs = [min(cost + after[then] for _, cost, then in choices) for choices in CHOICES[turn]]
    once = [min(costs[s], INSERT + costs[FOLLOWING[s]]) for s in range(4)]
    return tuple(min(costs[s], INSERT + once[FOLLOWING[s]]) for s in range(4))


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost, and the first in the alphabet of the lists of edits that have it."""
    n = len(turns)
    step = isqrt(n) + 1
    stored, costs = {}, AT_END
    for i in range(n - 1, -1, -1):
        if (i + 1) % step == 0:
            stored[i + 1] = costs
        costs = _costs_before(turns[i], costs)
    total, state, edits = costs[BEGIN], BEGIN, []
    for start in range(0, n, step):
        end = min(start + step, n)
        block = [stored.get(end, AT_END) if end < n else AT_END]
        for i in range(end - 1, start - 1, -1):
            block.append(_costs_before(turns[i], block[-1]))
        block.reverse()
        for i in range(start, end):
            here, after = block[i - start], block[i - start + 1]
            while True:
                tight = [(letter, then) for letter, cost, then in CHOICES[turns[i]][state] if cost + after[then] == here[state]]
                if INSERT + here[FOLLOWING[state]] == here[state]:
                    tight.append(("I", FOLLOWING[state]))
                letter, state = min(tight)
                edits.append(letter)
                if letter != "I":
                    break
    while AT_END[state]:
        edits.append("I")
        state = FOLLOWING[state]
    return total, "".join(edits)


@dataclass
class _Conversation:
    """What has been read of a conversation so far."""

    id: object
    turns: bytearray = field(default_factory=bytearray)
    first: int | None = None
    last: int | None = None
    numbers: int = 0
    faults: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))

    def add(self, number: int | None, initial: str, fault: str | None) -> None:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.numbers = number, self.numbers + 1
        if fault:
            self.faults[fault] += 1
        kind = {None: SOUND, "truncated": CUT}.get(fault, GOES)
        self.turns.append(3 * INITIALS.index(initial) + kind)

    def plan(self) -> dict:
        initials = "".join(INITIALS[turn // 3] for turn in self.turns)
        illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
        cost, audit = cheapest_edits(bytes(self.turns))
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.numbers
        return {"conv_id": self.id, "gaps": gaps, **self.faults, "illegal": illegal, "cost": cost, "audit": audit}


def _read(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and cheapest edits.

    ``gaps`` counts the numbers missing between the smallest and the largest turn.  A turn is
    ``blank``, a ``duplicate`` of an earlier one in role and text, or ``truncated`` if it
    doesn't end with ``.``, ``!`` or ``?``; its first fault counts.  ``illegal`` counts
    neighbours whose roles don't follow each other in a sound conversation.  ``audit`` has a
    letter for each edit in order: D(elete), I(nsert), K(eep), R(etag).  Turns without a
    ``conv_id`` are one conversation.  An empty table gives an empty result.
    """
    bare = F.rtrim(F.col("text"), F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    rows = _read(turns).select(
        "conv_id", "turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        (bare == "").alias("blank"), (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("cut"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate").when(F.col("cut"), "truncated")
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "turn", "initial", "fault")

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now.id != conversation:
                    done += [now.plan()] if now else []
                    now = _Conversation(conversation)
                now.add(*turn)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if now:
            yield pa.RecordBatch.from_pylist([now.plan()], schema)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = _arrow_schema(f"conv_id {id_type}, {PLAN}")
    return ordered.mapInArrow(plan, f"conv_id {id_type}, {PLAN}")


def _arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each repaired conversation: ``conv_id``, ``position``, ``edit``, ``role``, ``text``.

    ``plans`` is the result of :func:`plan_repairs` for these ``turns``.  Inserted turns have
    an empty text.  The turns of a conversation stand in order in one partition.
    """
    rows = _read(turns).withColumn("audit", F.lit(None).cast("string"))
    first = plans.select("conv_id", "audit")
    ordered = rows.unionByName(first, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conversation, role, text, audit in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    edits, at, state, position = audit, 0, BEGIN, 0
                # All edits up to the one that takes this turn; insertions at the end follow the last one.
                taken = audit is not None
                while at < len(edits) and (edits[at] == "I" or not taken):
                    edit, at = edits[at], at + 1
                    taken = taken or edit != "I"
                    if edit == "D":
                        continue
                    state = KEPT[role[:1]][state] if edit == "K" else FOLLOWING[state]
                    position += 1
                    out.append((conversation, position, edit, role if edit == "K" else ROLES[state], "" if edit == "I" else text))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), schema.types)] if out else [pa.array([], kind) for kind in schema.types], schema=schema)

    columns = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position bigint, edit string, role string, text string"
    schema = _arrow_schema(columns)
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(repair, columns)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its turns, written as ``role:text`` on lines of their own.

    ``repaired`` must come straight from :func:`repair_turns`, which leaves turns in order.
    Conversations without turns are absent.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for conversation, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 1:
                    done += [{"conv_id": now, "digest": state.hexdigest()}] if state else []
                    now, state = conversation, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "digest": state.hexdigest()}], schema)

    columns = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, digest string"
    schema = _arrow_schema(columns)
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, columns)
