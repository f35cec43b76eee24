"""Repair of conversations whose turns do not follow the role grammar.

A conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant::

    Conversation -> nothing | Turns | system Turns
    Turns        -> user assistant | Turns user assistant

A generalised LR parser reads the turns.  Besides keeping a turn it may delete
it, give it another role or insert one, each at a price, so several stacks are
alive at once.  Stacks with equal tops accept the same continuations in this
grammar; of those only the cheapest, with the smallest list of edits, goes on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.frames import quoted
from quoteflow.session import ship_package

# The parse table: states after shifting a role's initial, after reducing to
# Turns, and those in which a conversation may end.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
HANDLE = {3: 2, 7: 3}
GOTO = {0: 4, 1: 5}
ENDS = (0, 4, 5)

ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Neighbouring roles, by their initials, that the grammar allows.
ALLOWED = {"su", "ua", "au"}
#: Turns after which edits that all stacks share are put aside.
SETTLE = 256

SPACE = " \t\n\x0b\x0c\r"
COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Stack:
    """A parse stack with the cost, edits and text of what it has read."""

    __slots__ = ("states", "cost", "audit", "before", "line", "_digest")

    def __init__(self, states=(0, None), cost=0, audit="", before=None, line=None):
        self.states, self.cost, self.audit, self.before, self.line = states, cost, audit, before, line
        self._digest = None

    def shifted(self, initial: str, cost: int, edit: str, line: str) -> Stack | None:
        to = SHIFT.get((self.states[0], initial))
        if to is None:
            return None
        states = (to, self.states)
        if to in HANDLE:
            for _ in range(HANDLE[to]):
                states = states[1]
            states = (GOTO[states[0]], states)
        return Stack(states, self.cost + cost, self.audit + edit, self, line)

    def digest(self):
        """SHA-256 of the lines so far, each line hashed once."""
        if self._digest is None:
            if self.before is None:
                self._digest = (hashlib.sha256(), False)
            else:
                state, begun = self.before.digest()
                if self.line is not None:
                    state = state.copy()
                    state.update((("\n" if begun else "") + self.line).encode("utf-8"))
                    begun = True
                self._digest = (state, begun)
            self.before = self.line = None
        return self._digest


def merged(stacks: Iterator[Stack | None]) -> dict[int, Stack]:
    """The cheapest stack for each top."""
    best: dict[int, Stack] = {}
    for s in stacks:
        if s is not None:
            old = best.get(s.states[0])
            if old is None or (s.cost, s.audit) < (old.cost, old.audit):
                best[s.states[0]] = s
    return best


def with_insertions(tops: dict[int, Stack]) -> dict[int, Stack]:
    while True:
        inserted = [s.shifted(i, INSERT, "I", ROLES[i] + ":") for s in tops.values() for i in ROLES]
        more = merged([*tops.values(), *inserted])
        if all(more[t] is tops.get(t) for t in more):
            return tops
        tops = more


class Repair:
    """Reads one conversation's turns in order."""

    def __init__(self) -> None:
        self.tops = with_insertions({0: Stack()})
        self.settled: list[str] = []
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns = self.read = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        if self.initial is not None and self.initial + role[:1] not in ALLOWED:
            self.counts["illegal"] += 1
        self.initial = role[:1]
        if fault:
            self.counts[fault] += 1
        after = [Stack(s.states, s.cost + DELETE, s.audit + "D", s) for s in self.tops.values()]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            for s in self.tops.values():
                after.append(s.shifted(role[:1], extra, "K", f"{role}:{text}"))
                after += [s.shifted(i, REROLE + extra, "R", f"{r}:{text}") for i, r in ROLES.items()]
        self.tops = with_insertions(merged(after))
        for s in self.tops.values():
            s.digest()
        self.read += 1
        if self.read % SETTLE == 0:
            shared = commonprefix([s.audit for s in self.tops.values()])
            self.settled.append(shared)
            for s in self.tops.values():
                s.audit = s.audit[len(shared) :]

    def result(self) -> dict:
        best = min((self.tops[t] for t in ENDS if t in self.tops), key=lambda s: (s.cost, s.audit))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return {
            "gaps": gaps,
            **self.counts,
            "cost": best.cost,
            "audit": "".join(self.settled) + best.audit,
            "repaired_sha256": best.digest()[0].hexdigest(),
        }


def repair(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its faults and its cheapest repair.

    ``rows`` are turns (``conv_id``, ``turn``, ``role``, ``text``; others are
    ignored), read in the order of ``turn``, nulls first; turns with equal
    numbers follow each other by role and text.  A null role or text counts as
    one space.  A turn is blank (only white space), a duplicate (its role and text occurred
    before), truncated (no ``.``, ``!`` or ``?`` at its end) or sound.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other.  ``audit`` names the edits in order: Keep, Rerole,
    Delete, Insert; ``repaired_sha256`` is the digest of the repaired turns,
    ``role:text`` joined by line ends.  An empty table gives no rows.

    The turns of a conversation stream through one task, whose memory grows
    with the list of edits only, as each digest continues the one before.
    """
    ship_package(rows.sparkSession)
    turns = rows.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(quoted("role"), F.lit(" ")).alias("role"),
        F.coalesce(quoted("text"), F.lit(" ")).alias("text"),
    ).withColumn("name", F.md5(F.col("text").cast("binary")))
    said = ["conv_id", "role", "name"]
    # Few texts occur twice in a conversation; partial sums find them before any text moves.
    again = (
        turns.groupBy(*said)
        .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("name").alias("m"), "first")
    )
    end = F.rtrim("text", F.lit(SPACE))
    marked = turns.join(
        again, turns.conv_id.eqNullSafe(F.col("c")) & (turns.role == F.col("r")) & (turns.name == F.col("m")), "left"
    ).select(
        "conv_id", "turn", "role", "text", "name",
        (end == "").alias("blank"),
        (F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))).alias("repeated"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"),
    )
    kind = rows.schema["conv_id"].dataType
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, conversation, before = None, None, None
        for batch in batches:
            done = []
            for conv, turn, role, text, name, blank, repeated, cut in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation is None or conv != now:
                    if conversation is not None:
                        done.append({"conv_id": now, **conversation.result()})
                    now, conversation, before = conv, Repair(), None
                # Equal turns of one number are neighbours.
                repeated = repeated or before == (turn, role, name)
                before = (turn, role, name)
                conversation.add(
                    turn, role, text, "blank" if blank else "duplicate" if repeated else "truncated" if cut else None
                )
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if conversation is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, **conversation.result()}], schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructField, StructType, _parse_datatype_string

    fields = StructType([StructField("conv_id", kind), *_parse_datatype_string(COLUMNS).fields])
    schema = to_arrow_schema(fields)
    return ordered.mapInArrow(run, fields)
