"""Repair the structure of conversations with the fewest edits.

A sound conversation opens with at most one system turn, then user and assistant take turns, and the assistant has the last word. Rows may be kept, given another role
or deleted, and empty turns inserted, each at a cost. A Viterbi search keeps the cheapest edits that lead to each state of a conversation as
branches of one tree. Where all branches share a stem, the stem is settled and leaves the search, so it holds only what is still open.

Conversations are cut where the sorted rows are dealt to tasks. Each task finds the cheapest edits of its part from every state the part may start in; a
second search of the same kind joins the parts. So a conversation of any length is worked on by many tasks.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import materialize

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; the last is that of leaving a truncated text in
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What a conversation holds so far: nothing, a system turn, or last a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_OWED = (USER, USER, ASSISTANT, USER)  # whose turn is next
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_SOUND_PAIRS = ("su", "ua", "au")
#: The most that it costs to go on from one state (first) as if from another (second): by inserting turns, and by deleting a system turn that only the other can keep.
_DETOUR = ((0, 0, 3, 0), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))
#: Writes a system turn that is kept. It sorts among the other edits as K does, and nothing else can stand in its place.
_SYSTEM_KEPT = "L"
_OF_A_ROW = re.compile("I*[DKLR]")


class Move(NamedTuple):
    """The cheapest edits that lead from one state to another: K keeps a row, R gives it another role, D deletes it, I inserts a turn."""

    before: int
    after: int
    cost: int
    edits: str


@lru_cache
def row_moves(initial: str, fault: str | None) -> list[Move]:
    """All that can be done about a row whose role begins with ``initial``, turns inserted before it included."""
    found: dict[tuple[int, int], Move] = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            options = [(state, DELETE, "D")]
            if fault not in (BLANK, DUPLICATE):
                more = CUT_OFF if fault == TRUNCATED else 0
                options.append((_OWED[state], RENAME + more, "R"))
                if (state, initial) in _KEPT:
                    options.append((_KEPT[state, initial], more, _SYSTEM_KEPT if initial == "s" else "K"))
            for after, cost, edit in options:
                new = Move(before, after, inserted * INSERT + cost, "I" * inserted + edit)
                found[before, after] = min(found.get((before, after), new), new)
            state = _OWED[state]
    return list(found.values())


#: What is inserted at the end of a conversation.
END_MOVES = [Move(NOTHING, NOTHING, 0, ""), Move(SYSTEM, NOTHING, 2 * INSERT, "II"), Move(USER, NOTHING, INSERT, "I"), Move(ASSISTANT, NOTHING, 0, "")]


class _Node:
    """A move in the tree of survivors, and how many survivors and further moves build on it."""

    __slots__ = ("parent", "move", "held")

    def __init__(self, parent: _Node | None, move: Move | None):
        self.parent, self.move, self.held = parent, move, 1


class Survivors:
    """The cheapest way from ``state`` to every state that can still win; of equally cheap ones, that whose edits come first in ASCII order.

    Ways of the same cost that have met the same rows never continue one another, so their order stays what it is, whatever follows.
    """

    def __init__(self, state: int):
        self.root = _Node(None, None)
        self.best: dict[int, tuple[int, _Node]] = {state: (0, self.root)}
        self.open = self.patience = 0

    def advance(self, moves: Iterable[Move]) -> None:
        found: dict[int, tuple[int, _Node, Move]] = {}
        for move in moves:
            if move.before in self.best:
                cost, node = self.best[move.before]
                new, old = (cost + move.cost, node, move), found.get(move.after)
                if old is None or new[0] < old[0] or (new[0] == old[0] and self._first(new, old)):
                    found[move.after] = new
        before, self.best = self.best, {}
        for state, (cost, node, move) in found.items():
            if all(other[0] + _DETOUR[y][state] >= cost for y, other in found.items()):
                node.held += 1
                self.best[state] = cost, _Node(node, move)
        for _, node in before.values():
            while node is not None:
                node.held -= 1
                node = None if node.held else node.parent
        self.open += 1

    @staticmethod
    def _first(new: tuple[int, _Node, Move], old: tuple[int, _Node, Move]) -> bool:
        """Compare all edits since the two ways parted."""
        (_, a, x), (_, b, y) = new, old
        left, right = [x.edits], [y.edits]
        while a is not b:
            left.append(a.move.edits)
            right.append(b.move.edits)
            a, b = a.parent, b.parent
        return "".join(reversed(left)) < "".join(reversed(right))

    def path(self, state: int) -> list[Move]:
        """The moves to ``state`` that aren't settled yet."""
        found, node = [], self.best[state][1]
        while node is not self.root:
            found.append(node.move)
            node = node.parent
        return found[::-1]

    def settle(self) -> list[Move]:
        """Moves that all survivors share, in order; they leave the tree. The tree is gone through only once it has doubled."""
        if self.open <= self.patience:
            return []
        nodes, node = [], next(iter(self.best.values()))[1]
        while node is not self.root:
            nodes.append(node)
            node = node.parent
        ends, shared = {id(node) for _, node in self.best.values()}, []
        while nodes and self.root.held == 1 and id(self.root) not in ends:
            self.root = nodes.pop()
            shared.append(self.root.move)
        self.root.parent = None
        self.open = len(nodes)
        self.patience = 2 * self.open + 16
        return shared


def judged(spark: SparkSession, rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Store the rows in order, with their ``place`` in it and their first ``fault``: ``blank``, ``duplicate`` (an earlier row of the conversation has its role and text), ``truncated`` (no ``.``, ``!`` or ``?`` at the end), or none.

    Rows are ordered by turn, a missing one first, then by role and text. A NULL role or text is empty; NULL is a conversation like any other.
    """
    rows = rows.select(F.col(conversation).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    dealt = rows.repartitionByRange("conversation", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conversation", "turn", "role", "text")
    stored = materialize(spark, dealt.withColumn("place", F.monotonically_increasing_id()), "turns")
    first = stored.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    said = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    fault = F.when(said == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    return materialize(spark, stored.join(first, "place", "left").withColumn("fault", fault).drop("first"), "judged")


_PART = "conversation long, place long, illegal long, first string, last string, moves array<struct<before: int, after: int, cost: long, edits: string>>"


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows by place: for each conversation's rows of one ``part``, the moves from every state they may start in."""
    now, searches, settled, head, illegal, last = None, {}, {}, None, 0, ""

    def row() -> dict:
        moves = [
            {"before": before, "after": after, "cost": cost, "edits": "".join([*settled[before], *(m.edits for m in search.path(after))])}
            for before, search in searches.items()
            for after, (cost, _) in search.best.items()
        ]
        return {"conversation": now[1], "place": head[0], "illegal": illegal, "first": head[1], "last": last, "moves": moves}

    schema = pa.schema([("conversation", pa.int64()), ("place", pa.int64()), ("illegal", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("moves", pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))])
    for batch in batches:
        found = []
        for part, conversation, place, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("part", "conversation", "place", "initial", "fault")), strict=True):
            if now != (part, conversation):
                if now:
                    found.append(row())
                starts = (NOTHING,) if now and now[0] == part else range(4)  # only a task's first conversation can have begun in another
                now, head, illegal = (part, conversation), (place, initial), 0
                searches, settled = {k: Survivors(k) for k in starts}, {k: [] for k in starts}
            else:
                illegal += last + initial not in _SOUND_PAIRS
            last = initial
            for k, search in searches.items():
                search.advance(row_moves(initial, fault))
                settled[k] += [m.edits for m in search.settle()]
        yield pa.RecordBatch.from_pylist(found, schema)
    if now:
        yield pa.RecordBatch.from_pylist([row()], schema)


_CHOSEN = pa.schema([("conversation", pa.int64()), ("place", pa.int64()), ("illegal", pa.int64()), ("before", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the parts of each conversation in order: the edits of each part that are cheapest in all."""
    now, search, waiting, settled, last = None, None, deque(), [], None

    def rows(moves: list[Move]) -> list[dict]:
        return [waiting.popleft() | {"before": m.before, "cost": m.cost, "edits": m.edits} for m in moves]

    def close() -> list[dict]:
        search.advance(END_MOVES)
        *moves, end = settled + search.path(NOTHING)
        moves[-1] = moves[-1]._replace(cost=moves[-1].cost + end.cost, edits=moves[-1].edits + end.edits)
        return rows(moves)

    for batch in batches:
        found = []
        for part in batch.to_pylist():
            if now != (part["conversation"],):
                if now:
                    found += close()
                now, search, settled, last = (part["conversation"],), Survivors(NOTHING), [], None
            bad = last is not None and last + part["first"] not in _SOUND_PAIRS
            waiting.append({"conversation": part["conversation"], "place": part["place"], "illegal": part["illegal"] + bad})
            last = part["last"]
            search.advance([Move(**m) for m in part["moves"]])
            settled += search.settle()
            ready, settled = settled[: len(waiting) - 1], settled[len(waiting) - 1 :]  # the last part waits for what is inserted at the end
            found += rows(ready)
        yield pa.RecordBatch.from_pylist(found, _CHOSEN)
    if now:
        yield pa.RecordBatch.from_pylist(close(), _CHOSEN)


def cheapest_edits(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """For parts of conversations, from :func:`judged` rows: ``edits`` in order, their ``cost``, the state ``before`` them, and the number of ``illegal`` neighbours.

    A row is kept for nothing, gets the role user or assistant for 3 and is deleted for 4, as blank and duplicate rows must be; an empty turn is inserted for 3; a
    truncated row that stays adds 3. Of equally cheap edits of a conversation, those first in ASCII order of their letters are taken.
    """
    small = rows.select(F.shiftright("place", 33).alias("part"), "conversation", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    parts = small.repartition("part").sortWithinPartitions("place").mapInArrow(_parts, _PART)
    chosen = parts.repartition("conversation").sortWithinPartitions("conversation", "place")
    return materialize(spark, chosen.mapInArrow(_joined, "conversation long, place long, illegal long, before int, cost long, edits string"), "edits")


def _steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What becomes of each row, by its place: edits in order with the role that they give."""
    schema = pa.schema([("place", pa.int64()), ("steps", pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())])))])
    for batch in batches:
        for place, state, edits in zip(*(batch.column(c).to_pylist() for c in ("place", "before", "edits")), strict=True):
            places, found, last = [], [], len(edits.rstrip("I"))
            for match in _OF_A_ROW.finditer(edits):
                steps = []
                for edit in match[0] if match.end() < last else edits[match.start() :]:
                    if edit != "D":
                        state = SYSTEM if edit == _SYSTEM_KEPT else _OWED[state]
                    steps.append({"edit": "K" if edit == _SYSTEM_KEPT else edit, "role": _ROLES[state] if edit in "IR" else None})
                places.append(place)
                found.append(steps)
                place += 1
                if len(places) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(found, schema.field("steps").type)], schema=schema)
                    places, found = [], []
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(found, schema.field("steps").type)], schema=schema)


def edited(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """All rows of :func:`judged` and the inserted ones, with the ``edit`` (K, R, D or I) and the role it gives; ``place`` and ``step`` order them. Rows with edit D aren't part of the repaired conversation."""
    steps = edits.select("place", "before", "edits").mapInArrow(_steps, "place long, steps array<struct<edit: string, role: string>>")
    found = rows.join(steps.hint("merge"), "place").select("conversation", "place", "turn", "role", "text", F.posexplode("steps").alias("step", "done"))
    text = F.when(F.col("done.edit") == "I", "").otherwise(F.col("text"))
    return found.select("conversation", "place", "step", "turn", F.col("done.edit").alias("edit"), F.coalesce("done.role", "role").alias("role"), text.alias("text"))


def _told(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, audit, told, any_kept = None, [], sha256(), False
    row = lambda: pa.RecordBatch.from_pydict({"conversation": pa.array(now, pa.int64()), "audit": ["".join(audit)], "repaired_sha256": [told.hexdigest()]})
    for batch in batches:
        for conversation, edit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "edit", "role", "text")), strict=True):
            if now != [conversation]:
                if now:
                    yield row()
                now, audit, told, any_kept = [conversation], [], sha256(), False
            audit.append(edit)
            if edit != "D":
                told.update(f"{chr(10) if any_kept else ''}{role}:{text}".encode())
                any_kept = True
    if now:
        yield row()


def repair_report(spark: SparkSession, rows: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation: ``gaps`` (turn numbers missing between its first and last), the number of ``blank``, ``duplicate`` and ``truncated`` rows and of ``illegal`` neighbours, the ``cost`` of its repair, the edits in order as
    ``audit``, and a checksum of the repaired conversation as lines of ``role:text``. ``columns`` are those of :func:`judged`.
    """
    rows = judged(spark, rows, **columns)
    edits = cheapest_edits(spark, rows)
    faults = [F.count_if(F.col("fault") == x).alias(x) for x in (BLANK, DUPLICATE, TRUNCATED)]
    turns = rows.groupBy("conversation", "turn").agg(*faults)  # first by turn, so that a long conversation is counted by many tasks
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    counts = turns.groupBy("conversation").agg(gaps, *[F.sum(x).alias(x) for x in (BLANK, DUPLICATE, TRUNCATED)])
    costs = edits.groupBy("conversation").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    ordered = edited(rows, edits).repartition("conversation").sortWithinPartitions("conversation", "place", "step")
    told = ordered.select("conversation", "edit", "role", "text").mapInArrow(_told, "conversation long, audit string, repaired_sha256 string")
    both = counts.unionByName(costs, allowMissingColumns=True).unionByName(told, allowMissingColumns=True)
    return both.groupBy("conversation").agg(*[F.max(c).alias(c) for c in both.columns if c != "conversation"])
