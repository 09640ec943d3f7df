"""Repair conversations whose turns are missing, empty, repeated or given to the wrong speaker.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that lead there are found by a Viterbi search over the role spoken
last, which reads each conversation once, in order. Its undecided edits form a tree, in which each
edit knows how many others build on it. As soon as all survivors share an ancestor, the edits up to
there are decided, handed on and forgotten, so only the undecided end of a conversation is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE_COST = 2
REROLE_COST = 1
INSERT_COST = 5
TRUNCATED_COST = 5
FAULTS = ("blank", "duplicate", "truncated")

# The role wanted after each one, by initials; "" is the beginning.
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_SPACE = " \t\n\v\f\r"


class Edit:
    """One edit: K(eep), R(erole), D(elete) or I(nsert), and the turn it leaves, if any."""

    __slots__ = ("parent", "children", "depth", "letter", "role", "turn")

    def __init__(self, parent: Edit | None, letter: str, role: str | None = None, turn: tuple | None = None):
        self.parent, self.children, self.depth = parent, [], parent.depth + 1 if parent else 0
        self.letter, self.role, self.turn = letter, role, turn


def spells_less(a: Edit, b: Edit) -> bool:
    """Whether the letters of all edits up to `a` sort before those up to `b`.

    Both lead to the same role at the same cost, so neither sequence can begin with the other: the
    longer one would have paid for more insertions.
    """
    while a.parent is not b.parent:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
    return a.letter < b.letter


class Repair:
    """The search over one conversation. `survivors` has the cheapest edits that end in each role."""

    def __init__(self):
        self.root, self.survivors = Edit(None, ""), {}
        self._settle({"": (0, self.root)})

    def add(self, role: str, turn: tuple, fault: str | None) -> Iterator[Edit]:
        """Read a turn; yields the edits that are decided by now."""
        offers: dict[str, tuple[int, Edit]] = {}
        for last, (cost, edit) in self.survivors.items():
            self._offer(offers, last, cost + DELETE_COST, Edit(edit, "D", None, turn))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST if fault == "truncated" else 0
            own, wanted = role[:1], NEXT_ROLE[last]
            if own == wanted[0] or own == "s" and not last:
                self._offer(offers, own, cost, Edit(edit, "K", role, turn))
            self._offer(offers, wanted[0], cost + REROLE_COST, Edit(edit, "R", wanted, turn))
        before = [edit for _, edit in self.survivors.values()]
        self._settle(offers)
        for edit in before:
            while not edit.children and edit.parent:
                edit.parent.children.remove(edit)
                edit = edit.parent
        while len(self.root.children) == 1 and all(edit is not self.root for _, edit in self.survivors.values()):
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of the whole repair and the edits not yet handed on."""
        ends = {}
        for last in ("", "a"):
            if last in self.survivors:
                self._offer(ends, "", *self.survivors[last])
        cost, edit = ends[""]
        rest = []
        while edit is not self.root:
            rest.append(edit)
            edit = edit.parent
        return cost, rest[::-1]

    @staticmethod
    def _offer(offers: dict, last: str, cost: int, edit: Edit) -> None:
        held = offers.get(last)
        if held is None or cost < held[0] or cost == held[0] and spells_less(edit, held[1]):
            offers[last] = cost, edit

    def _settle(self, offers: dict) -> None:
        """Choose the survivors, cheapest first, and offer to insert a turn after each.

        Whatever may follow no turn or a system turn may follow an assistant's as well, once a system
        turn is deleted. So the former two give way when they are dearer than that.
        """
        self.survivors = {}
        while offers:
            last = min(offers, key=lambda role: offers[role][0])
            cost, edit = offers.pop(last)
            if last in ("", "s") and "a" in self.survivors and cost > self.survivors["a"][0] + DELETE_COST:
                continue
            self.survivors[last] = cost, edit
            if edit.parent:
                edit.parent.children.append(edit)
            wanted = NEXT_ROLE[last]
            if wanted[0] not in self.survivors:
                self._offer(offers, wanted[0], cost + INSERT_COST, Edit(edit, "I", wanted, (None, None)))


class Audit:
    """Faults, repair and digest of one conversation, taken in turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.repair = conv_id, Repair()
        self.first = self.last = None
        self.distinct = self.illegal = self.place = 0
        self.before: str | None = None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.letters, self.digest, self.kept = [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> list[tuple]:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        words = text.rstrip(_SPACE)
        fault = "blank" if not words else "duplicate" if repeated else None if words[-1] in ".!?" else "truncated"
        if fault:
            self.faults[fault] += 1
        return self._record(self.repair.add(role, (turn, text), fault))

    def finish(self) -> tuple[list[tuple], tuple]:
        """The last edits, and the figures of the whole conversation."""
        cost, rest = self.repair.finish()
        rows = self._record(rest)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return rows, (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join(self.letters), self.digest.hexdigest())

    def _record(self, edits) -> list[tuple]:
        rows = []
        for edit in edits:
            turn, text = edit.turn
            self.letters.append(edit.letter)
            if edit.role is not None:
                self.digest.update(f"{chr(10) * self.kept}{edit.role}:{text or ''}".encode())
                self.kept = True
            rows.append((self.conv_id, self.place, edit.letter, turn, edit.role, text if edit.letter != "I" else ""))
            self.place += 1
        return rows


def _scan(conversations: DataFrame, whole: bool) -> DataFrame:
    """The edits of all conversations, or their figures if `whole`.

    One shuffle brings each conversation to a task. Repeated turns are numbered and the turns sorted
    there by Spark, which spills what doesn't fit into memory.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = rows.withColumn("repeated", copies > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    kinds = {c: conversations.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    schema = (f"conv_id {kinds['conv_id']}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
              if whole else f"conv_id {kinds['conv_id']}, place long, edit string, turn {kinds['turn']}, role string, text string")
    names = [part.split()[0] for part in schema.split(", ")]

    def table(found: list[tuple], conv_id: pa.DataType, turn: pa.DataType) -> pa.RecordBatch:
        types = [conv_id, *[pa.int64()] * 6, pa.string(), pa.string()] if whole else [conv_id, pa.int64(), pa.string(), turn, pa.string(), pa.string()]
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), types)], names)

    def scan(batches):
        own = None
        for batch in batches:
            ids = batch.schema.types[:2]
            found = []
            for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if own is None or conv_id != own.conv_id:
                    if own:
                        edits, figures = own.finish()
                        found += [figures] if whole else edits
                    own = Audit(conv_id)
                edits = own.add(turn, role, text, repeated)
                found += [] if whole else edits
            if found:
                yield table(found, *ids)
        if own:
            edits, figures = own.finish()
            if found := [figures] if whole else edits:
                yield table(found, *ids)

    return rows.mapInArrow(scan, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair conversations (conv_id, turn, role, text) by the cheapest edits.

    Returns one row for each edit: conv_id, place (from 0), edit (K, R, D or I), and the turn, role
    and text it leaves. Deleted turns keep their text but have no role; inserted ones have no turn
    and an empty text. Keeping a turn is free, giving it to the user or the assistant costs 1,
    deleting it 2, inserting one 5. Blank turns, and those whose role and text came before, are always
    deleted; one that doesn't end in `.`, `!` or `?` costs 5 if it stays. Of equally cheap repairs the
    one whose letters sort first is taken.

    Turns are taken by number, nulls first, then by role and text. Null roles and texts count as one
    space, a null conv_id as a conversation of its own. A conversation is read by one task, however
    long it is, but never held whole.
    """
    return _scan(conversations, whole=False)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, and its cheapest repair.

    Returns conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and
    truncated turns, each counted for its first fault; illegal (neighbours whose roles can't follow
    each other); the cost of the repair; audit (the letters of its edits); and repaired_sha256, the
    hash of its lines `role:text`. See `repair_conversations` for odd rows.
    """
    return _scan(conversations, whole=True)
