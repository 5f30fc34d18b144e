"""Repair the structure of conversations at the least cost.

A well-formed conversation is an optional system turn followed by pairs of a user and an assistant turn,
or nothing at all. Turns can be kept, given the other role or deleted, and empty turns can be inserted;
each edit has a cost and a letter. Of all cheapest repairs the one whose letters come first in ASCII order wins.

Both aims are one whole number. Its high digits carry the cost. Its low digits are the letters of the
edits, each at a fixed place, with zeros where nothing follows. The smallest number along a path through
(turn, role state) is then the answer, so a plain shortest-path pass decides everything.

Conversations are streamed in order. The numbers keep their size however long one gets, and once all open
paths agree on their first edits, these are written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
_LETTERS = "\0DIKR"
_DIGIT = 3  # bits of one letter
_SLOT = 3  # letters of one turn: two inserted turns before it at most, then its own edit
_TURN = _DIGIT * _SLOT
_WINDOW = 64
"""Turns whose letters a number holds; one more place is for turns added at the end."""
_LETTER_BITS = (_WINDOW + 1) * _TURN
_COST = _LETTER_BITS + 2  # the cost stands above the letters and the order of the paths

# Role states: nothing yet, after a system, a user and an assistant turn. Each names the states that follow it by role.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_GIVEN = ("user", "user", "assistant", "user")  # the role that a new or changed turn takes in each state
_COMPLETE = (_START, _ASSISTANT)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = "\x20\t\n\x0b\f\r"


class Costs(NamedTuple):
    """What each edit costs; ``truncated`` is added where a turn without a closing mark stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    letter: str
    role: str
    text: str
    fault: str | None
    turn: int | None
    was: str | None  # the role before; none for an inserted turn


class Repair:
    """The cheapest repair of one conversation; turns go in by ``add`` and decided edits come out.

    A path's number holds the letters of the last turns only. Every ``_WINDOW`` turns, the letters of the
    open paths are put away and the paths' order by them takes their place, two bits above the new letters.
    """

    def __init__(self, costs: Costs):
        self._costs = costs
        self._open: list[tuple] = []  # turns whose edits are undecided
        self._used = 0  # turns since letters were last put away
        self._paths: list[int | None] = [0, None, None, None]  # smallest number for each role state
        self._pasts: list[tuple | None] = [None]  # (earlier past, letters, turns) of the paths, in order
        self._role = _START  # state after the edits already decided

    def _inserted(self, paths: list[int | None], place: int) -> list[int | None]:
        weight = (self._costs.insert << _COST) + (_LETTERS.index(INSERT) << place)
        after: list[int | None] = [None] * 4
        for state, number in enumerate(paths):
            if number is not None:
                to = _NEXT[state][_GIVEN[state][0]]
                if after[to] is None or number + weight < after[to]:
                    after[to] = number + weight
        return after

    def add(self, role: str, text: str, fault: str | None, turn: int | None) -> list[Edit]:
        decided = self._put_away() if self._used == _WINDOW else []
        costs, place = self._costs, (_WINDOW + 1 - self._used) * _TURN
        self._used += 1
        self._open.append((role, text, fault, turn))
        initial, stays = role[:1], fault not in (BLANK, DUPLICATE)
        kept = costs.truncated if fault == TRUNCATED else 0
        paths, best = self._paths, [None] * 4
        for _ in range(_SLOT):
            place -= _DIGIT
            delete = (costs.delete << _COST) + (_LETTERS.index(DELETE) << place)
            keep = (kept << _COST) + (_LETTERS.index(KEEP) << place)
            rerole = (kept + costs.rerole << _COST) + (_LETTERS.index(REROLE) << place)
            for state, number in enumerate(paths):
                if number is None:
                    continue
                steps = [(state, number + delete)]
                if stays:
                    steps.append((_NEXT[state][_GIVEN[state][0]], number + rerole))
                    if initial in _NEXT[state]:
                        steps.append((_NEXT[state][initial], number + keep))
                for to, value in steps:
                    if best[to] is None or value < best[to]:
                        best[to] = value
            paths = self._inserted(paths, place)
        self._paths = best
        return decided

    def _put_away(self) -> list[Edit]:
        """Begin a new window; edits that all open paths share are decided and returned.

        Two insertions lead from any role state to where another path stands, and at most a system turn has
        to go as well. A path that costs more than that above the cheapest one cannot win and is dropped.
        """
        least = min(n >> _COST for n in self._paths if n is not None)
        bound = least + 2 * self._costs.insert + self._costs.delete
        self._paths = [None if n is None or n >> _COST > bound else n for n in self._paths]
        order = sorted({n & (1 << _COST) - 1 for n in self._paths if n is not None})
        before = {n >> _LETTER_BITS for n in order}
        decided = []
        if len(before) == 1:
            decided = self._edits(self._pasts[before.pop()])
            self._pasts = [None] * len(self._pasts)
        self._pasts = [(self._pasts[n >> _LETTER_BITS], n & (1 << _LETTER_BITS) - 1, self._used) for n in order]
        self._paths = [
            None if n is None else ((n >> _COST) - least << _COST) + (order.index(n & (1 << _COST) - 1) << _LETTER_BITS) for n in self._paths
        ]
        self._used = 0
        return decided

    def _edits(self, past: tuple | None, ends: bool = False) -> list[Edit]:
        """Read the edits of a past, and with ``ends`` the turns added after the last one."""
        windows = []
        while past is not None:
            past, letters, turns = past
            windows.append((letters, turns))
        rows, out = iter(self._open), []
        slots = [(letters, _WINDOW + 1 - t, next(rows)) for letters, turns in reversed(windows) for t in range(turns)]
        del self._open[: len(slots)]
        if ends:
            letters, turns = windows[0]
            slots.append((letters, _WINDOW + 1 - turns, None))
        for letters, slot, row in slots:
            for k in range(1, _SLOT + 1):
                letter = _LETTERS[letters >> slot * _TURN - k * _DIGIT & 7]
                if letter == "\0":
                    break
                given = _GIVEN[self._role]
                if letter == INSERT:
                    out.append(Edit(letter, given, "", None, None, None))
                    self._role = _NEXT[self._role][given[0]]
                    continue
                was, text, fault, turn = row
                role = given if letter == REROLE else was
                if letter != DELETE:
                    self._role = _NEXT[self._role][role[0]]
                out.append(Edit(letter, role, text, fault, turn, was))
                break
        return out

    def finish(self) -> list[Edit]:
        """The remaining edits; turns may be added at the end."""
        place, paths, ends = (_WINDOW + 1 - self._used) * _TURN, self._paths, []
        for _ in range(_SLOT):
            ends += [paths[state] for state in _COMPLETE if paths[state] is not None]
            place -= _DIGIT
            paths = self._inserted(paths, place)
        best = min(ends) & (1 << _COST) - 1
        return self._edits((self._pasts[best >> _LETTER_BITS], best & (1 << _LETTER_BITS) - 1, self._used), ends=True)


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn: blank, a repeat of an earlier one, or cut off before its closing mark."""
    mark = hashlib.blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    repeated = mark in seen
    seen.add(mark)
    body = text.rstrip(_SPACE)
    return BLANK if not body else DUPLICATE if repeated else TRUNCATED if body[-1] not in ".!?" else None


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _by_conversation(rows: Iterable[tuple]) -> Iterator[tuple[object, Iterator[tuple]]]:
    return groupby(rows, key=itemgetter(0))


def repaired_turns(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", costs: Costs = Costs()
) -> DataFrame:
    """One row per edit: ``conv_id, edit, role, text, fault, turn, was``.

    The rows of a conversation follow each other in the order of the repaired conversation, deleted turns
    at their old place. ``edit`` is K, R, D or I; ``role`` is that after the edit and ``was`` that before,
    null like ``turn`` for inserted turns. Turns are taken by number, those without one first; equal numbers by
    role and text. Null roles and texts count as one space. Rows without a conversation form one, repeated rows are
    duplicates, and other columns are ignored. An empty table gives no rows.

    A conversation is repaired by one task, which holds only its undecided turns and 16 bytes for each earlier one.
    """
    if costs.insert <= 0 or min(costs) < 0:
        raise ValueError("inserting must cost something, and no cost may be negative")
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("\x20")).alias(a) for c, a in ((role_col, "role"), (text_col, "text"))],
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    out = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL("edit string, role string, text string, fault string, turn long, was string")])

    def repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv, own in _by_conversation(rows):
            repair, seen = Repair(costs), set()
            for _, turn, role, text in own:
                for edit in repair.add(role, text, _fault(role, text, seen), turn):
                    yield conv, *edit
            for edit in repair.finish():
                yield conv, *edit

    def kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(repaired(_rows(batches)), to_arrow_schema(out))

    return ordered.mapInArrow(kernel, out)


def _summary(edits: Iterable[tuple], costs: Costs) -> tuple:
    """Counts, cost, letters and digest of one conversation's edits, read once."""
    faults, letters, digest = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [], hashlib.sha256()
    price = {KEEP: 0, REROLE: costs.rerole, DELETE: costs.delete, INSERT: costs.insert}
    first = last = before = None
    distinct = illegal = cost = 0
    between = b""
    for _, edit, role, text, fault, turn, was in edits:
        letters.append(edit)
        cost += price[edit] + (costs.truncated if fault == TRUNCATED and edit != DELETE else 0)
        if fault:
            faults[fault] += 1
        if was is not None:
            illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
            before = was[:1]
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != DELETE:
            digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            between = b"\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, costs: Costs = Costs(), **columns: str) -> DataFrame:
    """What each conversation needed: one row per conversation with turns, and per id in ``conversations`` (conv_id).

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the first faults of turns,
    ``illegal`` neighbours whose roles may not follow each other. ``cost`` and ``audit`` are the price and the letters
    of the repair, ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Without turns all are
    zero or empty. ``columns`` and the treatment of odd rows are those of :func:`repaired_turns`.
    """
    edits = repaired_turns(turns, costs=costs, **columns)
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    out = T.StructType([edits.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in counts], *T.StructType.fromDDL("audit string, repaired_sha256 string")])

    def kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ((conv, *_summary(own, costs)) for conv, own in _by_conversation(_rows(batches)))
        return _batches(summaries, to_arrow_schema(out))

    report = edits.mapInArrow(kernel, out)
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    return ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
