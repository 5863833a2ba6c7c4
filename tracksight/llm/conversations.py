"""Repair of chat transcripts whose turns are out of order, blank, repeated or cut off.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, ending with the assistant.  A turn can be kept, given to
the other speaker or deleted, and empty turns can be inserted, each at a cost;
the cheapest edits are found by dynamic programming over four states.

A turn matters to that search only through its role and fault, so equal
neighbours form a run.  One step of the search is a min-plus matrix over the
states.  A run of any length is advanced through the binary powers of its
matrix, which are cached, as conversations repeat a few symbols endlessly.
The edits are then read off from the front; long runs are halved, and equal
halves are worked out once.

The search reads one byte for each turn.  Texts are shuffled once, in a second
pass that applies the edits to them as a stream, so no conversation is held in
memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksight.llm.textbytes import prepare_workers
from tracksight.operators.parallel import worker_slots
from tracksight.session import written_once

RELABEL_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATED_COST = 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_SPOKEN = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_SPEAKER = {_USER: "user", _ASSISTANT: "assistant"}
_ENDS = (_START, _ASSISTANT)
_NEVER = 1 << 40
_SOUND, _TRUNCATED, _BLANK, _DUPLICATE = range(4)
_INITIALS = "sua?"
_NO_TURN = -1  # stands for a conversation without turns
_HEAD_CHARS = 40


def _kept_state(state: int, initial: str) -> int | None:
    """The state after keeping a turn as it is, if its role fits there."""
    if initial == "s":
        return _SYSTEM if state == _START else None
    wanted = _SPOKEN[state]
    return wanted if initial == _SPEAKER[wanted][0] else None


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of a turn, in alphabetical order."""
    initial, fault = _INITIALS[symbol // 4], symbol % 4
    out = [("D", DELETE_COST, state)]
    if fault in (_SOUND, _TRUNCATED):
        extra = TRUNCATED_COST if fault == _TRUNCATED else 0
        kept = _kept_state(state, initial)
        if kept is not None:
            out.append(("K", extra, kept))
        out.append(("R", RELABEL_COST + extra, _SPOKEN[state]))
    return out


def _times(a, b):
    """Min-plus product of two matrices."""
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


@cache
def _insertions():
    """Least cost from state to state by inserted turns alone."""
    step = tuple(tuple(0 if s == t else INSERT_COST if _SPOKEN[s] == t else _NEVER for t in range(4)) for s in range(4))
    return _times(_times(step, step), step)


@cache
def _power(symbol: int, bit: int):
    """Min-plus transition over 2**bit equal turns."""
    if bit:
        half = _power(symbol, bit - 1)
        return _times(half, half)
    edit = [[_NEVER] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _choices(symbol, state):
            edit[state][after] = min(edit[state][after], cost)
    return _times(_insertions(), edit)


@cache
def _before(symbol: int, count: int, after: tuple) -> tuple[tuple, int]:
    """Costs still to come before a run, given those after it; the least is split off, so that results recur."""
    costs = after
    for bit in range(count.bit_length()):
        if count >> bit & 1:
            costs = tuple(min(x + y for x, y in zip(row, costs)) for row in _power(symbol, bit))
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def _turn_edits(symbol: int, state: int, after: tuple) -> tuple[str, int]:
    """First letters in the alphabet among the cheapest edits of one turn, insertions before it included."""
    before, least = _before(symbol, 1, after)
    letters = ""
    while True:
        left = before[state] + least
        for letter, cost, following in _choices(symbol, state):
            inserted = _SPOKEN[state]
            if letter != "D" and INSERT_COST + before[inserted] + least == left:
                break
            if cost + after[following] == left:
                return letters + letter, following
        letters, state = letters + "I", _SPOKEN[state]


@cache
def _run_edits(symbol: int, count: int, state: int, after: tuple) -> tuple[str, int]:
    """Edits of a run and the state behind it."""
    if count == 1:
        return _turn_edits(symbol, state, after)
    half = count // 2
    first, middle = _run_edits(symbol, half, state, _before(symbol, count - half, after)[0])
    second, last = _run_edits(symbol, count - half, middle, after)
    return first + second, last


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters (K keep, R relabel, D delete, I insert) of the cheapest repair of a sequence of turns.

    A symbol is four times the position of the role's initial in ``sua?`` plus
    its fault.  Among equally cheap repairs the letters that sort first win.
    """
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    costs = tuple(min(row[end] for end in _ENDS) for row in _insertions())
    behind, total = [], 0
    for symbol, count in reversed(runs):
        behind.append(costs)
        costs, least = _before(symbol, count, costs)
        total += least
    total += costs[_START]
    letters, state = [], _START
    for (symbol, count), after in zip(runs, reversed(behind)):
        part, state = _run_edits(symbol, count, state, after)
        letters.append(part)
    while state not in _ENDS:
        letters.append("I")
        state = _SPOKEN[state]
    return total, "".join(letters)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_LEGAL_PAIRS = ((0, 1), (1, 2), (2, 1))


def _batch(rows: list[tuple], key_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    """Rows that begin with a conversation's id as an Arrow batch."""
    first, *others = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(first, key_type), *map(pa.array, others)], names=names)


def _reports(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation of a stream of (id, turn, symbol) in the order of the turns."""
    current, symbols = None, None

    def report():
        faults = [sum(symbols.count(4 * role + fault) for role in range(4)) for fault in (_BLANK, _DUPLICATE, _TRUNCATED)]
        legal = sum(symbols.count(bytes((4 * a + f, 4 * b + g))) for a, b in _LEGAL_PAIRS for f in range(4) for g in range(4))
        gaps = latest - earliest + 1 - numbers if numbers else 0
        return (current, gaps, *faults, max(len(symbols) - 1, 0) - legal, *cheapest_edits(bytes(symbols)))

    for batch in batches:
        done = []
        for key, turn, symbol in zip(*(column.to_pylist() for column in batch.columns)):
            if symbols is None or key != current:
                if symbols is not None:
                    done.append(report())
                current, symbols, earliest, latest, numbers = key, bytearray(), None, None, 0
            if symbol == _NO_TURN:
                continue
            symbols.append(symbol)
            if turn is not None and turn != latest:
                earliest, latest, numbers = turn if earliest is None else earliest, turn, numbers + 1
        if done:
            yield _batch(done, batch.schema.field(0).type, names)
    if symbols is not None:
        yield _batch([report()], batch.schema.field(0).type, names)


def _arranged(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Id, turn, role, text and the keys that settle the order of turns with one number."""
    text = F.coalesce(F.col(text_col), F.lit(" "))
    return turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text"),
        F.substring(text, 1, _HEAD_CHARS).alias("head"), F.unhex(F.md5(text)).alias("digest"))


_ORDER = ("turn", "role", "head", "digest")


def _nulls(df: DataFrame, *names: str) -> list[Column]:
    return [F.lit(None).cast(df.schema[name].dataType).alias(name) for name in names]


def _symbol(repeated: Column) -> Column:
    """Role and fault of a turn as one number; the first fault that applies counts."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = (F.when(F.col("last") == "", _BLANK).when(repeated, _DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), _TRUNCATED).otherwise(_SOUND))
    return F.when(F.col("last").isNull(), _NO_TURN).otherwise(4 * role + fault).cast("int")


def audit_conversations(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id",
                        turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Returns the conversation's id with gaps (numbers missing between the first
    and last turn), counts of blank, duplicate and truncated turns (a turn
    counts for its first fault), illegal (neighbouring turns whose roles do not
    follow each other), the repair's cost and audit, one letter for each edit.

    Turns are taken by number, those without one first.  Turns with one number
    go by role, then by text.  A null role or text counts as one space, and so
    as an unknown role or a blank turn.  Repeated rows are duplicates.
    Conversations named only in ``ids`` get zeros and an empty audit; an empty
    table gives an empty result.  Other columns are ignored.
    """
    prepare_workers(turns.sparkSession)
    last = F.regexp_extract("text", r"([^ \t\n\x0B\f\r])[ \t\n\x0B\f\r]*\z", 1)
    slim = _arranged(turns, conv_col, turn_col, role_col, text_col).select("conv", *_ORDER, last.alias("last"))
    if ids is not None:
        named = ids.select(F.col(conv_col).alias("conv")).distinct()
        slim = slim.unionByName(named.select("conv", *_nulls(slim, *_ORDER, "last")))
    same = Window.partitionBy("conv", "role", "digest").orderBy("turn")
    # Copies of one turn differ only in their symbol, and the one that is no duplicate comes first.
    ordered = (slim.repartition(worker_slots(turns), "conv").withColumn("symbol", _symbol(F.row_number().over(same) > 1))
               .sortWithinPartitions("conv", *_ORDER, "symbol").select("conv", "turn", "symbol"))
    schema = T.StructType([T.StructField(conv_col, ordered.schema["conv"].dataType),
                           *[T.StructField(name, T.LongType()) for name in _COUNTS], T.StructField("audit", T.StringType())])
    names = schema.names
    return ordered.mapInArrow(lambda batches: _reports(batches, names), schema)


def _apply(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its turns, to the turns that follow."""
    for batch in batches:
        done = []
        for key, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                # Insertions at the very end have no turn behind them.
                edits, at, last, position, state, digest = audit, 0, len(audit.rstrip("I")), 0, _START, hashlib.sha256()
                continue
            said = []
            while edits[at] == "I":
                state = _SPOKEN[state]
                said.append((_SPEAKER[state], ""))
                at += 1
            if edits[at] != "D":
                kept = edits[at] == "K"
                state = _kept_state(state, role[:1]) if kept else _SPOKEN[state]
                said.append((role if kept else _SPEAKER[state], text))
            at += 1
            if at == last:
                for _ in edits[last:]:
                    state = _SPOKEN[state]
                    said.append((_SPEAKER[state], ""))
            for role, text in said:
                digest.update(("\n" if position else "").encode() + f"{role}:{text}".encode())
                done.append((key, position, role, text, digest.hexdigest()))
                position += 1
        if done:
            yield _batch(done, batch.schema.field(0).type, names)


def repaired_turns(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The conversations after the edits of ``audit_conversations``, one row for each turn left.

    Returns the id, position (from 0), role, text and sha256, the checksum of
    all lines ``role:text`` up to this one.  The checksum of a conversation's
    last turn names the whole, and conversations that begin alike share their
    first ones.  A checksum runs through the lines in order, so one task reads
    a conversation, as a stream.
    """
    prepare_workers(turns.sparkSession)
    lines = _arranged(turns, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    programs = audits.select(F.col(conv_col).alias("conv"), *_nulls(lines, "turn", "role", "text", "head", "digest"), "audit")
    ordered = (lines.unionByName(programs).repartition(worker_slots(turns), "conv")
               .sortWithinPartitions("conv", F.col("audit").isNull(), *_ORDER).select("conv", "audit", "role", "text"))
    schema = T.StructType([
        T.StructField(conv_col, ordered.schema["conv"].dataType), T.StructField("position", T.LongType()),
        *[T.StructField(name, T.StringType()) for name in ("role", "text", "sha256")]])
    names = schema.names
    return ordered.mapInArrow(lambda batches: _apply(batches, names), schema)


def repair_report(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", **columns: str) -> DataFrame:
    """The report of ``audit_conversations`` with repaired_sha256, the checksum of the repaired conversation.

    A conversation of which nothing is left has the checksum of an empty text.
    """
    audits = written_once(audit_conversations(turns, ids, conv_col, **columns))
    whole = repaired_turns(turns, audits, conv_col, **columns).groupBy(F.col(conv_col).alias("_conv")).agg(
        F.max_by("sha256", "position").alias("repaired_sha256"))
    return (audits.join(whole, audits[conv_col].eqNullSafe(whole["_conv"]), "left").drop("_conv")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
