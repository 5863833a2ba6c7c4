"""Conversation repair against a plain search, on made-up chat turns."""

import hashlib
from itertools import product

import pytest

from tracksight.llm.conversations import audit_conversations, cheapest_edits, repair_report, repaired_turns

SPEAKER = {2: "user", 3: "assistant"}
SPOKEN = {0: 2, 1: 2, 2: 3, 3: 2}


def searched(symbols):
    """Cheapest (cost, letters) by trying every edit of every turn, with up to three insertions in a row."""
    best = {0: (0, "")}

    def insert(states):
        for _ in range(3):
            for state, (cost, letters) in list(states.items()):
                new = (cost + 5, letters + "I")
                states[SPOKEN[state]] = min(states.get(SPOKEN[state], new), new)
        return states

    for symbol in symbols:
        initial, fault = "sua?"[symbol // 4], symbol % 4
        after = {}
        for state, (cost, letters) in insert(best).items():
            tries = [(state, 2, "D")]
            if fault < 2:
                tries.append((SPOKEN[state], 1 + 5 * fault, "R"))
                if initial == "s" and state == 0:
                    tries.append((1, 5 * fault, "K"))
                elif initial in "ua" and SPEAKER[SPOKEN[state]][0] == initial:
                    tries.append((SPOKEN[state], 5 * fault, "K"))
            for then, price, letter in tries:
                new = (cost + price, letters + letter)
                after[then] = min(after.get(then, new), new)
        best = after
    return min(v for k, v in insert(best).items() if k in (0, 3))


def test_equals_a_plain_search():
    for length in range(5):
        for symbols in product((0, 4, 5, 6, 8, 9, 12), repeat=length):
            assert cheapest_edits(bytes(symbols)) == searched(symbols), symbols


@pytest.mark.parametrize("symbols", [[4] * 37, [8] * 20 + [4] * 21, [0, 4, 8] * 9 + [12] * 6 + [9] * 5])
def test_long_runs_equal_a_plain_search(symbols):
    assert cheapest_edits(bytes(symbols)) == searched(symbols)


def test_a_run_of_a_million_turns():
    cost, letters = cheapest_edits(bytes([4]) * 1_000_000)
    assert cost == 500_000 and letters == "KR" * 500_000


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, None, "user", "Before."), (2, 3, "user", "What?"), (2, 3, "user", "What?"), (2, 6, "assistant", "cut of"),
    (3, 0, None, None), (4, 0, "assistant", "é?\n "), (4, 1, "user", "b."),
]


def lines_hash(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_and_checksums(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(n,) for n in (1, 1, 2, 3, 4, 5)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", lines_hash("system:Be brief.", "user:Hi!", "assistant:Hello."))
    # Gaps 4 and 5; the cut answer goes, and the second question is given to the assistant.
    assert got[2] == (2, 0, 1, 1, 2, 5, "KRDD", lines_hash("user:Before.", "assistant:What?"))
    assert got[3] == (0, 1, 0, 0, 0, 2, "D", lines_hash(""))
    assert got[4] == (0, 0, 0, 0, 0, 2, "RR", lines_hash("user:é?\n ", "assistant:b."))
    assert got[5] == (0, 0, 0, 0, 0, 0, "", lines_hash(""))


def test_repaired_turns_keep_texts(spark):
    turns = spark.createDataFrame(ROWS[:3] + ROWS[8:], "conv_id long, turn long, role string, text string")
    rows = repaired_turns(turns, audit_conversations(turns)).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.position, r.role, r.text) for r in rows] == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (4, 0, "user", "é?\n "), (4, 1, "assistant", "b.")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(empty).count() == 0
