"""Conversation repair against a plain search of all edits."""

import random
from functools import lru_cache

import pytest
from streamlens.llm.conversation_repair import Mark, Seen, cheapest_edits, fault_of, repair_conversations, repair_reports, repaired

ROLE_AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def least_edits(marks):
    """Cost and audit by trying every edit at every row; two inserts in a row are never of use to more than one pair."""

    @lru_cache(None)
    def best(row, last, inserts):
        found = [(0, "")] if row == len(marks) and last in ("", "a") else []

        def then(cost, edit, next_row, role, inserts_left=2):
            if rest := best(next_row, role, inserts_left):
                found.append((cost + rest[0], edit + rest[1]))

        if row < len(marks):
            mark = marks[row]
            then(2, "D", row + 1, last)
            if not mark.must_go:
                fee = 5 if mark.truncated else 0
                if mark.initial and mark.initial in ROLE_AFTER[last]:
                    then(fee, "K", row + 1, mark.initial)
                for role in set(ROLE_AFTER[last]) - {"s"}:
                    then(1 + fee, "R", row + 1, role)
        if inserts:
            for role in set(ROLE_AFTER[last]) - {"s"}:
                then(5, "I", row, role, inserts - 1)
        return min(found, default=None)

    return best(0, "", 2)


def test_audits_are_the_cheapest_and_least():
    rnd = random.Random(1)
    for _ in range(3000):
        marks = tuple(Mark(rnd.choice(["s", "u", "u", "a", "a", "t", ""]), *rnd.choice([(False, False)] * 2 + [(True, False), (False, True)])) for _ in range(rnd.randint(0, 8)))
        assert cheapest_edits(marks) == least_edits(marks)[1], marks


def test_long_conversations_repaired_in_sections_equal_whole_ones():
    rnd = random.Random(2)
    for _ in range(200):
        rows, role = [], "user"
        for turn in range(rnd.randint(0, 150)):
            said = rnd.choice(["user", "system", "assistant", "tool"]) if rnd.random() < 0.06 else role
            text = rnd.choice(["", "cut", "Turn 1."]) if rnd.random() < 0.04 else f"Turn {turn}."
            if rnd.random() > 0.03:
                rows.append((turn, said, text))
            role = "assistant" if role == "user" else "user"
        seen = Seen()
        faults = [fault_of(said, text, seen) for _, said, text in rows]
        marks = tuple(Mark(said[:1], fault in ("blank", "duplicate"), fault == "truncated") for (_, said, _), fault in zip(rows, faults, strict=True))
        assert "".join(turn.edit for turn in repaired(rows)) == least_edits(marks)[1]


def test_hashes_stay_known_after_they_are_packed():
    seen, plain, rnd = Seen(fresh=8), set(), random.Random(3)
    for value in (rnd.randrange(200) for _ in range(1000)):
        assert seen.add(value) == (value in plain)
        plain.add(value)


SCHEMA = "conv_id bigint, turn int, role string, text string, fault string"


def test_every_row_comes_back_with_its_edit(spark):
    # Made-up turns: a system line, a user without an answer, a repeated row, and rows with nulls.
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 1, "user", "Hello?", "x"), (2, None, None, None, None), (2, 3, "assistant", "Yes.", "x")]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.turn, r.fault, r.edit, r.new_role) for r in got] == [
        (1, 0, None, "R", "user"), (1, 1, None, "R", "assistant"), (1, 1, "duplicate", "D", None), (2, None, "blank", "D", None), (2, 3, None, "D", None),
    ]


def test_reports_of_odd_conversations(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "Why?", None), (1, 4, "assistant", "So.", None), (1, 4, "user", "And", None), (2, None, "user", " ", None)]
    got = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].gaps, got[1].truncated, got[1].illegal, got[1].cost, got[1].audit) == (3, 1, 0, 2, "KKD")
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 2, "D")


@pytest.mark.parametrize("operator", [repair_conversations, repair_reports])
def test_no_conversations(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
