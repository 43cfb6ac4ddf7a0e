"""Conversation repair against a plain search over all edits."""

import hashlib
import random

import pytest

from quarry.llm import turn_repair
from quarry.llm.turn_repair import repair_report, repair_turns

BLANKS = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(BLANKS)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least (cost, edits) with the repaired turns, row by row over what the
    turns so far end with."""
    follows = {"s": " ", "u": " sa", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def inserted(best):
        for _ in range(3):
            for end, (cost, edits, lines) in list(best.items()):
                for role in "ua":
                    if end in follows[role]:
                        new = (cost + 5, edits + "I", lines + [f"{names[role]}:"])
                        best[role] = min(best.get(role, new), new, key=lambda x: tuple(x[:2]))
        return best

    best = {" ": (0, "", [])}
    for (role, text), fault in zip(turns, faults(turns)):
        after = {}
        for end, (cost, edits, lines) in inserted(best).items():
            options = [(end, cost + 2, edits + "D", lines)]
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                options += [(r, cost, edits + "K", lines + [f"{role}:{text}"]) for r in "sua" if role[:1] == r and end in follows[r]]
                options += [(r, cost + 1, edits + "R", lines + [f"{names[r]}:{text}"]) for r in "ua" if end in follows[r]]
            for to, *new in options:
                after[to] = min(after.get(to, new), new, key=lambda x: tuple(x[:2]))
        best = after
    return min((v for k, v in inserted(best).items() if k in " a"), key=lambda x: tuple(x[:2]))


def expected(rows):
    grouped = {}
    for conv, turn, role, text in rows:
        grouped.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in grouped.items():
        turns.sort(key=lambda t: t[:2])
        numbers = [t for known, t, _, _ in turns if known]
        turns = [(r, t) for _, _, r, t in turns]
        found = faults(turns)
        initials = [r[:1] for r, _ in turns]
        cost, edits, lines = cheapest(turns)
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[found.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost,
            edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
    return out


def made_up_turns():
    """Invented conversations with every fault, one of them long."""
    rng = random.Random(8)
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(90 if conv == 9 else rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "system", "tool", None, ""]) if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
            text = rng.choice(["yes.", "why?", "é漢!\n", "cut off", " \t", "", None, "a.b"]) if rng.random() < 0.3 else f"{conv} says {turn}" + rng.choice("...!x")
            if rng.random() < 0.9:
                rows.append((conv, turn * 2 if conv == 5 else turn, role, text))
    return rows + [(200, None, "user", "no number."), (201, 0, "user", "x" * 100_000 + ".")]


@pytest.mark.parametrize("rows_, parts", [(512, 512), (4, 3)])
def test_repairs_equal_a_plain_search(spark, monkeypatch, rows_, parts):
    monkeypatch.setattr(turn_repair, "ROWS", rows_)
    monkeypatch.setattr(turn_repair, "PARTS", parts)
    rows = made_up_turns()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(repair_turns(df)).collect()}
    want = expected(rows)
    assert got == {k: want[k] for k in want}


def test_edits_name_rows_and_roles(spark):
    rows = [("a", 3, "assistant", "hello."), ("a", 4, "assistant", "hello."), ("a", 5, "user", "and then?")]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "name string, turn int, role string, text string, row int, fault string")
    got = repair_turns(df, "name").orderBy("place").collect()
    assert [(r.edit, r.turn, r.role, r.text, r.fault, r.cost) for r in got] == [
        ("R", 3, "user", "hello.", None, 1),
        ("D", 4, "assistant", "hello.", "duplicate", 2),
        ("R", 5, "assistant", "and then?", None, 1),
    ]
    assert repair_turns(df.limit(0), "name").collect() == []
