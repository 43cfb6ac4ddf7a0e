"""Chat windows: exact round trips, budgets and loss masks."""

import hashlib
import random

from quarry.llm import turn_windows
from quarry.llm.turn_windows import chat_windows, learned_texts, new_turns, window_digests


def made_up_turns():
    """Invented conversations: control marks inside texts, long and empty
    turns, a conversation of many turns, missing roles and ids."""
    rng = random.Random(3)
    pieces = ["<|end|>", "<|start|>user<|message|>", "<\\|", "<\\\\|", "\\", "|>", "<", "é漢😀", "words ", "\n", "$1", "### Assistant: "]
    rows = []
    for conv in [None, *range(30)]:
        turns = 200 if conv == 4 else rng.randint(1, 12)
        for turn in range(turns):
            role = "system" if turn == 0 and rng.random() < 0.5 else ["user", "assistant"][turn % 2]
            text = "".join(rng.choice(pieces) for _ in range(rng.choice([0, 1, 5, 20, 60])))
            rows.append((conv, turn, role, text))
    rows += [(90, 0, "system", "s" * 3000), (90, 1, "user", "u"), (90, 2, "assistant", "a" * 900), (91, 0, "system", "alone")]
    rows += [(92, None, None, None), (92, 3, "<|end|>", "odd"), (92, 1, "assistant", None)]
    return rows


def digests(rows):
    grouped = {}
    for conv, turn, role, text in rows:
        grouped.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    out = {}
    for conv, turns in grouped.items():
        turns.sort()
        loss = "".join(t for _, r, t in turns if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(loss), sha(loss))
    return out


def test_windows_give_back_every_turn_and_learn_it_once(spark, monkeypatch):
    rows = made_up_turns()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    for chapter, budget, history in [(512, 300, 80), (7, 100, 40), (512, 10**6, 0)]:
        monkeypatch.setattr(turn_windows, "CHAPTER", chapter)
        got = window_digests(chat_windows(df, budget, history)).collect()
        assert {r.conv_id: tuple(r)[1:5] for r in got} == digests(rows)


def test_windows_keep_to_the_budget(spark):
    rows = made_up_turns()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows(df, 300, 80).select("*", new_turns().alias("new"), learned_texts().alias("answers")).collect()
    assert len(windows) > 50
    for w in windows:
        assert w.tokens <= 300 or len(w.new) == 1
        assert w.answers == [t.text for t in w.new if t.role == "assistant"]


def test_later_windows_repeat_the_system_turn_and_recent_history(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, i, ["assistant", "user"][i % 2], f"t{i}") for i in range(1, 9)]
    df = spark.createDataFrame([(*r, 5, "x") for r in rows], "conv_id int, turn int, role string, text string, tokens int, window string")
    from pyspark.sql import functions as F

    windows = chat_windows(df, budget=45, history=10, tokens=F.lit(5)).orderBy("window").collect()
    texts = [[p.split("<|message|>")[1] for p in w.text.split("<|end|>")[:-1]] for w in windows]
    assert texts == [["be brief", "t1", "t2", "t3", "t4"], ["be brief", "t4", "t5", "t6", "t7"], ["be brief", "t7", "t8"]]
    assert [w.repeated for w in windows] == [0, 2, 2]
    assert [[w.text[s.start : s.end] for s in w.learned] for w in windows] == [["t2", "t4"], ["t6"], ["t8"]]
    assert chat_windows(df.limit(0)).collect() == []
