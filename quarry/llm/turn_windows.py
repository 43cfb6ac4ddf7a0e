"""Chat formatting in windows of a token budget.

A conversation becomes one training text if it fits the budget, and several
windows if not.  Windows begin and end between turns, chosen by prefix sums of
the turns' tokens.  Each one repeats the system turn and some of the turns just
before it, so that every answer is learned with its question in sight.  What is
repeated is masked: each answer counts for the loss once, where it is new.

All steps are column functions and joins.  Texts stay in rows of their own
until their window is known, and windows are planned for ``CHAPTER`` turns at a
time, so a conversation of any length is spread over tasks.

Format: ``<|start|>role<|message|>text<|end|>`` for each turn.  Where a text or
role itself holds ``<|``, a backslash goes between the two characters (and one
more where some stand there already), so marks are never imitated and texts can
be read back exactly.

Defined cases: a null text or role is empty; rows of one turn follow each other
by role; a null id is an id like any other; a turn that is longer than the
budget gets a window of its own, whole; a system turn of over half the budget
is not repeated; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.ordering import in_order, places

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: tokens of a turn besides its text: three marks and the role
MARKS = 4
#: turns that are planned together; a window never crosses chapters
CHAPTER = 512


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """About what a byte-level vocabulary needs: a token for four bytes."""
    return F.ceil(F.octet_length(text) / 4)


def _plan(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """(first, window, row, fresh): the turns of each window, and whether they
    are new there.  ``turns``: row, first, n, role, tokens."""
    repeats = (F.col("n") == 0) & (F.col("role") == "system") & (F.col("tokens") <= budget // 2)
    system = turns.where(repeats).select(F.col("first").alias("_first"), F.col("row").alias("system"), F.col("tokens").alias("reserved"))
    chapter = F.floor(F.col("n") / CHAPTER).alias("chapter")
    # room for a repeated system turn is set aside in every window
    turns = turns.select("first", chapter, "row", F.when(repeats, 0).otherwise(F.col("tokens")).alias("tokens"))
    so_far = Window.partitionBy("first", "chapter").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("end", F.sum("tokens").over(so_far))
    turn = F.struct("row", (F.col("end") - F.col("tokens")).alias("start"), "end")
    chapters = turns.groupBy("first", "chapter").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    chapters = chapters.join(system, F.col("first") == F.col("_first"), "left")
    room = F.lit(budget) - F.coalesce("reserved", F.lit(0))

    def opened(t: Column) -> Column:
        """A window whose first new turn is ``t``, with the turns before it
        that fit: ``left`` is where it begins in tokens."""
        spare = F.greatest(F.lit(0), F.least(F.lit(history), room - t["end"] + t["start"]))
        before = F.filter("turns", lambda x: (x["start"] >= t["start"] - spare) & (x["row"] <= t["row"]) & ~x["row"].eqNullSafe(F.col("system")))
        since = F.coalesce(F.array_min(before), t)
        return F.struct(since["start"].alias("left"), since["row"].alias("since"), t["start"].alias("new"), t["row"].alias("fresh"))

    def extend(windows: Column, t: Column) -> Column:
        last = F.element_at(windows, -1)
        fits = (t["end"] - last["left"] <= room) | (t["start"] == last["new"])
        return F.when((F.size(windows) > 0) & fits, windows).otherwise(F.concat(windows, F.array(opened(t))))

    none = F.array().cast("array<struct<left:bigint,since:bigint,new:bigint,fresh:bigint>>")
    planned = chapters.withColumn("windows", F.aggregate("turns", none, extend))
    planned = planned.select("first", "chapter", "turns", "system", "windows", F.posexplode("windows").alias("w", "here"))
    after = F.coalesce(F.get("windows", F.col("w") + 1)["fresh"], F.lit((1 << 63) - 1))
    inside = F.filter("turns", lambda x: (x["row"] >= F.col("here.since")) & (x["row"] < after))
    members = F.transform(inside, lambda x: F.struct(x["row"].alias("row"), (x["row"] >= F.col("here.fresh")).alias("fresh")))
    again = F.when(
        F.col("system").isNotNull() & ((F.col("w") > 0) | (F.col("chapter") > 0)),
        F.array(F.struct(F.col("system").alias("row"), F.lit(False).alias("fresh"))),
    ).otherwise(F.array().cast("array<struct<row:bigint,fresh:boolean>>"))
    window = (F.col("chapter") * CHAPTER + F.col("w")).alias("window")
    return planned.select("first", window, F.explode(F.concat(again, members)).alias("m")).select("first", "window", "m.*")


def chat_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    id_column: str = "conv_id",
    tokens: Column | None = None,
    learned: str = "assistant",
) -> DataFrame:
    """``turns`` (an id, turn, role and text) as formatted windows of at most
    ``budget`` tokens, of which up to ``history`` repeat earlier turns.
    ``tokens`` counts those of a text; by default they are estimated.

    Columns: the id; ``window``, rising within a conversation; ``text``;
    ``tokens``; ``repeated``, how many turns at its start stand in an earlier
    window; and ``learned``, the spans (start, end) of ``text``, in characters,
    that count for the loss: the texts of new turns whose role is ``learned``."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    size = (F.coalesce(estimated_tokens(text) if tokens is None else tokens, F.lit(0)) + MARKS).cast("long")
    rows = turns.select(F.col(id_column).alias("id"), "turn", role.alias("role"), text.alias("text"), size.alias("tokens"))
    ordered = in_order(rows, "id", F.col("turn"), F.col("role"), F.xxhash64("text"))
    plan = _plan(places(ordered, "id", "role", "tokens"), budget, history)

    part = F.struct("row", "fresh", "role", "text")
    windows = plan.join(ordered, "row").groupBy("id", "first", "window").agg(
        F.sum("tokens").alias("tokens"), F.array_sort(F.collect_list(part)).alias("turns")
    )
    head = lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(MESSAGE))
    marked = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("text"), (t["fresh"] & (t["role"] == learned)).alias("learned")))
    windows = windows.select("id", "window", "tokens", F.size(F.filter("turns", lambda t: ~t["fresh"])).alias("repeated"), marked.alias("turns"))

    def span(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["text"])
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(t["learned"], F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return windows.select(
        F.col("id").alias(id_column),
        "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("text"),
        "tokens",
        "repeated",
        F.aggregate("turns", begin, span)["spans"].alias("learned"),
    )


def new_turns(text: str = "text", repeated: str = "repeated") -> Column:
    """The turns (role, text) that are new in a window, read from its text."""
    parts = F.split(text, r"<\|end\|>")
    fresh = F.slice(parts, F.col(repeated) + 1, F.size(parts) - 1 - F.col(repeated))

    def turn(part: Column) -> Column:
        both = F.split(part, r"<\|message\|>")
        return F.struct(unescaped(F.substring(both[0], len(START) + 1, 1 << 30)).alias("role"), unescaped(both[1]).alias("text"))

    return F.transform(fresh, turn)


def learned_texts(text: str = "text", learned: str = "learned") -> Column:
    """The texts under the loss mask of a window."""
    return F.transform(learned, lambda s: unescaped(F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"])))


def window_digests(windows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """For each conversation what its windows hold, read back from them: turns,
    learned characters, and digests of both, to compare with the source."""
    whole = F.array_join(F.transform(new_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("window", whole.alias("turns"), F.array_join(learned_texts(), "").alias("learned"))
    found = windows.groupBy(id_column).agg(
        F.sum(F.size(new_turns())).alias("n_turns"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        F.array_sort(F.collect_list(part)).alias("parts"),
    )
    learned = F.array_join("parts.learned", "")
    return found.select(
        id_column,
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
