"""Conversation repair: the cheapest edits that give turns a sound structure.

A sound conversation is empty or has an optional system turn, then user and
assistant in turns.  Rows are kept, given another role or deleted, and missing
turns are inserted.  Blank and repeated rows must go; truncated ones may stay
at a price.

What may be done with a row depends on its role and fault only.  So rows become
symbols, and a conversation a short string of them.  Re-Pair finds a grammar for
all these strings: the commonest pairs of neighbours become symbols themselves,
again and again.  Each symbol has one min-plus matrix: for every two roles that
may stand before and after it, the least cost and a link to the edits.  A rule's
matrix is the product of its two parts, made once and shared by all
conversations.

Long conversations are cut into pieces.  A matrix has a fixed size, so pieces
are joined level by level, and no task holds a whole conversation.  Equal costs
are settled by the first edits in alphabetic order (D, I, K, R).  Each matrix
ranks its own edits by that order: they all end with an edit of the same row, so
none is the start of another, and ranks of products follow from those of parts.

Defined cases: a null role is another role, a null text is blank; rows of one
turn follow each other by role; a null id is an id like any other; other columns
are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import saved
from quarry.llm.ordering import in_order, places

BLANKS = " \t\n\x0b\x0c\r"
#: costs of the edits, and of a truncated row that stays
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 40
#: what the turns so far end with: nothing, system, user, assistant
STATES = " sua"
#: inserted roles on the way from one state to the next
INSERTED = {(0, 2): "u", (0, 3): "ua", (1, 2): "u", (1, 3): "ua", (2, 3): "a", (3, 2): "u"} | {(p, p): "" for p in range(4)}
#: where each role may follow
FOLLOWS = {"s": (0,), "u": (0, 1, 3), "a": (2,)}
#: rows in a piece, pieces (of pieces) joined at once
ROWS, PARTS = 512, 512
#: the grammar: rounds of pairing, new symbols in each
ROUNDS, PAIRS = 8, 8


class Matrix(NamedTuple):
    """For each state before and after: the least cost, and the rank of its
    edits among all edits of the matrix."""

    cost: np.ndarray
    rank: np.ndarray


def row_edits(symbol: str) -> dict[tuple[int, int], tuple[int, str, str]]:
    """For a row: cost, edits and their roles for each two states.  The symbol
    is its role's initial (``o`` for others), in upper case if truncated, or
    ``x`` for a row that must go."""
    best: dict[tuple[int, int], tuple[int, str, str]] = {}
    for (before, here), roles in INSERTED.items():
        options = [(DELETE, "D", ".", here)]
        if symbol != "x":
            price = TRUNCATED if symbol.isupper() else 0
            for role, after in FOLLOWS.items():
                if here in after and role == symbol.lower():
                    options.append((price, "K", role, STATES.index(role)))
                elif here in after and role != "s":
                    options.append((price + REROLE, "R", role, STATES.index(role)))
        for cost, edit, role, to in options:
            found = (cost + INSERT * len(roles), "I" * len(roles) + edit, roles + role)
            best[before, to] = min(best.get((before, to), (NEVER,)), found)
    return best


def row_matrix(symbol: str) -> Matrix:
    edits = row_edits(symbol)
    order = sorted({e for _, e, _ in edits.values()})
    cost, rank = np.full((4, 4), NEVER), np.zeros((4, 4), np.int64)
    for at, (c, e, _) in edits.items():
        cost[at], rank[at] = c, order.index(e)
    return Matrix(cost, rank)


def joined(a: Matrix, b: Matrix) -> tuple[Matrix, np.ndarray]:
    """The matrix of two neighbours, and the state between them."""
    ranks = (a.rank[:, :, None] << 4) | b.rank[None]
    whole = ((a.cost[:, :, None] + b.cost[None]) << 8) | ranks
    between = whole.argmin(1)
    best = whole.min(1)
    cost = np.minimum(best >> 8, NEVER)
    order = np.unique(best[cost < NEVER] & 255)
    return Matrix(cost, np.searchsorted(order, best & 255) * (cost < NEVER)), between


class Grammar:
    """Symbols for rows and for pairs of symbols, each with its matrix."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = {new: pair for pair, new in rules}
        self.matrices = {s: row_matrix(s) for s in "suaoSUAOx"}
        self.edits = {s: row_edits(s) for s in self.matrices}
        self.between: dict[str, np.ndarray] = {}
        for pair, new in rules:
            self.matrices[new], self.between[new] = joined(*(self.matrices[s] for s in pair))
        self.matrix = lru_cache(1 << 14)(self._matrix)
        self.written = lru_cache(1 << 14)(self._written)
        self.path = lru_cache(1 << 14)(self._path)

    def _matrix(self, symbols: str) -> Matrix:
        whole = self.matrices[symbols[0]]
        for s in symbols[1:]:
            whole, _ = joined(whole, self.matrices[s])
        return whole

    def _written(self, symbol: str, before: int, after: int) -> str:
        """A symbol's edits, each followed by its role: its rope, unrolled."""
        if symbol not in self.rules:
            _, edits, roles = self.edits[symbol][before, after]
            return "".join(map("".join, zip(edits, roles)))
        left, right = self.rules[symbol]
        middle = int(self.between[symbol][before, after])
        return self.written(left, before, middle) + self.written(right, middle, after)

    def _path(self, symbols: str, before: int, after: int) -> str:
        states = states_between([self.matrices[s] for s in symbols], before, after)
        return "".join(self.written(s, p, q) for s, p, q in zip(symbols, states, states[1:]))


def states_between(matrices: list[Matrix], before: int, after: int) -> list[int]:
    """The states around each of ``matrices`` on the best way through all."""
    whole, middles = matrices[0], []
    for m in matrices[1:]:
        whole, between = joined(whole, m)
        middles.append(between)
    states = [after]
    for between in reversed(middles):
        states.append(int(between[before, states[-1]]))
    return [before, *reversed(states)]


def last_state(whole: Matrix) -> int:
    """The state after the last row from which a sound end costs least."""
    ends = {0: "", 1: "II", 2: "I", 3: ""}
    return min(ends, key=lambda q: (whole.cost[0, q] + INSERT * len(ends[q]), whole.rank[0, q], ends[q]))


def _packed(m: Matrix) -> list[int]:
    return ((m.cost << 4) | m.rank).ravel().tolist()


def _unpacked(values: list[int]) -> Matrix:
    whole = np.array(values, np.int64).reshape(4, 4)
    return Matrix(whole >> 4, whole & 15)


def compressed(symbols: Column, rules: list[tuple[str, str]]) -> Column:
    for pair, new in rules:
        symbols = F.replace(symbols, F.lit(pair), F.lit(new))
    return symbols


def learn_rules(pieces: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair over all ``symbols`` of ``pieces``: (pair, new symbol) in order.
    Each round counts all neighbours and names several common pairs at once,
    with no symbol in two of them.  Later rounds would only shorten strings."""
    strings = saved(pieces.groupBy("symbols").count(), "symbol-strings")
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        text = compressed(F.col("symbols"), rules)
        pairs = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring(F.col("text"), i, F.lit(2)))
        counted = strings.select(text.alias("text"), "count").where("length(text) > 1").select(F.explode(pairs).alias("pair"), "count")
        counted = counted.groupBy("pair").agg(F.sum("count").alias("n")).where("n > 1")
        used: set[str] = set()
        for row in counted.orderBy(F.desc("n"), "pair").limit(PAIRS * PAIRS).collect():
            if len(used) < 2 * PAIRS and not used & set(row["pair"]):
                used |= set(row["pair"])
                rules.append((row["pair"], chr(0x4E00 + len(rules))))
        if not used:
            break
    return rules


def _facts(turns: DataFrame) -> DataFrame:
    """Each row's place, its first fault and its symbol.  ``turns`` are in order."""
    end = F.rtrim("text", F.lit(BLANKS))
    seen = turns.groupBy("id", "role", F.sha2("text", 256)).agg(F.min("row").alias("_row")).select("_row")
    initial = F.substring("role", 1, 1)
    rows = places(turns.select("id", "row", initial.alias("initial"), (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("open")), "id", "initial", "blank", "open")
    rows = rows.join(seen, F.col("row") == F.col("_row"), "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("_row").isNull(), "duplicate").when(F.col("open"), "truncated")
    known = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    symbol = F.when(fault == "truncated", F.upper(known)).when(fault.isNotNull(), "x").otherwise(known)
    return rows.select("first", "n", "row", fault.alias("fault"), known.alias("initial"), symbol.alias("symbol"))


def _ways(pieces: DataFrame) -> DataFrame:
    """``pieces`` (first, piece, matrix) with the states ``before`` and
    ``after`` each: matrices are joined upwards, then states handed down."""

    def join_parts(parts: pa.Array) -> pa.Array:
        out = []
        for matrices in parts.to_pylist():
            whole = _unpacked(matrices[0])
            for m in matrices[1:]:
                whole, _ = joined(whole, _unpacked(m))
            out.append(_packed(whole))
        return pa.array(out, pa.list_(pa.int64()))

    def ends(matrices: pa.Array) -> pa.Array:
        return pa.array([last_state(_unpacked(m)) for m in matrices.to_pylist()], pa.int32())

    def inner(parts: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        rows = zip(parts.to_pylist(), before.to_pylist(), after.to_pylist())
        return pa.array([states_between([_unpacked(m) for m in ms], p, q) for ms, p, q in rows], pa.list_(pa.int32()))

    levels, top = [], pieces.select("first", "piece", "matrix")
    while top.agg(F.max("piece")).first()[0]:
        part = F.struct("piece", "matrix")
        top = top.groupBy("first", F.floor(F.col("piece") / PARTS).alias("piece")).agg(F.array_sort(F.collect_list(part)).alias("parts"))
        top = saved(top.withColumn("matrix", F.arrow_udf(join_parts, "array<long>")("parts.matrix")), "joined-pieces")
        levels.append(top)
    ways = top.select("first", "piece", F.lit(0).alias("before"), F.arrow_udf(ends, "int")("matrix").alias("after"))
    for level in reversed(levels):
        states = F.arrow_udf(inner, "array<int>")("parts.matrix", "before", "after")
        below = level.join(ways, ["first", "piece"]).select("first", F.col("parts.piece").alias("pieces"), states.alias("states"))
        below = below.select("first", "states", F.posexplode("pieces").alias("i", "piece"))
        ways = below.select("first", "piece", F.get("states", F.col("i")).alias("before"), F.get("states", F.col("i") + 1).alias("after"))
    return pieces.drop("matrix").join(ways, ["first", "piece"])


def repair_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The edits of every conversation in ``turns`` (an id, turn, role, text).

    One row for each edit, in order of ``place`` within a conversation: ``edit``
    is K (kept), R (given another role), D (deleted) or I (inserted, without
    text), ``cost`` its price; ``role`` and ``text`` are those after it.  Of a
    source row, ``turn`` is its number, ``fault`` its first fault (blank,
    duplicate, truncated) and ``illegal`` tells whether its role could not
    follow the one before; ``source`` is false for inserted rows."""
    rows = turns.select(F.col(id_column).alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = in_order(rows, "id", F.col("turn"), F.col("role"), F.xxhash64("text"))
    row = F.struct("n", "row", "fault", "initial", "symbol")
    pieces = _facts(ordered).groupBy("first", F.floor(F.col("n") / ROWS).alias("piece")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    pieces = saved(pieces.withColumn("symbols", F.array_join("rows.symbol", "")), "turn-pieces")
    rules = learn_rules(pieces)
    shared = turns.sparkSession.sparkContext.broadcast(rules)

    def matrices(symbols: pa.Array) -> pa.Array:
        grammar = _grammar(tuple(shared.value))
        return pa.array([_packed(grammar.matrix(s)) for s in symbols.to_pylist()], pa.list_(pa.int64()))

    def written(symbols: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        grammar = _grammar(tuple(shared.value))
        return pa.array([grammar.path(*x) for x in zip(symbols.to_pylist(), before.to_pylist(), after.to_pylist())], pa.string())

    short = pieces.withColumn("symbols", compressed(F.col("symbols"), rules))
    short = saved(short.withColumn("matrix", F.arrow_udf(matrices, "array<long>")("symbols")), "turn-pieces")
    in_turn = Window.partitionBy("first").orderBy("piece")
    edges = short.select("first", "piece", F.element_at("rows.initial", -1).alias("last"))
    edges = edges.select("first", "piece", F.lag("last").over(in_turn).alias("previous"), F.lead("last").over(in_turn).isNull().alias("closes"))
    path = F.arrow_udf(written, "string")("symbols", "before", "after")
    tail = F.when(F.col("closes"), F.element_at(F.array(*map(F.lit, ("", "IuIa", "Ia", ""))), F.col("after") + 1)).otherwise("")
    edited = _ways(short).join(edges, ["first", "piece"]).select("rows", "previous", path.alias("path"), tail.alias("tail"))
    # a row's edits: what is inserted before it, then its own
    steps = F.regexp_extract_all("path", F.lit("(?:I[ua])*[KRD]."), F.lit(0))
    edited = edited.select("rows", "previous", "tail", F.posexplode(steps).alias("i", "steps"))
    here, before = F.get("rows", F.col("i")), F.when(F.col("i") > 0, F.get("rows", F.col("i") - 1)["initial"]).otherwise(F.col("previous"))
    steps = F.when(F.col("i") == F.size("rows") - 1, F.concat("steps", "tail")).otherwise(F.col("steps"))
    edited = edited.select(
        here["row"].alias("row"),
        here["fault"].alias("fault"),
        (~F.concat(before, here["initial"]).isin("su", "ua", "au")).alias("illegal"),
        F.posexplode(F.regexp_extract_all(steps, F.lit("[A-Z]."), F.lit(0))).alias("k", "step"),
    )
    edit, role = F.substring("step", 1, 1), F.substring("step", 2, 1)
    source = edit != "I"
    price = F.when(edit == "K", 0).when(edit == "R", REROLE).when(edit == "D", DELETE).otherwise(INSERT)
    price += F.when(edit.isin("K", "R") & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)
    return edited.join(ordered, "row").select(
        F.col("id").alias(id_column),
        F.struct("row", "k").alias("place"),
        F.when(source, F.col("turn")).alias("turn"),
        source.alias("source"),
        F.when(source, F.col("fault")).alias("fault"),
        (source & F.coalesce("illegal", F.lit(False))).alias("illegal"),
        edit.alias("edit"),
        price.alias("cost"),
        F.when(edit.isin("K", "D"), F.col("role")).when(role == "u", "user").otherwise("assistant").alias("role"),
        F.when(source, F.col("text")).otherwise("").alias("text"),
    )


@lru_cache(4)
def _grammar(rules: tuple[tuple[str, str], ...]) -> Grammar:
    """One grammar for each Python worker."""
    return Grammar(list(rules))


def repair_report(edits: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """For each conversation of ``repair_turns``: its faults, missing turn
    numbers (``gaps``), the cost, all edits in order, and a digest of the
    repaired turns."""
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    turn = F.when(F.col("source"), F.col("turn"))
    found = edits.groupBy(id_column).agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").cast("long").alias("cost"),
        F.array_sort(F.collect_list(F.struct("place", "edit", line.alias("line")))).alias("steps"),
    )
    lines = F.array_join("steps.line", "\n")  # leaves out deleted rows
    return found.select(
        *[c for c in found.columns if c != "steps"], F.array_join("steps.edit", "").alias("audit"), F.sha2(lines, 256).alias("repaired_sha256")
    )
