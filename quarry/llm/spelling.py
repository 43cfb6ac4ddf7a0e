"""Spelling variants: words one edit apart, grouped under the commoner form.

One inserted, deleted or replaced letter changes a word's letter counts by two
at most, all counts taken together.  So the words of each length stand in a k-d
tree over their letter counts, and a word looks up the trees of its own length,
one less and one more.  Boxes that are too far away are passed over; what is
left is verified letter by letter.

The upper part of each tree deals the words out to tasks.  It is planned on a
sample of fixed size, but every word is placed by it: in the box that it lies
in, and as a visitor in each box within reach.  A box that turned out larger
than planned takes longer, and misses nothing.

Defined cases: null words and null texts are ignored; repeated rows of one word
add up; words that are too short or too rare have no row and are nobody's form;
an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import saved

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: letters are counted in 32 classes, up to two of each
CLASSES = 32
#: words in a task's box, in a leaf of its tree, and in the sample that plans the boxes
BOX, LEAF, SAMPLE = 1 << 15, 32, 1 << 16
#: compared letters held at once
BLOCK = 1 << 18


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def word_runs(text_column: str = "text") -> Column:
    """All runs of Latin letters in a text, in order."""
    return F.regexp_extract_all(F.coalesce(text_column, F.lit("")), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of each different ``word`` with enough letters and rows."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letters(words: pa.Array) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Each word's letter counts in one number: a bit for the first and one for
    the second letter of each class.  Where the bits of two words differ, so do
    their counts."""
    place = (codes % CLASSES).astype(np.int64) + CLASSES * np.arange(len(codes))[:, None]
    counts = np.bincount(place.ravel(), minlength=len(codes) * CLASSES).reshape(len(codes), CLASSES)
    return np.packbits(np.concatenate([counts > 0, counts > 1], axis=1), axis=1, bitorder="little").view("<u8")[:, 0]


class Node(NamedTuple):
    """A box of letter counts, from the least (``low``) to the most (``high``)
    of each letter: a leaf (its number, the rows in it) or two boxes."""

    low: np.uint64
    high: np.uint64
    number: int
    rows: np.ndarray
    parts: tuple


def grow(counts: np.ndarray, leaf: int, fitted: bool) -> tuple[Node, int]:
    """A k-d tree whose leaves hold about ``leaf`` rows, and how many leaves.
    ``fitted`` boxes end at the outermost of these rows; others fill all space."""
    leaves = 0

    def node(rows: np.ndarray, low: np.uint64, high: np.uint64) -> Node:
        nonlocal leaves
        here = counts[rows]
        if fitted and len(rows):
            low, high = np.bitwise_and.reduce(here), np.bitwise_or.reduce(here)
        if len(rows) > leaf:
            # the letter and count that cut the rows most evenly
            having = np.unpackbits(here.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            cut = int(np.abs(having - len(rows) / 2).argmin())
            if 0 < having[cut] < len(rows):
                bit = np.uint64(1 << cut)
                more = (here & bit) != 0
                parts = node(rows[~more], low, high & ~bit), node(rows[more], low | bit, high)
                return Node(low, high, -1, rows[:0], parts)
        leaves += 1
        return Node(low, high, leaves - 1, rows, ())

    return node(np.arange(len(counts)), np.uint64(0), ~np.uint64(0)), leaves


def reached(node: Node, counts: np.ndarray, radius: int, rows: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that lie within ``radius`` of its
    box, and their distances from it."""
    rows = np.arange(len(counts)) if rows is None else rows
    here = counts[rows]
    away = np.bitwise_count((node.low & ~here) | (here & ~node.high))
    near = away <= radius
    if near.any():
        if not node.parts:
            yield node, rows[near], away[near]
        for part in node.parts:
            yield from reached(part, counts, radius, rows[near])


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of letters in ``a`` and ``b``, whether one edit turns one
    word into the other; ``a`` is as long as ``b`` or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    start = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(1)
    end = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(1)
    return start + end >= b.shape[1]


def near_pairs(homes: np.ndarray, visitors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (visitor, home) of all words one edit apart."""
    home_counts, counts = letter_counts(homes), letter_counts(visitors)
    radius = 2 if homes.shape[1] == visitors.shape[1] else 1
    swap = homes.shape[1] > visitors.shape[1]
    found = [(np.zeros(0, np.int64),) * 2]
    for leaf, rows, _ in reached(grow(home_counts, LEAF, True)[0], counts, radius):
        step = max(1, BLOCK // len(leaf.rows))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            close = np.bitwise_count(counts[part][:, None] ^ home_counts[leaf.rows]) <= radius
            i, j = np.divmod(np.flatnonzero(close), len(leaf.rows))
            i, j = part[i], leaf.rows[j]
            few = max(1, BLOCK // homes.shape[1])
            for k in range(0, len(i), few):
                x, y = i[k : k + few], j[k : k + few]
                right = one_edit_apart(homes[y], visitors[x]) if swap else one_edit_apart(visitors[x], homes[y])
                found.append((x[right], y[right]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def plan_boxes(counted: DataFrame) -> dict[int, Node]:
    """For each word length a tree whose leaves are one task's work each."""
    sizes = {r["length"]: r["count"] for r in counted.groupBy(F.length("word").alias("length")).count().collect()}
    sample = counted.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE).toArrow()["word"].combine_chunks()
    trees = {length: grow(np.zeros(0, np.uint64), 1, False)[0] for length in sizes}
    for length, rows in _by_length(sample):
        boxes = -(-sizes[length] // BOX)
        trees[length] = grow(letter_counts(letters(sample.take(pa.array(rows)))), -(-len(rows) // boxes), False)[0]
    return trees


def near_words(counted: DataFrame) -> DataFrame:
    """For each word that has any: ``n_near``, how many words are one edit
    away, and ``best``, the commonest of them (of equals the first in order of
    code points) with its count."""
    trees = counted.sparkSession.sparkContext.broadcast(plan_boxes(counted))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _by_length(batch.column(0)):
                part = batch.take(pa.array(rows))
                counts = letter_counts(letters(part.column(0)))
                for other in (length - 1, length, length + 1):
                    if other in trees.value:
                        for leaf, near, away in reached(trees.value[other], counts, 2 if other == length else 1):
                            put = part.take(pa.array(near))
                            fixed = [pa.array(np.full(len(near), x, np.int32)) for x in (other, leaf.number)]
                            yield pa.record_batch([*fixed, pa.array((away == 0) & (other == length)), *put.columns], ["length", "box", "home", "word", "n"])

    def search(box: pa.Table) -> pa.Table:
        box = box.sort_by("word").combine_chunks()
        homes = box.filter(box["home"])
        out = [pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "form": pa.array([], pa.string()), "form_n": pa.array([], pa.int64())})]
        if len(homes):
            codes, n = letters(homes["word"].combine_chunks()), homes["n"].to_numpy()
            for _, rows in _by_length(box["word"].combine_chunks()):
                visitors = box["word"].combine_chunks().take(pa.array(rows))
                a, b = near_pairs(codes, letters(visitors))
                order = np.lexsort((b, -n[b], a))  # homes are in order of their words
                who, first, many = np.unique(a[order], return_index=True, return_counts=True)
                best = pa.array(b[order][first])
                out.append(pa.table({"word": visitors.take(pa.array(who)), "n_near": pa.array(many), "form": homes["word"].combine_chunks().take(best), "form_n": homes["n"].combine_chunks().take(best)}))
        return pa.concat_tables(out)

    placed = counted.select("word", "n").mapInArrow(place, "length int, box int, home boolean, word string, n long")
    found = placed.groupBy("length", "box").applyInArrow(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): where following the forms ends.
    Steps double each time, and every form is commoner than its word, so a few
    rounds do."""
    reach = saved(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(reach.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-forms")
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        reach = further.drop("moved")


def spelling_variants(counted: DataFrame, times: int = 2) -> DataFrame:
    """One row per word of ``counted`` (word, n): ``n_near`` words are one edit
    away; ``form`` is the commonest of them if it is ``times`` as common as the
    word itself, ``form_n`` its count, and ``root`` where the forms lead."""
    counted = saved(counted.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    near = counted.join(near_words(counted), "word", "left")
    enough = F.col("form_n") >= times * F.col("n")
    near = saved(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(enough, F.col(c)).alias(c) for c in ("form", "form_n")]), "near-words")
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_spellings(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The spelling variants among the words of all ``documents``."""
    words = documents.select(F.explode(word_runs(text_column)).alias("word"))
    return spelling_variants(count_words(words.select(lower_ascii(F.col("word")).alias("word"))))
