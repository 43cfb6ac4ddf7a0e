"""Substring deduplication by hashing lines and sentences.

Texts are cut into units: lines, and sentences within a line.  Each unit is
normalised to its lower-cased words and hashed.  Digests are grouped over
the whole corpus; the earliest occurrence of a unit, in order of document id
and position, is kept and every later one marked.  Neighbouring marked units
form a passage.  A least number of words can be asked for, so that headings
and licence lines, which recur by nature, stay; it also spares passages that
are cut within their sentences.

Positions are those of the source text, in characters (code points), ends
exclusive.  Units cover a text without gaps, so removal needs no repair.

Defined cases: null and empty texts have no units; a passage repeated within
one document counts as well; repeated rows count as separate documents, in
the order in which they are read; rows without an id come last; other
columns are kept by ``without_passages``; empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import saved
from quarry.llm.hashing import range_hashes, text_bytes, word_ranges, word_table
from quarry.sources.tables import read_table

#: words are runs of letters, digits and all characters from 128 up
LETTERS = word_table(bytes(c for c in range(128) if not chr(c).isalnum()))
END = np.isin(np.arange(256), list(b".!?"))
BLANK = np.isin(np.arange(256), list(b" \t\r\n"))


def units(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For every unit of a text column: its row, its start and end in
    characters, its number of words, and its digest."""
    data, rows = text_bytes(texts)
    symbols = LETTERS[data]
    start, end = word_ranges(symbols, rows)
    words = range_hashes(symbols, start, end)
    cut = data == ord("\n")
    cut[:-1] |= END[data[:-1]] & BLANK[data[1:]]
    # a unit starts after a cut or with its text, and has at least one word
    begin = np.unique(np.concatenate([np.flatnonzero(cut) + 1, rows[:-1]]))
    first = np.searchsorted(start, begin)
    keep = np.append(first[1:], len(start)) > first
    begin, first = begin[keep], first[keep]
    row = np.searchsorted(rows, begin, side="right") - 1
    after = np.append(first[1:], len(start))
    # wordless rests belong to the unit before them, or to the first one
    starts_text = np.append(True, row[1:] != row[:-1])[: len(row)]
    begin = np.where(starts_text, rows[row], begin)
    stop = np.where(np.append(starts_text[1:], True)[: len(row)], rows[row + 1], np.append(begin[1:], 0)[: len(row)])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = chars[rows[row]]
    return row, chars[begin] - base, chars[stop] - base, after - first, range_hashes(words, first, after)


def text_units(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, row, start, end, words, digest) of every unit of every text; row
    numbers tell documents with the same id apart."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = max(1, int(len(batch) * (8 << 20) / max(batch.nbytes, 1)))
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                row, start, end, words, digest = units(part.column(2))
                columns = [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))]
                columns += [pa.array(x.astype(np.int32)) for x in (start, end, words)] + [pa.array(digest.astype(np.int64))]
                yield pa.record_batch(columns, ["id", "row", "start", "end", "words", "digest"])

    rows = documents.select(id_column, F.monotonically_increasing_id().alias("row"), text_column)
    kind = documents.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, row long, start int, end int, words int, digest long")


def repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 20
) -> DataFrame:
    """One row per passage to remove: the document's id and row number,
    ``start``, ``end``, ``n_words``, and ``kept_id``, the document that keeps
    the first unit of it."""
    found = saved(text_units(documents, id_column, text_column), "text-units")
    # both sides of each join are stored: a very common line can then be split over tasks
    counts = saved(found.groupBy("digest").count().where("count > 1").select("digest"), "repeated-digests")
    again = saved(found.join(counts, "digest"), "repeated-units")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "start")
    first = saved(again.groupBy("digest").agg(F.min(place).alias("kept")), "kept-units")
    later = again.join(first, "digest").where((F.col("row") != F.col("kept.row")) | (F.col("start") != F.col("kept.start")))

    order = Window.partitionBy("row").orderBy("start")
    opens = (F.col("start") != F.lag("end", 1, -1).over(order)).cast("int")
    runs = later.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
    passages = runs.groupBy("row", "run").agg(
        F.first("id").alias(id_column),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("words").alias("n_words"),
        F.min_by("kept.id", "start").alias("kept_id"),
    )
    return passages.where(F.col("n_words") >= least_words).select(id_column, "row", "start", "end", "n_words", "kept_id")


def cut_text(text: str, passages: str):
    """A text column without its ``passages`` (start, end), in any order."""
    ordered = F.array_sort(passages)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def skip(s, p):
        piece = F.substring(F.col(text), s["at"] + 1, p["start"] - s["at"])
        return F.struct(p["end"].alias("at"), F.concat(s["kept"], F.array(piece)).alias("kept"))

    rest = lambda s: F.concat(F.array_join(s["kept"], ""), F.substring(F.col(text), s["at"] + 1, F.length(text)))
    return F.when(F.size(passages) > 0, F.aggregate(ordered, state, skip, rest)).otherwise(F.col(text))


def without_passages(documents: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with the ``passages`` found in them cut out.  Ids must
    be unique here."""
    spans = passages.groupBy(F.col(id_column).alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("_cut"))
    joined = documents.join(spans, F.col(id_column) == F.col("_id"), "left")
    return joined.withColumn(text_column, cut_text(text_column, "_cut")).select(documents.columns)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages, however short, that an earlier text has already."""
    return repeated_passages(read_table(spark, data_dir, "documents", "doc_id", "text"), least_words=1).drop("row")
