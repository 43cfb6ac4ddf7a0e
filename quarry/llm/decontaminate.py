"""Benchmark decontamination: which words of a corpus occur in test items.

Every item gives windows of consecutive words; a shorter item is one window.
Documents are searched for all windows at once with Wu-Manber tables over
words.  The last two words of the current position form a block.  A block
that no window contains lets the search skip almost a whole window length;
one that ends a window selects that window's bucket, whose members are then
compared word by word.

Items are sent to the tasks in blocks of bounded size, and each block is
searched for in all documents, so a test collection of any size works.

Defined cases: a null or empty text has no words, an item without words no
windows; items with equal text are all reported, and those without an id
count for the hits only; repeated documents are reported once per row; other columns are kept, except those that the result
adds anew; empty tables work.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import saved
from quarry.sources.tables import read_table

#: bytes to words: A-Z lower-cased; digits, letters and all bytes from 128 up
#: are word characters, the rest separates
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Wu-Manber tables for windows that all have ``size`` words."""

    def __init__(self, size: int, windows: dict[tuple[bytes, ...], tuple[str, ...]]):
        self.size, self.block = size, min(2, size)
        self.skip = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for at in range(self.skip):
                block = window[at : at + self.block]
                self.shift[block] = min(self.shift.get(block, self.skip), self.skip - 1 - at)
            self.buckets[window[-self.block :]][window[: self.block]].append((window, items))
        self.buckets = {k: dict(v) for k, v in self.buckets.items()}

    def find(self, text: list[bytes]) -> Iterator[tuple[int, tuple[str, ...]]]:
        """Start and items of every occurrence."""
        at, end, block = self.size - self.block, len(text) - self.block, self.block
        shift, skip = self.shift.get, self.skip
        while at <= end:
            last = tuple(text[at : at + block])
            step = shift(last, skip)
            if step:
                at += step
                continue
            start = at + block - self.size
            for window, items in self.buckets[last].get(tuple(text[start : start + block]), ()):
                if tuple(text[start : start + self.size]) == window:
                    yield start, items
            at += 1


def window_searches(items: list[tuple[str, str]], size: int) -> list[WindowSearch]:
    """One search per window length: ``size``, and each shorter item's own."""
    found: dict = defaultdict(lambda: defaultdict(dict))
    for name, text in items:
        w = words(text)
        for at in range(max(1, len(w) - size + 1) if w else 0):
            window = tuple(w[at : at + size])
            found[len(window)][window][name] = None
    return [WindowSearch(n, {w: tuple(names) for w, names in x.items()}) for n, x in sorted(found.items())]


def _item_blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for name, text in items.toLocalIterator():
        if size >= limit:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text)
    yield block


HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def _scanner(items: Broadcast, window: int):
    """A function that searches texts for the windows of ``items`` and adds
    what it finds to earlier hits."""

    def scan(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = window_searches(items.value, window)
        for text, earlier in texts:
            yield _hits(searches, text, earlier)

    return scan


def _hits(searches: list[WindowSearch], text: pa.Array, earlier: pa.Array) -> pa.Array:
    rows = []
    for t, known in zip(text, earlier.to_pylist()):
        w = words(t.as_py())
        inside, names = bytearray(len(w)), set()
        if known:
            names.update(known["items"])
            for h in known["hits"]:
                inside[h["start"] : h["end"]] = b"\x01" * (h["end"] - h["start"])
        for search in searches:
            for start, found in search.find(w):
                inside[start : start + search.size] = b"\x01" * search.size
                names.update(found)
        hits, at = [], inside.find(1)
        while at >= 0:
            end = inside.find(0, at)
            end = len(w) if end < 0 else end
            hits.append({"start": at, "end": end})
            at = inside.find(1, end)
        rows.append({"n_words": len(w), "hits": hits, "items": sorted(names - {None})})
    return pa.array(rows, HITS)


def benchmark_hits(
    documents: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_chars: int = 16 << 20,
) -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` (the [start, end) word ranges
    that lie inside occurring windows, merged and in order) and ``items``
    (ids, as strings in string order, of the items that occur).

    Items beyond ``block_chars`` characters make a further block, and each
    block but the last one writes its result to shared storage."""
    spark = documents.sparkSession
    kind = "struct<n_words:long, hits:array<struct<start:int, end:int>>, items:array<string>>"
    result = documents.drop("n_words", "hits", "items").withColumn("_found", F.lit(None).cast(kind))
    named = items.select(F.col(item_id).cast("string"), item_text).where(F.col(item_text).isNotNull())
    for number, block in enumerate(_item_blocks(named, block_chars)):
        scan = F.arrow_udf(_scanner(spark.sparkContext.broadcast(block), window), kind)
        result = saved(result, "benchmark-hits") if number else result
        result = result.withColumn("_found", scan(text_column, "_found"))
    return result.select("*", "_found.*").drop("_found")


def contaminated(one_in: int = 20):
    """Whether at least one word in ``one_in`` lies inside a test item."""
    hit = hit_words()
    return (hit > 0) & (one_in * hit >= F.col("n_words"))


def hit_words():
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, over 13-word
    windows; a document counts as contaminated from a twentieth on."""
    found = benchmark_hits(
        read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "hits",
    )
