"""Near-duplicate documents: an exact Jaccard join on word shingles.

Every document becomes its set of word shingles.  Documents with equal sets
form one class at once; classes are then joined by token-combination
prefixes:

1. One pass counts all shingles of all documents into a table of fixed size
   (hash cells), which orders shingles from rare to frequent.
2. Two sets of the wanted similarity share so many shingles that the first
   few of each, in that order, must meet.  Rare shingles are indexed singly.
   A frequent one says little, so frequent shingles are dealt to classes and
   indexed in pairs within a class; the prefix is one longer for each class
   met.  Larger sets have more classes, which keeps the number of pairs in
   proportion to the set; sets of a few shingles, which may have no pair in
   common, have none and index all singly.  A set is indexed with the classes
   of every size that a similar set can have, so no two sizes miss each other.
3. Candidates from common index entries are first held against a small
   bitmap of each set, which tells the least number of shingles that two sets
   differ in.  It drops most unlike pairs and no others; the rest are
   verified on the whole sets.

A large group of near copies shares its index entries, and pairing all of
it would grow with its square.  So each entry first offers its members one
partner only, the one with the fewest rare shingles.  What that links is one
component; then only members still outside their partner's component meet
the rest.  A link between two texts is thus either checked or already
implied, and the components are exact.

Defined cases: a null text or one without words has an empty set and links
with nothing (its component is its own id); repeated rows share their class;
rows without an id take part, and a component's id is its smallest non-null
id; other columns are ignored; an empty table gives an empty result.  Classes
are told apart by 64-bit hashes of their sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, saved
from quarry.llm.hashing import mix, shingle_sets
from quarry.sources.tables import read_table

CELL_BITS = 22
SLICES = 64
#: how many classes the frequent shingles of a set can have
CLASSES = [2 * 4**i for i in range(16)]
#: 64-bit words of a set's bitmap
BITMAP = ["bits0", "bits1", "bits2", "bits3"]


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _batches(texts: pa.Array, limit: int = 2 << 20) -> Iterator[pa.Array]:
    """Slices of a text column with about ``limit`` bytes each."""
    size = max(1, int(len(texts) * limit / max(texts.nbytes, 1)))
    for at in range(0, len(texts), size):
        yield texts.slice(at, size)


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a shingle of each hash cell, over all texts.

    Tasks add up their own table of 2^22 cells; tables are summed slice by
    slice in two steps, so no task receives those of all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, dtype=np.uint32)
        for batch in batches:
            for part in _batches(batch.column(0)):
                found = list(shingle_sets(part, width))
                if found:
                    np.add.at(cells, _cells(np.concatenate(found)), np.uint32(1))
        if cells.any():
            task = TaskContext.get().partitionId()
            packed = [zlib.compress(x.tobytes(), 1) for x in np.split(cells, SLICES)]
            yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([task % 1021] * SLICES, pa.int32()), pa.array(packed, pa.binary())], ["slice", "task", "cells"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << CELL_BITS) // SLICES, dtype=np.uint64)
        for packed in rows["cells"]:
            total += np.frombuffer(zlib.decompress(packed), np.uint32)
        total = np.minimum(total, 0xFFFFFFFF).astype(np.uint32)
        return pd.DataFrame({"slice": rows["slice"][:1], "task": rows["task"][:1], "cells": [zlib.compress(total.tobytes(), 1)]})

    schema = "slice int, task int, cells binary"
    tables = texts.mapInArrow(count, schema)
    tables = tables.groupBy("slice", "task").applyInPandas(add, schema)
    out = np.zeros((SLICES, (1 << CELL_BITS) // SLICES), dtype=np.uint32)
    for row in tables.groupBy("slice").applyInPandas(add, schema).toLocalIterator():
        out[row["slice"]] = np.frombuffer(zlib.decompress(row["cells"]), np.uint32)
    return out.reshape(-1)


def frequency_levels(cells: np.ndarray) -> tuple[np.ndarray, int]:
    """Each cell's frequency on a logarithmic scale of one byte, and the
    level from which shingles count as frequent: eight documents more than
    chance may put into a cell."""
    mean = cells.mean()
    level = lambda x: np.minimum(255, np.round(8 * np.log2(1.0 + x))).astype(np.uint8)
    # slice by slice, to spare the driver a large table of floats
    return np.concatenate([level(x) for x in np.split(cells, SLICES)]), int(level(mean + 4 * mean**0.5 + 8))


def class_counts(n: int, percent: int) -> list[int]:
    """The numbers of classes by which a set of ``n`` shingles is indexed:
    those of every size that a similar set can have; 0 stands for none."""

    def classes(size: int) -> int:
        # fewer than similar sets share, and about as many as they may differ in
        most = min(percent * size - 1, 2 * (100 - percent) * size) // 100
        return max((c for c in CLASSES if c <= most), default=0)

    least, most = classes(-(-percent * n // 100)), classes(100 * n // percent)
    return [c for c in [0, *CLASSES] if least <= c <= most]


def _class_pairs(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places i < j of every two equal numbers in ``kind``."""
    order = np.argsort(kind, kind="stable")
    first, second = [order[:0]], [order[:0]]
    for gap in range(1, len(order)):
        same = kind[order[gap:]] == kind[order[:-gap]]
        if not same.any():
            break
        first.append(order[:-gap][same])
        second.append(order[gap:][same])
    return np.concatenate(first), np.concatenate(second)


def index_entries(shingles: np.ndarray, levels: np.ndarray, frequent: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of one set (odd numbers are pairs), and for each how
    many shingles another set surely lacks if this is their first in common."""
    n = len(shingles)
    needed = n - -(-percent * n // 100) + 1  # one more than may be missing
    counts = class_counts(n, percent)
    key = (levels[_cells(shingles)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
    longest = needed + counts[-1]
    key = np.sort(np.partition(key, longest)[:longest] if longest < n else key)
    rare = int(np.searchsorted(key, np.uint64(frequent) << np.uint64(56)))
    singles = needed if rare >= needed or 0 in counts else rare
    entries = [mix(key[:singles]) << np.uint64(1)]
    places = [np.arange(len(entries[0]))]
    often = key[rare:]
    for count in counts if rare < needed else []:
        if count:
            kind = often % np.uint64(count)
            opens = np.zeros(len(often), dtype=np.int64)
            opens[np.unique(kind, return_index=True)[1]] = 1
            # a class's first shingle pairs with none, so it does not count
            enough = np.searchsorted(np.cumsum(1 - opens), needed - rare) + 1
            a, b = _class_pairs(kind[:enough])
            pair = mix(often[a]) * np.uint64(3) + often[b] + np.uint64(count)
            entries.append(mix(pair) << np.uint64(1) | np.uint64(1))
            # one common shingle of each class met may stand before a pair
            places.append(a + rare - (np.cumsum(opens) - opens)[a])
    return np.concatenate(entries), np.concatenate(places)


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True))[0].astype(np.int64))


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each of 256 shares of all shingles, whether the set holds an odd
    number of them.  Two sets differ in a shingle at least for every bit that
    their bitmaps differ in."""
    size = 64 * len(BITMAP)
    odd = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _indexed(rows: DataFrame, width: int, percent: int, levels, frequent: int) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(levels.value, np.uint8)
        seen = set()  # copies within a task are indexed once
        for batch in batches:
            at = 0
            for part in _batches(batch.column(1)):
                sizes, keys, bitmaps, entries, places = [], [], [], [], []
                for s in shingle_sets(part, width):
                    key = _set_key(s) if len(s) else None
                    sizes.append(len(s))
                    keys.append(key)
                    bitmaps.append(parity_bitmap(s))
                    e, p = (s[:0], s[:0]) if not len(s) or key in seen else index_entries(s, table, frequent, percent)
                    seen.add(key)
                    entries.append(e.astype(np.int64))
                    places.append(p.astype(np.int32))
                columns = [
                    batch.column(0).slice(at, len(part)),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    *[pa.array(bits) for bits in np.reshape(bitmaps, (-1, len(BITMAP))).astype(np.int64).T.copy()],
                    pa.array(entries, pa.list_(pa.int64())),
                    pa.array(places, pa.list_(pa.int32())),
                ]
                at += len(part)
                yield pa.record_batch(columns, ["id", "n", "key", *BITMAP, "entries", "places"])

    kind = rows.schema[0].dataType.simpleString()
    bits = ", ".join(f"{b} long" for b in BITMAP)
    return rows.mapInArrow(index, f"id {kind}, n long, key long, {bits}, entries array<long>, places array<int>")


def _wanted_sets(rows: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """(key, shingles) of the sets that ``pairs`` name.  A bitmap of fixed
    size lets most other sets go where they are made; a join drops the rest."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    bit = F.shiftrightunsigned("key", 64 - 26) + 1
    bitmap = np.zeros((1 << 26) // 8, dtype=np.uint8)
    blocks = wanted.groupBy(F.bitmap_bucket_number(bit).alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    for row in blocks.toLocalIterator():
        at = (row["n"] - 1) * 4096
        bitmap[at : at + 4096] = np.frombuffer(row["bits"], np.uint8)
    bits = rows.sparkSession.sparkContext.broadcast(zlib.compress(bitmap.tobytes(), 1))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(zlib.decompress(bits.value), np.uint8)
        for batch in batches:
            for part in _batches(batch.column(1)):
                keys, sets = [], []
                for s in shingle_sets(part, width):
                    key = _set_key(s) if len(s) else 0
                    at = (key & 0xFFFFFFFFFFFFFFFF) >> 38
                    if len(s) and known[at >> 3] >> (at & 7) & 1:
                        keys.append(key)
                        sets.append(s.astype(np.int64))
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])

    sets = rows.mapInArrow(collect, "key long, shingles array<long>")
    return sets.join(wanted, "key", "left_semi").groupBy("key").agg(F.first("shingles").alias("shingles"))


def _verified(rows: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of set keys (a, b) whose sets reach the similarity."""
    sets = saved(_wanted_sets(rows, pairs, width), "shingle-sets")
    common = F.size(F.array_intersect("x", "y"))
    return saved(
        pairs.join(sets.toDF("a", "x"), "a")
        .join(sets.toDF("b", "y"), "b")
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common))
        .select("a", "b"),
        "near-duplicate-links",
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (distinct runs of
    ``width`` words) and ``component_id``, the smallest id that links reach.
    Two documents link when their shingle sets have a Jaccard similarity of
    ``percent`` / 100 or more."""
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    levels, frequent = frequency_levels(shingle_frequencies(rows.select("text"), width))
    table = spark.sparkContext.broadcast(levels.tobytes())
    indexed = saved(_indexed(rows, width, percent, table, frequent), "shingle-index")

    entries = indexed.select("key", "n", F.explode(F.arrays_zip("entries", "places")).alias("e")).select(
        F.col("e.entries").alias("entry"), "key", F.col("n").cast("int").alias("n"), F.col("e.places").alias("place")
    )
    repeated = entries.groupBy("entry").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    shared = saved(entries.join(repeated.select("entry"), "entry").distinct(), "shared-entries")
    partners = shared.groupBy("entry").agg(F.min(F.struct("place", "key", "n")).alias("p"))
    partners = partners.select("entry", F.col("p.key").alias("partner"), F.col("p.n").alias("pn"), F.col("p.place").alias("pplace"))
    shared = shared.join(partners, "entry")

    def reachable(n1: str, place1: str, n2: str, place2: str):
        # the most that two sets can have in common if this is their first
        # common shingle, against what the similarity needs
        most = F.least(F.col(n1) - F.col(place1), F.col(n2) - F.col(place2))
        return (100 + percent) * most >= percent * (F.col(n1) + F.col(n2))

    def pairs(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    bitmaps = indexed.where("key is not null").select("key", F.col("n").alias("size"), *BITMAP).distinct()

    def renamed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select([F.col(c).alias(prefix + c) for c in df.columns])

    def alike(a: str, b: str):
        # the most that two sets can have in common by their bitmaps
        differ = sum(F.bit_count(F.col(a + c).bitwiseXOR(F.col(b + c))) for c in BITMAP)
        both = F.col(a + "size") + F.col(b + "size")
        return (100 + percent) * (both - differ) >= 2 * percent * both

    first = pairs(shared.where("key <> partner").where(reachable("n", "place", "pn", "pplace")), "key", "partner")
    first = first.join(renamed(bitmaps, "a_"), F.col("a") == F.col("a_key")).join(renamed(bitmaps, "b_"), F.col("b") == F.col("b_key"))
    first = saved(first.where(alike("a_", "b_")).select("a", "b"), "candidates")
    links = _verified(rows, first, width, percent)
    roots = connected_components(links)

    placed = (
        shared.join(roots.toDF("key", "root"), "key", "left")
        .join(roots.toDF("partner", "proot"), "partner", "left")
        .select("entry", "key", "n", "place", F.coalesce("root", "key").alias("root"), F.coalesce("proot", "partner").alias("proot"))
    )
    # only entries with members of several components are of interest now
    mixed = placed.where("root <> proot").select("entry").distinct()
    members = saved(placed.join(mixed, "entry").join(bitmaps, "key"), "mixed-entries")
    outside = renamed(members.where("root <> proot"), "o_")
    second = outside.join(renamed(members, "m_"), F.col("o_entry") == F.col("m_entry")).where("o_root <> m_root")
    second = second.where(reachable("m_n", "m_place", "o_n", "o_place") & alike("o_", "m_"))
    second = saved(pairs(second, "m_key", "o_key").join(first, ["a", "b"], "left_anti"), "candidates")
    if not second.isEmpty():
        roots = connected_components(links.union(_verified(rows, second, width, percent)))

    classes = indexed.where("key is not null").groupBy("key").agg(F.min("id").alias("low"))
    classes = classes.join(roots.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    lowest = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    classes = classes.join(lowest, "root").select("key", "component_id")
    return indexed.join(classes, "key", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word shingles, a
    Jaccard similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"), width=4, percent=85)
