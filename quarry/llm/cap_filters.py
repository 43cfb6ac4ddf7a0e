"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if it lies in the cap around it.
Vectors with a small angle between them share most caps, others hardly any.
The directions form a product code: each half of the (randomly rotated)
space has a list of random unit vectors, and every pair of them is one
direction.  Scores of the two halves add up, so all filters that a vector
passes are listed without trying each direction.

Vectors meet others that pass the same filter and are compared in double
precision.  A pair is counted at the first filter that both pass.  A filter
with many vectors is split into tiles, so that no task holds all of them,
and a tile reports sums and a spanning set of links rather than all pairs.

The filters are random, so a pair at exactly the wanted cosine is missed now
and then (see the tests for the recall); pairs above it are missed less.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
numbers link with nothing, and so do vectors of another length than most;
repeated vectors link with each other; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, saved
from quarry.sources.tables import read_table

#: independent codes, and random vectors in each half of one
CODES, CODEWORDS = 2, 1024
#: how far from the centre of the sphere a cap begins, in standard deviations
CAP = 3.85
#: vectors that one task compares with each other
TILE = 2000


class CapFilters:
    """The filters for unit vectors of one length; the same in every task."""

    def __init__(self, size: int, codes: int = CODES, codewords: int = CODEWORDS, cap: float = CAP):
        rng = np.random.default_rng(5)
        self.half, self.codewords, self.least = (size + 1) // 2, codewords, cap * (2 / size) ** 0.5
        self.codes = []
        for _ in range(codes):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            halves = rng.normal(size=(self.half, codewords)), rng.normal(size=(size - self.half, codewords))
            left, right = (h / np.maximum(np.linalg.norm(h, axis=0), 1e-9) for h in halves)
            self.codes.append((turn[:, : self.half] @ left, turn[:, self.half :] @ right))

    def passed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each vector, the numbers of all filters that it passes."""
        found: list[list] = [[] for _ in vectors]
        for number, (left, right) in enumerate(self.codes):
            for out, x, y in zip(found, vectors @ left, vectors @ right):
                i, j = np.flatnonzero(x >= self.least - y.max()), np.flatnonzero(y >= self.least - x.max())
                p, q = np.nonzero(x[i][:, None] + y[j] >= self.least)
                out.append((number * self.codewords + i[p]) * self.codewords + j[q])
        return [np.sort(np.concatenate(x)).astype("<i4") for x in found]


def _decoded(vectors: DataFrame, size: int) -> DataFrame:
    """(id, key, vector, filters): a digest of each usable vector, and what
    comparing it needs, as bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caps = CapFilters(size)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = [np.array(v if v is not None and len(v) == size else [np.nan], dtype="<f8") + 0.0 for v in part.column(1).to_pylist()]
                good = [len(v) == size and bool(np.isfinite(v).all()) and bool(v.any()) for v in rows]
                unit = np.array([v / np.linalg.norm(v / abs(v).max()) / abs(v).max() for v, g in zip(rows, good) if g]).reshape(-1, size)
                filters = iter(caps.passed(unit))
                keys = [hashlib.blake2b(v.tobytes(), digest_size=16).digest() if g else None for v, g in zip(rows, good)]
                columns = [part.column(0), pa.array(keys, pa.binary())]
                columns.append(pa.array([v.astype(kind).tobytes() if g else None for v, g in zip(rows, good)], pa.binary()))
                columns.append(pa.array([next(filters).tobytes() if g else None for g in good], pa.binary()))
                yield pa.record_batch(columns, ["id", "key", "vector", "filters"])

    kind = "<f4" if vectors.schema[1].dataType.elementType.simpleString() == "float" else "<f8"
    return vectors.mapInArrow(decode, f"id {vectors.schema[0].dataType.simpleString()}, key binary, vector binary, filters binary")


def _first_common(filters: list[np.ndarray], i: np.ndarray, j: np.ndarray, number: int) -> np.ndarray:
    """Which pairs (i, j) have ``number`` as their lowest common filter."""
    before = [f[: np.searchsorted(f, number)] for f in filters]
    wide = max(map(len, before), default=0)
    if not wide or not len(i):
        return np.ones(len(i), dtype=bool)
    table = np.full((len(before), wide), -1, dtype=np.int32)
    for row, f in zip(table, before):
        row[: len(f)] = f
    out = []
    for at in range(0, len(i), 5000):
        x, y = table[i[at : at + 5000]], table[j[at : at + 5000]]
        out.append(~((x[:, :, None] == y[:, None, :]) & (x >= 0)[:, :, None]).any(axis=(1, 2)))
    return np.concatenate(out)


def _compare(cosine: float, kind: str):
    """A function that compares the vectors of a group, filter by filter."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("filter")
        number, chunk = group["filter"].to_numpy(), group["chunk"].to_numpy()
        across = group["a"][0].as_py() != group["b"][0].as_py()
        vectors = np.frombuffer(b"".join(group["vector"].to_pylist()), kind).reshape(len(group), -1).astype(np.float64)
        vectors /= abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        filters = [np.frombuffer(f, "<i4") for f in group["filters"].to_pylist()]
        copies, links = group["copies"].to_numpy(), np.zeros(len(group), dtype=np.int64)
        root = np.arange(len(group))
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            i, j = np.nonzero(np.triu(vectors[a:b] @ vectors[a:b].T >= cosine, 1))
            if across:
                keep = chunk[a:b][i] != chunk[a:b][j]
                i, j = i[keep], j[keep]
            keep = _first_common(filters[a:b], i, j, int(number[a]))
            i, j = i[keep] + a, j[keep] + a
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            while len(i):  # the lowest row that links reach here
                low = np.minimum(root[i], root[j])
                if (root[i] == low).all() and (root[j] == low).all():
                    break
                np.minimum.at(root, i, low)
                np.minimum.at(root, j, low)
        some = np.flatnonzero(links)
        keys = group["key"].combine_chunks()
        return pa.table([keys.take(pa.array(some)), pa.array(links[some]), keys.take(pa.array(root[some]))], ["key", "links", "root"])

    return compare


def similar_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with at least
    ``cosine``) and ``component_id``, the smallest id that links reach."""
    rows = vectors.select(id_column, vector_column)
    size = rows.groupBy(F.size(vector_column).alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    decoded = saved(_decoded(rows, size["n"] if size else 1), "cap-filters")
    different = saved(
        decoded.where("key is not null").groupBy("key").agg(
            F.min("id").alias("low"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("filters").alias("filters")
        ),
        "different-vectors",
    )

    @F.arrow_udf("array<int>")
    def numbers(filters: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(f.as_py(), "<i4") for f in filters], pa.list_(pa.int32()))

    passed = saved(different.select("key", F.explode(numbers("filters")).alias("filter")), "passed-filters")
    sizes = passed.groupBy("filter").count().where("count > 1")
    groups = 1 + (sizes.agg(F.sum("count")).first()[0] or 0) // TILE
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    placed = (
        passed.join(sizes, "filter")
        .withColumn("chunk", F.pmod(F.hash("key"), tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select(
            "key",
            "filter",
            "chunk",
            F.least("chunk", "other").alias("a"),
            F.greatest("chunk", "other").alias("b"),
            # small filters share a group, large ones have several of their own
            F.when(tiles > 1, F.col("filter").cast("long")).otherwise(-1 - F.pmod(F.hash("filter"), F.lit(groups))).alias("group"),
        )
    )
    kind = "<f4" if rows.schema[1].dataType.elementType.simpleString() == "float" else "<f8"
    found = placed.join(different.drop("low"), "key").groupBy("group", "a", "b").applyInArrow(
        _compare(cosine, kind), "key binary, links long, root binary"
    )
    found = saved(found, "vector-links")

    roots = connected_components(found.select("key", "root")).toDF("key", "top")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    classes = different.select("key", "low", "copies").join(links, "key", "left").join(roots, "key", "left")
    classes = classes.withColumn("top", F.coalesce("top", "key"))
    lowest = classes.groupBy("top").agg(F.min("low").alias("component_id"))
    classes = classes.join(lowest, "top").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return decoded.join(classes, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more;
    one vector of each component is kept."""
    found = similar_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
