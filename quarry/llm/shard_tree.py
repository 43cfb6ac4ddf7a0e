"""Sharding by a hierarchical weighted hash tree.

A document descends from region to rack to shard.  At each level every child
draws a number from the document's id and the child's name, scaled by the
child's weight, and the lowest draw wins.  The tree and the id alone decide,
so no table of placements is kept.  If a weight changes, documents move only
into or out of the subtree that it belongs to.

All steps are column functions; the tree is a literal.

Defined cases: a null id is an id like any other, so such documents share a
shard; repeated ids share their shard too; a null text has no bytes; empty
tables give no rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.numbering import numbered_within
from quarry.sources.tables import read_table


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def regular_tree(shards: int, per_rack: int = 4, per_region: int = 8) -> list[Shard]:
    """Equal shards, filling racks and regions in order.  Once all regions
    are full, one more shard opens a region, and so takes documents only
    into itself."""
    return [Shard(f"region{i // per_region}", f"rack{i // per_rack}", i) for i in range(shards)]


def _lowest_draw(id_column: Column, children: dict[str, float]) -> Column:
    """The child that wins: exponential draws, of which a child has the
    lowest with a probability in proportion to its weight."""
    names = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight")) for name, w in children.items()])

    def draw(child: Column) -> Column:
        # 52 bits of the hash as a number above 0 and below 1
        uniform = (F.shiftrightunsigned(F.xxhash64(id_column, child["name"]), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(names, draw))["name"]


def _pick(level: Column, options: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for name, column in options.items():
        chosen = F.when(level == name, column).otherwise(chosen)
    return chosen


def with_shard(rows: DataFrame, id_column: str, tree: list[Shard], name: str = "shard") -> DataFrame:
    """``rows`` with the number of the shard that ``tree`` gives their id."""
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[str, dict[str, float]] = {}
    for s in tree:
        regions[s.region] = regions.get(s.region, 0) + s.weight
        racks.setdefault(s.region, {})[s.rack] = racks.get(s.region, {}).get(s.rack, 0) + s.weight
        shards.setdefault(s.rack, {})[str(s.shard)] = s.weight
    key = F.col(id_column)
    placed = rows.withColumn("_region", _lowest_draw(key, regions))
    placed = placed.withColumn("_rack", _pick(F.col("_region"), {r: _lowest_draw(key, c) for r, c in racks.items()}))
    shard = _pick(F.col("_rack"), {r: _lowest_draw(key, c) for r, c in shards.items()})
    return placed.withColumn(name, shard.cast("int")).drop("_region", "_rack")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, its place there, its size and check sum, and
    the shard that it would have if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    rows = with_shard(rows, "doc_id", regular_tree(shards))
    rows = with_shard(rows, "doc_id", regular_tree(shards + 1), "grown_shard")
    return numbered_within(rows, "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
