"""The nearest places on the globe to each of many points, exactly.

Places are dealt into blocks of neighbours, about as many blocks as places in
one.  A point first looks for its k nearest places in one block close by, and
then only in those other blocks that reach closer than the farthest of these.
So a point far from all places visits few blocks too, and the rows moved grow
with the points alone.  Blocks are bounded by boxes around the unit sphere:
neither the date line nor the poles need a rule of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.scratch import saved

EARTH_KM = 6371.0
SMALLEST_BLOCK = 256
POINTS_AT_ONCE = 100_000
DISTANCES_AT_ONCE = 1_000_000
# squared chords of the unit sphere that differ by less are compared by distance_km
ROUNDING = 1e-13


def on_globe() -> Column:
    """Whether ``latitude`` and ``longitude`` name a place."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    up = F.sin(F.radians(lat2 - lat1) / 2)
    along = F.sin(F.radians(lon2 - lon1) / 2)
    part = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along * along
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(part)))


def _in_blocks(places: DataFrame, k: int) -> DataFrame:
    """``places`` with the number of their ``_block``: bands of latitude, each
    cut along its longitudes."""
    total = places.count()
    size = max(SMALLEST_BLOCK, 4 * k, isqrt(total))
    if total > size:
        bands = QuantileDiscretizer(numBuckets=1 + isqrt(total // size), inputCol="latitude", outputCol="_band")
        places = bands.fit(places).transform(places)
    else:
        places = places.withColumn("_band", F.lit(0.0))
    nth = F.row_number().over(Window.partitionBy("_band").orderBy("longitude")) - 1
    block = F.col("_band").cast("long") * (1 << 32) + F.floor(nth / size)
    return saved(places.withColumn("_block", block).drop("_band"), "place-blocks")


def _boxes(places: DataFrame) -> tuple[np.ndarray, ...]:
    """Number, size, lowest and highest corner of each block."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    sides = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    rows = places.groupBy("_block").agg(F.count(F.lit(1)), *map(F.min, sides), *map(F.max, sides)).collect()
    numbers = np.array([r[0] for r in rows], dtype=np.int64)
    corners = np.array([r[2:] for r in rows], dtype=float).reshape(-1, 6)
    return numbers, np.array([r[1] for r in rows]), corners[:, :3], corners[:, 3:]


def _on_sphere(rows: pa.Table | pa.RecordBatch, latitude: str, longitude: str) -> np.ndarray:
    lat, lon = (np.radians(np.asarray(rows.column(c), dtype=float)) for c in (latitude, longitude))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _search(visits: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """For each row of ``visits``, the places of its ``_block`` that may be among
    the k nearest: none farther than ``_reach``, a squared chord, which shrinks
    to the k-th of them.  ``_first`` marks one row of each visit."""
    # a block that very many points visit is searched in several parts
    parts = visits.groupBy("_block").agg(F.ceil(F.count(F.lit(1)) / POINTS_AT_ONCE).cast("int").alias("_parts"))
    parts = F.broadcast(saved(parts, "block-visits"))
    part = F.expr("cast(pmod(xxhash64(_lat, _lon, _id), _parts) as int)")
    left = visits.join(parts, "_block").withColumn("_part", part).drop("_parts")
    right = places.join(parts, "_block").withColumn("_part", F.explode(F.expr("sequence(0, _parts - 1)"))).drop("_parts")
    taken = [c for c in places.columns if c != "_block"]
    asked = visits.columns

    def nearest(points: pa.Table, block: pa.Table) -> pa.Table:
        p, q = _on_sphere(points, "_lat", "_lon"), _on_sphere(block, "latitude", "longitude")
        reach = points.column("_reach").to_numpy().copy()
        step = max(1, DISTANCES_AT_ONCE // max(1, len(q)))
        of, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start in range(0, len(p), step):
            apart = 2 - 2 * (p[start : start + step] @ q.T)
            limit = reach[start : start + step]
            if len(q) >= k:
                np.minimum(limit, np.partition(apart, k - 1, axis=1)[:, k - 1], out=limit)
            row, place = np.nonzero(apart <= limit[:, None] + ROUNDING)
            of.append(row + start)
            found.append(place)
        of, found = np.concatenate(of), np.concatenate(found)
        columns = {c: points.column(c).take(pa.array(of)) for c in asked} | {"_reach": pa.array(reach[of])}
        columns |= {c: block.column(c).take(pa.array(found)) for c in taken}
        return pa.table(columns | {"_first": pa.array(np.diff(of, prepend=-1) != 0)})

    schema = StructType([*visits.schema, *places.select(*taken).schema]).add("_first", "boolean")
    keys = ("_block", "_part")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(nearest, schema)


def nearest_places(points: DataFrame, places: DataFrame, point_id: str, place_id: str, k: int = 3) -> DataFrame:
    """One row per point and each of its ``k`` nearest places (all, if there
    are fewer), with all columns of ``places`` but the coordinates, ``rank``
    from 1 and ``distance_km``; ties go to the smaller ``place_id``.

    Both inputs have ``latitude`` and ``longitude`` in degrees; rows without a
    position on the globe are left out.  Point ids must be unique."""
    kept = [c for c in places.columns if c not in ("latitude", "longitude")]
    # of places at one spot, no more than k can be wanted
    spot = Window.partitionBy("latitude", "longitude").orderBy(place_id)
    places = places.where(on_globe()).withColumn("_nth", F.row_number().over(spot)).where(F.col("_nth") <= k).drop("_nth")
    places = _in_blocks(saved(places, "places"), k)
    numbers, sizes, low, high = _boxes(places)

    def close_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each point with the block whose middle is nearest, of those with k places."""
        for batch in batches:
            p = _on_sphere(batch, "_lat", "_lon")
            if len(p) and len(numbers):
                middle = (low + high) / 2
                apart = (middle**2).sum(axis=1) - 2 * (p @ middle.T) + np.where(sizes < k, 8.0, 0.0)
                block = numbers[apart.argmin(axis=1)]
                yield pa.record_batch([*batch.columns, pa.array(block), pa.array(np.full(len(p), 4.0))], names=asked)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each point with every further block that comes within its reach."""
        step = max(1, DISTANCES_AT_ONCE // max(1, len(numbers)))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                p = _on_sphere(batch, "_lat", "_lon")
                gaps = [np.maximum(np.maximum(low[:, i] - p[:, i, None], p[:, i, None] - high[:, i]), 0) for i in range(3)]
                near = sum(gap * gap for gap in gaps) <= batch.column("_reach").to_numpy()[:, None] + ROUNDING
                row, block = np.nonzero(near & (batch.column("_block").to_numpy()[:, None] != numbers))
                rows = batch.take(pa.array(row))
                yield pa.record_batch([*rows.columns[:3], pa.array(numbers[block]), rows.column("_reach")], names=asked)

    points = points.where(on_globe()).select(
        F.col(point_id).alias("_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    schema = StructType([*points.schema]).add("_block", "long").add("_reach", "double")
    asked = schema.names
    first = saved(_search(saved(points.mapInArrow(close_by, schema), "first-visits"), places, k), "first-places")
    further = saved(first.where("_first").select(*asked).mapInArrow(others, schema), "further-visits")
    found = first.union(_search(further, places, k))

    km = great_circle_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    found = found.select(F.col("_id").alias(point_id), *kept, km.alias("distance_km"))
    order = Window.partitionBy(point_id).orderBy("distance_km", place_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
