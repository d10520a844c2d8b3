"""Contractors who have already built close to a planned project."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.functions import text

WAITING_STATUSES = ("Plan Check", "Application Submitted")
EARTH_RADIUS_KM = 6371.0
NEARBY_KM = 5.0
CELL = ("x", "y", "z")


# Sites of one cell that one task compares with the places around them.
BLOCK_SITES = 5_000


def _placed(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    return ~(F.col(latitude).isNull() | F.isnan(latitude) | F.col(longitude).isNull() | F.isnan(longitude))


def _on_globe(rows: DataFrame) -> DataFrame:
    """Latitude and longitude turned into a ``point`` on the unit sphere and its cell x, y, z.

    Cells have edges of ``NEARBY_KM`` in space: places that near each other lie in the same or in touching cells,
    anywhere on earth.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return rows.withColumn("point", point).drop("latitude", "longitude").withColumns(
        {name: F.floor(EARTH_RADIUS_KM / NEARBY_KM * F.col("point")[i]) for i, name in enumerate(CELL)})


def waiting_sites(permits: DataFrame) -> DataFrame:
    """ADU projects none of whose rows has got beyond the city's plan check, with one place each."""
    waiting = F.coalesce(F.col("status").isin(*WAITING_STATUSES), F.lit(False))
    adu = (_placed() & F.col("permit_type").isin(*config.BUILDING_TYPES)
           & (F.col("permit_sub_type") == config.DWELLING_SUB_TYPE) & text.is_adu_candidate_text("work_description"))
    return (permits.groupBy("permit_id").agg(F.bool_and(waiting).alias("waiting"), F.min(
        F.when(adu, F.struct("latitude", "longitude"))).alias("place"))
        .where("waiting AND place IS NOT NULL").select("permit_id", "place.*"))


def building_places(permits: DataFrame, measured: DataFrame) -> DataFrame:
    """The different places of each licence's measured permits."""
    return (permits.where(_placed()).join(measured.select("license_no", "permit_id").distinct(),
                                          ["license_no", "permit_id"], "left_semi")
            .select("license_no", "latitude", "longitude").distinct())


def _points(rows: pa.Table) -> np.ndarray:
    return rows["point"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 3)


def best_around(sites: pa.Table, places: pa.Table, count: int) -> pa.Table:
    """For each site, the ``count`` contractors of lowest rank with a place nearby, and how many are nearby in all.

    Distances come from the straight line between two points, which is exact for short distances too.
    """
    places = places.sort_by("rank")
    ranks, (east, north, up) = places["rank"].to_numpy(), np.ascontiguousarray(_points(places).T)
    firsts = np.flatnonzero(np.diff(ranks, prepend=ranks[:1] - 1))
    limit = (2 * np.sin(NEARBY_KM / EARTH_RADIUS_KM / 2)) ** 2
    found, distances, totals = [], [], []
    for x, y, z in _points(sites) if len(places) else ():
        closest = np.minimum.reduceat((east - x) ** 2 + (north - y) ** 2 + (up - z) ** 2, firsts)
        near = np.flatnonzero(closest <= limit)
        found.append(firsts[near[:count]])
        distances.append(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(closest[near[:count]]) / 2))
        totals.append(len(near))
    sizes = np.array([len(f) for f in found], dtype=np.int64)
    chosen = places.take(np.concatenate([*found, np.empty(0, dtype=np.int64)]))
    return pa.table({
        "permit_id": sites["permit_id"].take(np.repeat(np.arange(len(sizes)), sizes)),
        "position": np.concatenate([*(np.arange(1, n + 1) for n in sizes), np.empty(0)]).astype(np.int32),
        **{c: chosen[c] for c in ("license_no", "rank", "prediction")},
        "distance_km": np.concatenate([*distances, np.empty(0)]),
        "nearby_count": np.repeat(np.array(totals, dtype=np.int64), sizes)})


def recommend(sites: DataFrame, places: DataFrame, ranked: DataFrame, count: int) -> DataFrame:
    """For each site, the ``count`` best-ranked contractors with a place nearby.

    Each site stays in its cell, and each place is sent to the cells around it that hold sites. What is moved grows with
    sites and places, not with the pairs of them that are near each other. Ranks must be unique.
    """
    located = _on_globe(sites.select("permit_id", "latitude", "longitude"))
    blocks = located.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / BLOCK_SITES).cast("int").alias("blocks"))
    dealt = located.join(blocks, [*CELL]).withColumn("block", F.pmod(F.xxhash64("permit_id"), "blocks").cast("int"))
    around = _on_globe(places.join(ranked.select("license_no", "rank", "prediction"), "license_no"))
    for name in CELL:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    sent = around.join(blocks, [*CELL]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = [*CELL, "block"]
    return dealt.select(*group, "permit_id", "point").groupBy(*group).cogroup(
        sent.select(*group, "license_no", "rank", "prediction", "point").groupBy(*group)).applyInArrow(
        lambda here, known: best_around(here, known, count),
        "permit_id string, position int, license_no bigint, rank int, prediction double, distance_km double, "
        "nearby_count bigint")
