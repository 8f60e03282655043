"""Crash hot spot detection using exact, grid-based DBSCAN clustering.

Tiles are small enough that all crashes in a tile are neighbours. Every crash in a dense tile is
therefore a core point, and only the few in sparse tiles need a neighbour search. Clusters are then
connected at tile level, so the cost is linear however many crashes a junction has. See Gunawan, "A
faster algorithm for DBSCAN" (2013).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.operators.components import connected_components
from crashlens.operators.proximity import (
    explode_cells_in_radius,
    grid_cell,
    containing_cell,
    squared_distance,
)
from crashlens.places.reports import get_geolocated_crashes
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

RADIUS_METRES = 50
CORE_NEIGHBOURS = 10

_TILE_METRES = int(RADIUS_METRES / math.sqrt(2)) + 1


def find_crash_clusters(tables: CrashTables) -> DataFrame:
    """Return each cluster's id, its total, core and fatal crash counts, and its centroid.

    A core crash has at least ten crashes within 50 metres, including itself. A cluster is a
    connected component of core crashes, identified by their lowest id. A border crash joins the
    cluster of its nearest core neighbour, with ties broken by lowest id.
    """
    sites = _aggregate_sites(tables)
    pairs = _find_neighbours(sites.filter(~F.col("is_crowded")), sites)
    neighbour_counts = pairs.groupBy("point").agg(
        F.sum("other.crashes").alias("neighbours")
    )
    core_sites = materialize(
        sites.join(neighbour_counts, "point", "left").filter(
            F.col("is_crowded") | (F.col("neighbours") >= CORE_NEIGHBOURS)
        )
    )
    core_members = materialize(core_sites.join(_cluster_tiles(core_sites), "tile"))
    border_labels = (
        pairs.join(core_sites, "point", "left_anti")
        .select("point", "distance", "other.id")
        .join(core_members.select("id", "cluster"), "id")
        .groupBy("point")
        .agg(F.min_by("cluster", F.struct("distance", "id")).alias("cluster"))
    )
    members = core_members.withColumn("is_core", F.lit(True)).unionByName(
        sites.join(border_labels, "point"), allowMissingColumns=True
    )
    crashes = F.col("crashes")
    is_core = F.col("is_core")
    centroid = [
        (
            F.sum(F.col("point")[axis].cast("decimal(10)") * crashes).cast("double")
            / F.sum(crashes)
        ).alias(f"centre_{axis}_m")
        for axis in ("east", "north")
    ]
    return (
        members.groupBy("cluster")
        .agg(
            F.min(F.when(is_core, F.col("id"))).alias("spot_id"),
            F.sum(crashes).alias("crashes"),
            F.sum(F.when(is_core, crashes)).alias("core_crashes"),
            F.sum("fatal_crashes").alias("fatal_crashes"),
            *centroid,
        )
        .drop("cluster")
    )


def _aggregate_sites(tables: CrashTables) -> DataFrame:
    """Aggregate crashes by ``point``. Whole-metre coordinates bound the row count per tile."""
    fatal = tables.units.filter(cond.is_fatal_unit()).select(
        "crash_id", F.lit(1).alias("fatal")
    )
    point = F.col("point")
    tile_crash_count = F.sum("crashes").over(Window.partitionBy("tile"))
    return materialize(
        get_geolocated_crashes(tables)
        .join(fatal.distinct(), "crash_id", "left")
        .groupBy("point")
        .agg(
            F.min("crash_id").alias("id"),
            F.count("*").alias("crashes"),
            F.count("fatal").alias("fatal_crashes"),
        )
        .withColumn("tile", grid_cell(point["east"], point["north"], _TILE_METRES))
        .withColumn("is_crowded", tile_crash_count >= CORE_NEIGHBOURS)
    )


def _find_neighbours(query_sites: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair each query ``point`` with every ``other`` site in the radius, with squared distances."""
    point = F.col("point")
    candidates = sites.select(
        containing_cell(point, RADIUS_METRES).alias("cell"),
        F.struct(point, "id", "crashes").alias("other"),
    )
    return materialize(
        query_sites.select(
            point, explode_cells_in_radius(point, RADIUS_METRES).alias("cell")
        )
        .join(candidates, "cell")
        .select(
            point,
            "other",
            squared_distance(point, F.col("other.point")).alias("distance"),
        )
        .filter(F.col("distance") <= RADIUS_METRES**2)
    )


def _cluster_tiles(core_sites: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to each ``tile`` that contains a core crash.

    Only boundary points (the first and last in each row or column of a tile) are compared, since
    the closest pair between two tiles is always among them.
    """
    is_boundary = F.lit(False)
    for axis, fixed_axis in (
        ("point.east", "point.north"),
        ("point.north", "point.east"),
    ):
        window = Window.partitionBy("tile", fixed_axis)
        is_boundary |= F.col(axis).isin(
            F.min(axis).over(window), F.max(axis).over(window)
        )
    boundary_points = F.collect_list(
        F.when(F.col("is_outermost"), F.col("point"))
    ).alias("outline")
    tiles = materialize(
        core_sites.repartition("tile")
        .withColumn("is_outermost", is_boundary)
        .groupBy("tile")
        .agg(F.min("id").alias("node"), boundary_points)
    )
    offsets = range(-2, 3)
    column = F.col("tile.column")
    row = F.col("tile.row")
    forward_neighbours = [
        F.struct((column + dx).alias("column"), (row + dy).alias("row"))
        for dx in offsets
        for dy in offsets
        if (dx, dy) > (0, 0)
    ]
    is_connected = F.exists(
        "outline",
        lambda a: F.exists(
            "facing", lambda b: squared_distance(a, b) <= RADIUS_METRES**2
        ),
    )
    edges = (
        tiles.withColumn("tile", F.explode(F.array(*forward_neighbours)))
        .join(tiles.toDF("tile", "b", "facing"), "tile")
        .filter(is_connected)
        .select(F.col("node").alias("a"), "b")
    )
    labelled = tiles.join(connected_components(edges), "node", "left")
    return labelled.select("tile", F.coalesce("component", "node").alias("cluster"))
