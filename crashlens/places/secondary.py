"""Detect secondary crashes: those near and soon after another, such as in its traffic queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.times import MINUTE, to_epoch_micros, floor_to_multiple
from crashlens.operators.joins import lookup_join
from crashlens.operators.proximity import (
    explode_cells_in_radius,
    containing_cell,
    squared_distance,
)
from crashlens.places.reports import get_geolocated_crashes
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

MAX_DISTANCE_METRES = 2000
MAX_TIME_GAP = 120 * MINUTE


def find_secondary_crashes(tables: CrashTables) -> DataFrame:
    """For each secondary crash, count the strictly earlier crashes in range and find the nearest.

    Ties are broken by latest time, then lowest id. Crashes with the same time and location share
    one search. Within each grid cell, distinct timestamps are paired before crashes are joined, so
    the many crashes that share a placeholder timestamp are never compared with each other.
    """
    events = materialize(
        get_geolocated_crashes(tables, "crash_time")
        .filter(F.isnotnull("crash_time"))
        .select("crash_id", "point", to_epoch_micros("crash_time").alias("time"))
    )
    sites = materialize(
        events.groupBy("point", "time").agg(
            F.count("*").alias("n"), F.min("crash_id").alias("id")
        )
    )
    later = sites.select(
        containing_cell(F.col("point"), MAX_DISTANCE_METRES).alias("cell"),
        "time",
        "point",
    )
    earlier = sites.select(
        explode_cells_in_radius(F.col("point"), MAX_DISTANCE_METRES).alias("cell"),
        F.col("time").alias("earlier_time"),
        F.struct("*").alias("earlier"),
    )
    distance_sq = squared_distance(F.col("point"), F.col("earlier.point")).alias(
        "distance"
    )
    delay = (F.col("time") - F.col("earlier_time")).alias("delay")
    matches = (
        later.join(_pair_times_in_window(later, earlier), ["cell", "time"])
        .join(earlier, ["cell", "earlier_time"])
        .filter(distance_sq <= MAX_DISTANCE_METRES**2)
        .groupBy("point", "time")
        .agg(
            F.sum("earlier.n").alias("earlier_crashes"),
            F.min(F.struct(distance_sq, delay, "earlier.id")).alias("primary"),
        )
    )
    return lookup_join(events, matches, ["point", "time"]).select(
        "crash_id",
        "earlier_crashes",
        F.col("primary.id").alias("primary_crash_id"),
        F.sqrt("primary.distance").alias("distance_m"),
        (F.col("primary.delay") / MINUTE).alias("minutes_after"),
    )


def _pair_times_in_window(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per ``cell``, pair each ``time`` with every ``earlier_time`` within ``MAX_TIME_GAP``."""
    time_bucket = floor_to_multiple(F.col("earlier_time"), MAX_TIME_GAP)
    buckets = F.explode(F.array(time_bucket, time_bucket + MAX_TIME_GAP))
    earlier_times = (
        earlier.select("cell", "earlier_time").distinct().withColumn("period", buckets)
    )
    return (
        later.select(
            "cell",
            "time",
            floor_to_multiple(F.col("time"), MAX_TIME_GAP).alias("period"),
        )
        .distinct()
        .join(earlier_times, ["cell", "period"])
        .filter((F.col("time") - F.col("earlier_time")).between(1, MAX_TIME_GAP))
        .drop("period")
    )
