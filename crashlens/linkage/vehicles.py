"""Record linkage by VIN. Only full VINs are used, as placeholders would link unrelated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.codes import VIN_LENGTH
from crashlens.functions.conditions import has_full_vin
from crashlens.operators.components import connected_components
from crashlens.operators.joins import salted_join, with_group_totals
from crashlens.operators.near_matches import find_hamming_neighbours
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

# Each set of VINs is fingerprinted with three order-independent 64-bit hashes.
_HASH_SEEDS = {"set_hash_1": 1, "set_hash_2": 2, "set_hash_3": 3}


def get_vin_crash_pairs(tables: CrashTables) -> DataFrame:
    """Return the distinct ``(vin, crash_id)`` pairs for units with a full VIN."""
    return tables.units.filter(has_full_vin()).select("vin", "crash_id").distinct()


def find_vin_typos(tables: CrashTables) -> DataFrame:
    """Find VIN pairs that differ by one character, with the crash count for each VIN."""
    vin_counts = materialize(
        get_vin_crash_pairs(tables).groupBy("vin").agg(F.count("*").alias("crashes"))
    )
    return (
        find_hamming_neighbours(vin_counts, "vin", VIN_LENGTH)
        .select("a.vin", "b.vin", "position", "a.crashes", "b.crashes")
        .toDF("vin_a", "vin_b", "differs_at", "crashes_a", "crashes_b")
    )


def find_duplicate_crashes(tables: CrashTables) -> DataFrame:
    """Find crashes that have the same set of two or more VINs as a crash with a lower id.

    Sets are compared by size and fingerprint. Both support partial aggregation, so a crash's VINs
    never need to be collected in a single task.
    """
    fingerprint_aggs = [
        F.bit_xor(F.xxhash64(F.lit(seed), "vin")).alias(name)
        for name, seed in _HASH_SEEDS.items()
    ]
    vin_sets = (
        get_vin_crash_pairs(tables)
        .groupBy("crash_id")
        .agg(F.count("*").alias("vehicles"), *fingerprint_aggs)
    )
    candidates = materialize(vin_sets.filter(F.col("vehicles") > 1))
    duplicates = _find_repeat_occurrences(candidates, ["vehicles", *_HASH_SEEDS])
    return duplicates.select("crash_id", "first_crash_id", "vehicles")


def cluster_crashes(tables: CrashTables) -> DataFrame:
    """Assign each crash to its connected component, linking crashes that share a VIN.

    ``group_id`` is the component's lowest crash id and ``group_crashes`` is its size.
    """
    # Link each crash to the VIN's first crash, so that only one edge per occurrence is needed.
    repeat_crashes = _find_repeat_occurrences(
        materialize(get_vin_crash_pairs(tables)), ["vin"]
    )
    edges = (
        repeat_crashes.select("first_crash_id", "crash_id").toDF("a", "b").distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "crash_id")
    linked_crashes = with_group_totals(
        components,
        ["component"],
        F.min("crash_id").alias("first"),
        F.count("*").alias("size"),
    )
    crashes = tables.units.select("crash_id").distinct()
    return crashes.join(linked_crashes, "crash_id", "left").select(
        "crash_id",
        F.coalesce("first", "crash_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_crashes"),
    )


def _find_repeat_occurrences(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return rows whose crash id exceeds the lowest for their key, added as ``first_crash_id``."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min("crash_id").alias("first_crash_id"), F.count("*").alias("crashes"))
        .filter(F.col("crashes") > 1)
    )
    return salted_join(df, duplicate_keys, keys).filter(
        F.col("crash_id") > F.col("first_crash_id")
    )
