"""Approximate distinct counts, quantiles and frequent items using Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

# HyperLogLog with 2**15 registers takes at most 32 KB and has a standard error of 0.6%.
HLL_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
AGE_QUANTILES = {"age_p25": 0.25, "age_p50": 0.5, "age_p75": 0.75, "age_p95": 0.95}

# Tracking this many charge texts bounds each count's error at 0.035% of all rows. A 0.15% threshold
# then includes every text with a frequency of at least 0.2% and none below 0.1%.
TRACKED_CHARGES = 10_000
FREQUENT_CHARGE_SHARE = 0.0015

# Per-partition charge sketches are merged in this many groups, so no single task reads them all.
MERGE_GROUPS = 256

_STATE_AND_MAKE = ("veh_lic_state_id", "veh_make_id")
_ROLLUP_LEVELS = ["state_make", "state", "make", "all"]


def vehicles_per_make(tables: CrashTables) -> DataFrame:
    """Estimate distinct vehicle counts per make, for all crashes and for hit-and-runs."""

    def estimate_distinct_vins(condition: Column) -> Column:
        # Hash first, because the sketch ignores empty strings.
        vin_hash = F.when(condition, F.xxhash64("vin"))
        return F.hll_sketch_estimate(F.hll_sketch_agg(vin_hash, HLL_BITS))

    units = tables.stored("units")
    return units.groupBy("veh_make_id").agg(
        estimate_distinct_vins(F.isnotnull("vin")).alias("vehicles"),
        estimate_distinct_vins(F.isnotnull("vin") & cond.fled()).alias(
            "hit_and_run_vehicles"
        ),
    )


def crash_sketches(tables: CrashTables) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of crash IDs for each plate state and make."""
    sketch = F.hll_sketch_agg("crash_id", HLL_BITS).alias("sketch")
    return tables.stored("units").groupBy(*_STATE_AND_MAKE).agg(sketch)


def crashes_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct crashes by state and make, by state, by make and overall.

    Sketches from several periods can be passed together; a crash in more than one is counted once.
    """
    merged = sketches.cube(*_STATE_AND_MAKE).agg(
        F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("grouped_by"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("crashes"),
    )
    return merged.select("grouped_by", *_STATE_AND_MAKE, "crashes")


def age_quantiles(tables: CrashTables) -> DataFrame:
    """Estimate driver age quantiles by injury severity and gender, excluding placeholder ages."""
    group_columns = ("prsn_injry_sev_id", "prsn_gndr_id")
    drivers = tables.distinct(
        "primary_person",
        *group_columns,
        "prsn_age",
        where=cond.is_driver() & cond.has_age(),
    )
    quantiles = F.percentile_approx(
        "prsn_age", list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return drivers.groupBy(*group_columns).agg(
        F.count("*").alias("drivers"),
        *(quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)),
    )


def frequent_charges(tables: CrashTables) -> DataFrame:
    """Find charge texts with a frequency of roughly 0.15% or more, with estimated row counts."""
    max_tracked = F.lit(TRACKED_CHARGES)
    top_k = F.call_function("approx_top_k", F.col("charge"), max_tracked, max_tracked)
    partial_top_k = materialize(
        tables.charges.filter(F.isnotnull("charge"))
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(F.count("*").alias("rows"), top_k.alias("leaders"))
    )
    # Each group's error is bounded by a fraction of its row count, so the summed error is bounded
    # by the same fraction of all rows.
    min_count = partial_top_k.select(FREQUENT_CHARGE_SHARE * F.sum("rows")).scalar()
    return (
        partial_top_k.select(F.inline("leaders").alias("charge", "rows"))
        .groupBy("charge")
        .agg(F.sum("rows").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= min_count)
    )
