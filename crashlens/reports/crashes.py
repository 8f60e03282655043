"""Crash-level reports.

Every table is heavily skewed toward one catch-all crash id. Rows are therefore pre-aggregated to
counts or distinct codes per crash before any join on the crash id alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.functions.aggregates import any_row, total
from crashlens.operators.deduplication import FINGERPRINT, select_with_fingerprint
from crashlens.operators.grouping import union_all
from crashlens.operators.joins import salted_join
from crashlens.operators.partitioning import PARTITION_COLUMN, BoundedPartitioner
from crashlens.operators.ranking import top_k_per_group
from crashlens.sources.schemas import CRASH_KEY, DATASETS, UNIT_KEY
from crashlens.sources.tables import CrashTables

TOP_PROPERTY_COUNT = 5


def summary(tables: CrashTables) -> DataFrame:
    """Return one row of non-null counts and flags for each crash in any of the four tables."""

    def get_source_id(name: str) -> Column:
        return F.lit(DATASETS.index(name))

    def select_source_rows(name: str, *flags: Column) -> DataFrame:
        columns = ["crash_id", get_source_id(name).alias("source"), *flags]
        return select_with_fingerprint(tables.stored(name), columns)

    records = union_all(
        [
            tables.stored("units").select(*UNIT_KEY, cond.fled().alias("fled")),
            select_source_rows(
                "primary_person",
                cond.is_killed().alias("is_killed"),
                cond.is_casualty().alias("is_casualty"),
                cond.tested_positive().alias("alcohol"),
            ),
            select_source_rows("charges", cond.is_speeding().alias("speeding")),
            select_source_rows("damages"),
        ]
    )
    count_aggs = {
        "unit_count": F.count("unit_nbr"),
        "person_rows": F.count_if(F.col("source") == get_source_id("primary_person")),
        "killed": F.count_if("is_killed"),
        "casualties": F.count_if("is_casualty"),
        "charge_rows": F.count_if(F.col("source") == get_source_id("charges")),
        "damage_rows": F.count_if(F.col("source") == get_source_id("damages")),
    }
    flag_aggs = {
        "any_alcohol": any_row("alcohol"),
        "any_speeding": any_row("speeding"),
        "any_hit_and_run": any_row("fled"),
    }
    partitioner = BoundedPartitioner.measured(records, CRASH_KEY)
    subtotals = (
        partitioner.deal(records, ["unit_nbr", *FINGERPRINT])
        # Deduplicate units by key and the other tables by row fingerprint.
        .groupBy(PARTITION_COLUMN, *records.drop("fled").columns)
        .agg(F.bool_or("fled").alias("fled"))
        .groupBy(PARTITION_COLUMN, "crash_id")
        .agg(*(expr.alias(name) for name, expr in (count_aggs | flag_aggs).items()))
    )
    return (
        subtotals.repartition(partitioner.partitions, "crash_id")
        .groupBy("crash_id")
        .agg(
            *(total(c).alias(c) for c in count_aggs),
            *(any_row(c).alias(c) for c in flag_aggs),
        )
    )


def crashes_by_style_pair(tables: CrashTables) -> DataFrame:
    """Count crashes and fatal crashes for each pair of body styles on two different units.

    Pairs are generated from styles rather than units, so a crash counts at most once per pair,
    whether it has two units or millions.
    """
    style = F.when(
        cond.has_body_style() & cond.has_unit_nbr(), F.col("veh_body_styl_id")
    )
    per_style = (
        tables.stored("units")
        .groupBy("crash_id", style.alias("style"))
        .agg(
            F.min("unit_nbr").alias("low"),
            F.max("unit_nbr").alias("high"),
            F.bool_or(cond.is_fatal_unit()).alias("fatal"),
        )
    )
    style_struct = F.when(F.isnotnull("style"), F.struct("style", "low", "high"))
    per_crash = per_style.groupBy("crash_id").agg(
        F.collect_list(style_struct).alias("styles"), F.bool_or("fatal").alias("fatal")
    )
    # The pair involves two different units unless all its unit numbers are equal.
    has_distinct_units = F.least("a.low", "b.low") < F.greatest("a.high", "b.high")
    return (
        per_crash.withColumn("a", F.explode("styles"))
        .withColumn("b", F.explode("styles"))
        .filter((F.col("a.style") <= F.col("b.style")) & has_distinct_units)
        .groupBy(F.col("a.style").alias("style_a"), F.col("b.style").alias("style_b"))
        .agg(F.count("*").alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
    )


def property_by_style(tables: CrashTables) -> DataFrame:
    """Return the top five damaged property descriptions for each body style, by crash count."""
    style_col = "veh_body_styl_id"
    property_col = "damaged_property"
    styles = (
        tables.units.filter(cond.has_body_style())
        .select("crash_id", style_col)
        .distinct()
    )
    damages = (
        tables.damages.filter(cond.reports_damage())
        .select("crash_id", property_col)
        .distinct()
    )
    # Salt the join: a crash has few styles but may have any number of property descriptions.
    joined = salted_join(damages, styles, CRASH_KEY, gauge=tables.stored("damages"))
    counts = joined.groupBy(style_col, property_col).agg(
        F.count("*").alias("crash_count")
    )
    top_properties = top_k_per_group(
        counts, [style_col], "crash_count", TOP_PROPERTY_COUNT, tie=property_col
    )
    return top_properties.select(style_col, "place", property_col, "crash_count")
