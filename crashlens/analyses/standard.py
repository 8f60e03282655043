"""The ten standard analyses. Each takes the crash tables and returns a DataFrame.

To avoid join fan-out, the other side of each join is first reduced to distinct keys or per-key
counts. Ties at a top-N cutoff are broken by ascending value, nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.operators.grouping import union_all
from crashlens.operators.joins import SkewAwarePartitioner
from crashlens.operators.ranking import top_k_values, filter_by_dense_rank, top_k
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

MALE_DEATH_THRESHOLD = 2
TOP_N = 5
TOP_STATES = 25
TOP_COLORS = 10

STATE_AND_COLOR = ("veh_lic_state_id", "veh_color_id")


def male_fatality_crashes(tables: CrashTables) -> DataFrame:
    """Analysis 1: Return crashes with more than two male fatalities, and the count for each."""
    return (
        tables.distinct(
            "primary_person", "crash_id", where=cond.is_male() & cond.is_killed()
        )
        .groupBy("crash_id")
        .agg(F.count("*").alias("no_of_males_killed"))
        .filter(F.col("no_of_males_killed") > MALE_DEATH_THRESHOLD)
    )


def two_wheelers(tables: CrashTables) -> DataFrame:
    """Analysis 2: Return the non-null VIN of each two-wheeler record. VINs may repeat."""
    return tables.distinct(
        "units", "vin", where=cond.is_two_wheeler() & F.isnotnull("vin")
    )


def makes_by_airbag_deaths(tables: CrashTables) -> DataFrame:
    """Analysis 3: Return the top five makes by cars whose driver died with an undeployed airbag."""
    is_victim = cond.is_driver() & cond.is_killed() & cond.airbag_not_deployed()
    victims_df = tables.stored("primary_person").filter(is_victim)
    cars_df = (
        tables.stored("units")
        .filter(cond.body_style_contains_car())
        .select(*UNIT_KEY, "veh_make_id", "vin")
    )
    fatal_cars_df = tables.by_unit("primary_person", "units").with_match(
        cars_df, victims_df
    )
    counts_df = fatal_cars_df.groupBy("veh_make_id").agg(
        F.count_distinct("vin").alias("count_vehicles")
    )
    return top_k(counts_df, "count_vehicles", TOP_N, tie="veh_make_id")


def licensed_hit_and_runs(tables: CrashTables) -> DataFrame:
    """Analysis 4: Count hit-and-run vehicles whose driver has a valid licence class."""
    drivers_df = tables.stored("primary_person").filter(cond.is_driver())
    hit_and_run_df = tables.stored("units").filter(cond.fled()).select(*UNIT_KEY, "vin")
    partitioner = tables.by_unit("primary_person", "units")
    licensed_df = partitioner.with_match(
        hit_and_run_df, drivers_df.filter(cond.has_valid_licence_class())
    )
    return licensed_df.agg(F.count_distinct("vin").alias("no_of_vehicles"))


def state_by_crashes_with_males(tables: CrashTables) -> DataFrame:
    """Analysis 5: Return the plate state with the most crashes involving a male in any unit."""
    male_crashes_df = get_distinct_crashes(tables.persons.filter(cond.is_male()))
    return get_top_state(
        get_crash_states(tables).join(male_crashes_df, "crash_id", "left_semi")
    )


def makes_third_to_fifth(tables: CrashTables) -> DataFrame:
    """Analysis 6: Return the makes ranked third to fifth by injuries and deaths, including ties."""
    partitioner = tables.by_unit("primary_person", "units")
    casualties_df = (
        tables.gathered(partitioner, "primary_person", where=cond.is_casualty())
        .groupBy(*UNIT_KEY)
        .count()
    )
    makes_df = tables.gathered(
        partitioner, "units", "veh_make_id", where=cond.has_make()
    )
    counts_df = (
        partitioner.join(makes_df, casualties_df)
        .groupBy("veh_make_id")
        .agg(F.sum("count").alias("hurt"))
    )
    return filter_by_dense_rank(counts_df, "hurt", first=3, last=5).select(
        "veh_make_id"
    )


def ethnicity_by_body_style(tables: CrashTables) -> DataFrame:
    """Analysis 7: Return the most common occupant ethnicity for each body style, including ties.

    A unit with no matching person counts as one occupant with a null ethnicity.
    """
    style_col = "veh_body_styl_id"
    ethnicity_col = "prsn_ethnicity_id"
    partitioner = tables.by_unit("primary_person", "units")
    occupants_df = (
        tables.gathered(partitioner, "primary_person", ethnicity_col)
        .groupBy(*UNIT_KEY, ethnicity_col)
        .count()
    )
    units_df = tables.gathered(
        partitioner, "units", style_col, where=cond.has_body_style()
    )
    counts_df = (
        partitioner.join(units_df, occupants_df, "left")
        .groupBy(style_col, ethnicity_col)
        .agg(F.sum(F.coalesce("count", F.lit(1))).alias("users"))
    )
    return filter_by_dense_rank(
        counts_df, "users", first=1, last=1, group=[style_col]
    ).select(style_col, ethnicity_col)


def zips_by_positive_tests(tables: CrashTables) -> DataFrame:
    """Analysis 8: Return the top five home ZIP codes by car crashes with positive alcohol tests."""
    return get_top_zips(tables, cond.tested_positive(), cond.is_car())


def wrecks_marked_no_damage(tables: CrashTables) -> DataFrame:
    """Analysis 9: Return crashes with a heavily damaged insured car and a "NO DAMAGE" entry."""
    no_damage_df = get_distinct_crashes(
        tables.damages.filter(cond.mentions_no_damage())
    )
    return insured_wreck_crashes(tables).join(no_damage_df, "crash_id", "left_semi")


def makes_by_speeding(tables: CrashTables) -> DataFrame:
    """Analysis 10: Return the top five makes by speeding offences involving licensed people.

    Only units with the most common colours and plate states are included. A single pass over the
    units computes the counts used to rank states, colours and makes.
    """
    partitioner = tables.by_unit("primary_person", "units", "charges")
    units_df = tables.gathered(partitioner, "units", *STATE_AND_COLOR, "veh_make_id")
    aggregated_df = materialize(
        partitioner.join(
            units_df, _count_speeding_offences(tables, partitioner), "left"
        )
        .groupBy(*STATE_AND_COLOR, "veh_make_id")
        .agg(F.count("*").alias("count"), F.sum("offences").alias("offences"))
    )
    counts_df = (
        _filter_top_states_and_colors(
            aggregated_df.filter(F.isnotnull("offences")), aggregated_df
        )
        .groupBy("veh_make_id")
        .agg(F.sum("offences").alias("total_offenses"))
    )
    return top_k(counts_df, "total_offenses", TOP_N, tie="veh_make_id")


def compute_headline_metrics(tables: CrashTables) -> DataFrame:
    """Return the summary metrics for analyses 1, 2, 5 and 9, always as exactly one row."""
    result_dfs = [
        male_fatality_crashes(tables).select(F.col("crash_id").alias("fatal_crash")),
        tables.units.filter(cond.is_two_wheeler()).select("vin").distinct(),
        state_by_crashes_with_males(tables).select("veh_lic_state_id"),
        wrecks_marked_no_damage(tables).toDF("wreck_crash"),
    ]
    return union_all(result_dfs).agg(
        F.count("fatal_crash").alias("male_fatality_crashes"),
        F.count("vin").alias("two_wheelers"),
        F.max("veh_lic_state_id").alias("top_state"),
        F.count("wreck_crash").alias("insured_wreck_crashes"),
    )


def get_units_in_top_states_and_colors(tables: CrashTables, *columns: str) -> DataFrame:
    """Return units in both the 25 most common plate states and the 10 most common colours.

    Each row has the unit key, ``columns``, state, colour, and the state and colour counts used
    for ranking.
    """
    units_df = materialize(
        tables.distinct("units", *UNIT_KEY, *columns, *STATE_AND_COLOR)
    )
    filtered_df = _filter_top_states_and_colors(
        units_df, units_df.groupBy(*STATE_AND_COLOR).count()
    )
    return filtered_df.select(*units_df.columns, "state_rows", "color_rows")


def get_distinct_crashes(df: DataFrame) -> DataFrame:
    """Return the distinct crash ids in ``df``."""
    return df.select("crash_id").distinct()


def insured_wreck_crashes(tables: CrashTables) -> DataFrame:
    """Return crashes in which an insured car or pickup has a damage level above 4."""
    return get_distinct_crashes(
        tables.units.filter(cond.is_insured_with_heavy_damage())
    )


def get_crash_states(tables: CrashTables) -> DataFrame:
    """Return distinct (crash, plate state) pairs, which limits the number of rows per crash."""
    return tables.units.select("crash_id", "veh_lic_state_id").distinct()


def get_top_state(crash_states_df: DataFrame) -> DataFrame:
    """Return the state with the most crashes in a subset of :func:`get_crash_states` output.

    The result is empty if the input is empty.
    """
    counts_df = crash_states_df.groupBy("veh_lic_state_id").agg(
        F.count("*").alias("crash_count")
    )
    return top_k(counts_df, "crash_count", 1, tie="veh_lic_state_id")


def get_top_zips(
    tables: CrashTables, person_filter: Column, unit_filter: Column
) -> DataFrame:
    """Return the top five home ZIP codes by crashes where a person and their unit pass filters."""
    persons_df = tables.stored("primary_person").filter(person_filter & cond.has_zip())
    matched_df = tables.by_unit("primary_person", "units").with_match(
        persons_df.select(*UNIT_KEY, "drvr_zip"),
        tables.stored("units").filter(unit_filter),
    )
    counts_df = matched_df.groupBy("drvr_zip").agg(
        F.count_distinct("crash_id").alias("crash_count")
    )
    return top_k(counts_df, "crash_count", TOP_N, tie="drvr_zip")


def _count_speeding_offences(
    tables: CrashTables, partitioner: SkewAwarePartitioner
) -> DataFrame:
    """Compute ``offences`` per unit as speeding charges times licensed people, omitting zeros."""
    charges_df = tables.gathered(partitioner, "charges", where=cond.is_speeding())
    licensed_df = tables.gathered(
        partitioner, "primary_person", where=cond.has_valid_licence_type()
    )
    person_counts_df = licensed_df.groupBy(*UNIT_KEY).agg(F.count("*").alias("people"))
    counts_df = (
        charges_df.groupBy(*UNIT_KEY)
        .agg(F.count("*").alias("charges"))
        .join(person_counts_df, list(UNIT_KEY))
    )
    return counts_df.select(
        *UNIT_KEY, (F.col("charges") * F.col("people")).alias("offences")
    )


def _filter_top_states_and_colors(df: DataFrame, tally: DataFrame) -> DataFrame:
    """Filter ``df`` to the top states and colours, ranked by the unit ``count`` in ``tally``.

    Null can occupy a top-N slot, but a null join key matches no rows.
    """
    top_states_df = top_k_values(
        tally, "veh_lic_state_id", TOP_STATES, "state_rows", weight="count"
    )
    top_colors_df = top_k_values(
        tally, "veh_color_id", TOP_COLORS, "color_rows", weight="count"
    )
    return df.join(top_states_df, "veh_lic_state_id").join(
        top_colors_df, "veh_color_id"
    )
