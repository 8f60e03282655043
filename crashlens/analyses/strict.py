"""Strict variants of five standard analyses that follow the questions' literal wording.

The standard analyses use simplifications that published figures depend on, such as treating
"no female" as "at least one male". These variants compute the results without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.analyses import standard
from crashlens.analyses.standard import TOP_N, STATE_AND_COLOR, TOP_COLORS, TOP_STATES
from crashlens.functions import conditions as cond
from crashlens.functions.aggregates import total
from crashlens.operators.grouping import sum_by_key, union_all
from crashlens.operators.joins import lookup_join
from crashlens.operators.ranking import top_k_values, top_k, with_dense_rank
from crashlens.sources.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize


def state_by_crashes_without_females(tables: CrashTables) -> DataFrame:
    """Analysis 5: Return the plate state with the most crashes involving no recorded female."""
    female_crashes_df = standard.get_distinct_crashes(
        tables.persons.filter(cond.is_female())
    )
    crash_states_df = standard.get_crash_states(tables).join(
        female_crashes_df, "crash_id", "left_anti"
    )
    return standard.get_top_state(crash_states_df)


def makes_by_casualties(tables: CrashTables) -> DataFrame:
    """Analysis 6: Dense-rank all makes by the injuries and deaths recorded on their units."""
    totals_df = (
        tables.distinct(
            "units", "veh_make_id", "tot_injry_cnt", "death_cnt", where=cond.has_make()
        )
        .groupBy("veh_make_id")
        .agg(
            total("tot_injry_cnt").alias("injuries"), total("death_cnt").alias("deaths")
        )
        .withColumn("casualties", F.col("injuries") + F.col("deaths"))
    )
    ranked_df = with_dense_rank(totals_df, "casualties")
    return ranked_df.select(
        *totals_df.columns, F.col("rank").cast("bigint").alias("casualty_rank")
    )


def zips_by_alcohol_factor(tables: CrashTables) -> DataFrame:
    """Analysis 8: Return the top five driver ZIP codes by car crashes with alcohol as a factor."""
    unit_filter = cond.is_car() & cond.factor_contains("ALCOHOL")
    return standard.get_top_zips(tables, cond.is_driver(), unit_filter)


def wrecks_without_property_damage(tables: CrashTables) -> DataFrame:
    """Analysis 9: Return crashes with a heavily damaged insured car and no property damage.

    ``has_entry`` is true if the crash has ``damages`` rows but none reports damage, and false if
    it has no ``damages`` rows at all.
    """
    report_count = F.count_if(cond.reports_damage()).alias("reports")
    return (
        standard.insured_wreck_crashes(tables)
        .join(
            tables.stored("damages").groupBy("crash_id").agg(report_count),
            "crash_id",
            "left",
        )
        .filter(F.zeroifnull("reports") == 0)
        .select("crash_id", F.isnotnull("reports").alias("has_entry"))
    )


def makes_by_speeding_charges(tables: CrashTables) -> DataFrame:
    """Analysis 10: Return the top five makes by speeding charges against licensed people.

    Plate states are ranked by total charges of any type. Each charge counts once per state or
    make, even if its unit record has multiple versions.
    """
    state_col, color_col = STATE_AND_COLOR
    units_df = tables.units.select(
        *UNIT_KEY, state_col, color_col, "veh_make_id"
    ).distinct()
    charged_units_df = materialize(
        lookup_join(units_df, _count_charges_per_unit(tables), UNIT_KEY)
    )

    unit_colors_df = tables.distinct("units", color_col, where=F.isnotnull(color_col))
    top_colors_df = top_k_values(unit_colors_df, color_col, TOP_COLORS, "color_rows")
    state_charges_df = (
        charged_units_df.filter(F.isnotnull(state_col))
        .select(*UNIT_KEY, state_col, "charges")
        .distinct()
    )
    top_states_df = top_k_values(
        state_charges_df, state_col, TOP_STATES, "state_charges", weight="charges"
    )
    counts_df = (
        charged_units_df.filter(F.col("offences") > 0)
        .join(top_states_df, state_col)
        .join(top_colors_df, color_col)
        .select(*UNIT_KEY, "veh_make_id", "offences")
        .distinct()
        .groupBy("veh_make_id")
        .agg(F.sum("offences").alias("total_offenses"))
    )
    return top_k(counts_df, "total_offenses", TOP_N, tie="veh_make_id")


def _count_charges_per_unit(tables: CrashTables) -> DataFrame:
    """Count total ``charges`` and ``offences`` (speeding while licensed) for each charged unit."""
    charges_df = tables.distinct(
        "charges", *PERSON_KEY, cond.is_speeding().alias("speeding")
    )
    licensed_df = tables.stored("primary_person").filter(
        cond.has_valid_licence_type() & F.isnotnull("prsn_nbr")
    )
    flagged_dfs = [
        charges_df.withColumn("charge", F.lit(True)),
        licensed_df.select(*PERSON_KEY, F.lit(True).alias("licensed")),
    ]
    per_person_df = (
        union_all(flagged_dfs)
        .groupBy(*PERSON_KEY)
        .agg(
            F.count("charge").alias("charges"),
            F.when(F.bool_or("licensed"), F.count_if("speeding")).alias("offences"),
        )
    )
    return sum_by_key(
        [per_person_df.filter(F.col("charges") > 0).drop("prsn_nbr")], UNIT_KEY
    )
