"""Matched comparisons between occupants of the same vehicle, or the two units in the same crash.

Raw rates are confounded: unbelted people also drive faster, and young people drive more.
Matching within a crash controls for speed, road and weather without having to observe them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import codes, groups
from crashlens.functions import conditions as cond
from crashlens.functions.aggregates import share
from crashlens.operators.grouping import merge_flags
from crashlens.sources.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import CrashTables

# The injury severities that count as each outcome.
OUTCOMES = {
    "killed": ("KILLED",),
    "seriously_hurt": codes.SERIOUS_SEVERITIES,
    "hurt": codes.CASUALTY_SEVERITIES,
}

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96

_BELT_COUNTS = ("belted", "belted_cases", "unbelted", "unbelted_cases")


def belt_effect(tables: CrashTables) -> DataFrame:
    """Compute the risk ratio of belted to unbelted occupants of the same vehicle, per outcome.

    Only vehicles with both are included. A ``risk_ratio`` of 0.4 means a belt prevents 60% of
    cases; ``ratio_low`` and ``ratio_high`` give the 95% confidence interval. Each person is counted
    once, with their worst recorded injury. Persons with conflicting belt records are excluded.
    """
    belted, unbelted = cond.is_belted(), cond.is_unbelted()
    is_comparable = cond.has_unit_nbr() & cond.has_severity() & (belted | unbelted)
    records = tables.stored("primary_person").filter(is_comparable)
    flags = {
        name: F.col("prsn_injry_sev_id").isin(*severities)
        for name, severities in OUTCOMES.items()
    }
    flags |= {"with_belt": belted, "without_belt": unbelted}
    belted, unbelted = F.col("with_belt"), F.col("without_belt")
    persons = merge_flags(
        [records.withColumns(flags).select(*PERSON_KEY, *flags)], PERSON_KEY
    )
    occupants = persons.filter(belted != unbelted)

    def count_cases(outcome: str) -> Column:
        has_outcome = F.col(outcome)
        return F.struct(
            F.lit(outcome).alias("outcome"),
            F.count_if(belted & has_outcome).alias("belted_cases"),
            F.count_if(unbelted & has_outcome).alias("unbelted_cases"),
        )

    vehicles = occupants.groupBy(*UNIT_KEY).agg(
        F.count_if(belted).alias("belted"),
        F.count_if(unbelted).alias("unbelted"),
        F.array(*map(count_cases, OUTCOMES)).alias("cases"),
    )
    totals = [F.sum(name).alias(name) for name in _BELT_COUNTS]
    return (
        vehicles.filter(F.least("belted", "unbelted") > 0)
        .select("belted", "unbelted", F.inline("cases"))
        .groupBy("outcome")
        .agg(F.count("*").alias("vehicles"), *totals, *_pooled_risk_ratio())
    )


def fault_by_age(tables: CrashTables) -> DataFrame:
    """Compute the ratio of at-fault to not-at-fault drivers by age band and gender.

    Uses two-unit crashes where both units have a driver and exactly one has a first contributing
    factor. The other driver is treated as a random sample of traffic (quasi-induced exposure).
    Groups with a ``fault_ratio`` above 1 cause more crashes per mile than average.
    """
    drivers = tables.persons.filter(cond.is_driver()).select(
        *UNIT_KEY, groups.age_from().alias("age_from"), groups.gender().alias("gender")
    )
    is_at_fault = cond.is_known("contrib_factr_1_id").alias("blamed")
    flag_dfs = [
        tables.stored("units").select(
            *UNIT_KEY, F.lit(True).alias("known"), is_at_fault
        ),
        tables.stored("primary_person").select(
            *UNIT_KEY, cond.is_driver().alias("driven")
        ),
    ]
    units = merge_flags(flag_dfs, UNIT_KEY).filter("known")
    # The flag is null for a unit without a driver, so the filter below excludes its crash.
    unit_pairs = pair_opposing_units(units, F.when(F.col("driven"), F.col("blamed")))
    return (
        drivers.distinct()
        .join(unit_pairs.filter(F.col("own") != F.col("other")), list(UNIT_KEY))
        .groupBy("age_from", "gender")
        .agg(
            F.count_if("own").alias("at_fault"),
            F.count_if("other").alias("not_at_fault"),
        )
        .withColumn("fault_ratio", F.try_divide("at_fault", "not_at_fault"))
    )


def harm_by_style(tables: CrashTables) -> DataFrame:
    """Compute own-unit and other-unit fatality rates by body style in two-unit crashes.

    The first rate measures occupant protection, the second the risk a style poses to others.
    """
    styles = (
        tables.units.filter(cond.has_body_style())
        .select(*UNIT_KEY, "veh_body_styl_id")
        .distinct()
    )
    units = tables.units.groupBy(*UNIT_KEY).agg(
        F.bool_or(cond.is_fatal_unit()).alias("fatal")
    )
    return (
        styles.join(pair_opposing_units(units, F.col("fatal")), list(UNIT_KEY))
        .groupBy("veh_body_styl_id")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if("own").alias("own_fatal"),
            F.count_if("other").alias("other_fatal"),
            share("own").alias("own_fatal_rate"),
            share("other").alias("other_fatal_rate"),
        )
    )


def pair_opposing_units(units: DataFrame, value: Column) -> DataFrame:
    """Return each unit of a two-unit crash, with its ``own`` and the ``other`` unit's ``value``.

    ``units`` must have one row per unit. Pairs are built from each crash's minimum and maximum
    unit number, which avoids a self-join.
    """
    crashes = (
        units.filter(cond.has_unit_nbr())
        .groupBy("crash_id")
        .agg(
            F.count("*").alias("units"),
            F.min("unit_nbr").alias("a"),
            F.max("unit_nbr").alias("b"),
            F.min_by(value, "unit_nbr").alias("a_value"),
            F.max_by(value, "unit_nbr").alias("b_value"),
        )
        .filter(F.col("units") == 2)
    )
    stacked_pairs = F.stack(
        F.lit(2), "a", "a_value", "b_value", "b", "b_value", "a_value"
    )
    return crashes.select("crash_id", stacked_pairs.alias("unit_nbr", "own", "other"))


def _pooled_risk_ratio() -> list[Column]:
    """Build aggregates for the Mantel-Haenszel risk ratio, stratified by vehicle.

    The confidence interval follows Greenland and Robins (1985).
    """
    belted, belted_cases, unbelted, unbelted_cases = (
        F.col(n).cast("double") for n in _BELT_COUNTS
    )
    occupants = belted + unbelted
    cases = belted_cases + unbelted_cases
    belted_risk = F.sum(belted_cases * unbelted / occupants)
    unbelted_risk = F.sum(unbelted_cases * belted / occupants)
    variance_term = (
        cases * belted * unbelted - belted_cases * unbelted_cases * occupants
    ) / occupants**2
    ratio = F.try_divide(belted_risk, unbelted_risk)
    error_factor = F.exp(
        CONFIDENCE_Z
        * F.sqrt(F.try_divide(F.sum(variance_term), belted_risk * unbelted_risk))
    )
    return [
        ratio.alias("risk_ratio"),
        (ratio / error_factor).alias("ratio_low"),
        (ratio * error_factor).alias("ratio_high"),
    ]
