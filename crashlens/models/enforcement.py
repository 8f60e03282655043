"""Measure how often recorded violations have no matching charge.

Clerks label only a minority of charges, and keyword search misses text like "SPD OVER LIMIT", so
unlabeled charges use their predicted category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.functions.aggregates import share
from crashlens.operators.broadcasts import join_lookup
from crashlens.operators.grouping import merge_flags
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import CrashTables


def compute_charging_gaps(tables: CrashTables, categories: DataFrame) -> DataFrame:
    """Count units per violation: in total, with a matching charge, and with no charge at all.

    ``categories`` has one row per ``charge`` text with its ``category``. Each violation is named
    after its matching charge category.
    """
    driver_violations = {
        "ALCOHOL": cond.tested_positive(),
        "LICENCE": cond.is_unlicensed(),
    }
    unit_violations = {
        "SPEED": cond.factor_contains("SPEED"),
        "COVER": cond.is_uninsured_vehicle(),
        "FLIGHT": cond.fled(),
    }
    violations = [*driver_violations, *unit_violations]
    charged_flags = {
        f"{name}_charged": F.col("category") == name for name in violations
    }

    charges = tables.charges.select(*UNIT_KEY, "charge").distinct()
    categorized = join_lookup(charges, categories, ["charge"], "left")
    flag_dfs = [
        _select_unit_flags(
            tables.stored("primary_person").filter(cond.is_driver()), driver_violations
        ),
        _select_unit_flags(tables.stored("units"), unit_violations),
        _select_unit_flags(categorized, {**charged_flags, "any_charge": F.lit(True)}),
    ]
    stack_args = [
        arg for name in violations for arg in (F.lit(name), name, f"{name}_charged")
    ]
    per_violation = F.stack(F.lit(len(violations)), *stack_args).alias(
        "violation", "shown", "charged"
    )
    return (
        merge_flags(flag_dfs, UNIT_KEY)
        .select("any_charge", per_violation)
        .filter("shown")
        .groupBy("violation")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if("charged").alias("charged_units"),
            F.count_if(~F.col("any_charge")).alias("uncharged_units"),
            share("charged").alias("charged_rate"),
        )
    )


def _select_unit_flags(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    return df.filter(cond.has_unit_nbr()).withColumns(flags).select(*UNIT_KEY, *flags)
