"""Reports on the people involved in crashes: injuries, alcohol tests and licences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.functions.aggregates import share
from crashlens.operators.grouping import sum_by_key, merge_flags, union_all
from crashlens.operators.joins import distinct_full_join, lookup_join
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

# Maps each crosstab column to its injury severity code.
SEVERITY_COLUMNS = {
    "killed": "KILLED",
    "incapacitating": "INCAPACITATING INJURY",
    "non_incapacitating": "NON-INCAPACITATING INJURY",
    "possible": "POSSIBLE INJURY",
    "not_injured": "NOT INJURED",
}

# Source table and code column for each kind of licence condition.
LICENCE_CONDITIONS = {
    "endorsement": ("endorsements", "drvr_lic_endors_id"),
    "restriction": ("restrictions", "drvr_lic_restric_id"),
}


def persons_with_units(tables: CrashTables) -> DataFrame:
    """Return the full outer join of persons and units on the unit key.

    ``found_in`` is ``both``, ``person_only`` or ``unit_only``. Both tables have a ``death_cnt``
    column, so these are renamed to ``person_death_cnt`` and ``unit_death_cnt``.
    """
    persons = tables.stored("primary_person").withColumnRenamed(
        "death_cnt", "person_death_cnt"
    )
    units = tables.stored("units").withColumnRenamed("death_cnt", "unit_death_cnt")
    joined = distinct_full_join(
        persons.withColumn("is_person", F.lit(True)),
        units.withColumn("is_unit", F.lit(True)),
        UNIT_KEY,
    )
    found_in = (
        F.when(F.isnull("is_unit"), "person_only")
        .when(F.isnull("is_person"), "unit_only")
        .otherwise("both")
    )
    return joined.withColumn("found_in", found_in).drop("is_person", "is_unit")


def injuries_by_airbag(tables: CrashTables) -> DataFrame:
    """Count drivers by injury severity for each body style and airbag status."""
    style = "veh_body_styl_id"
    airbag = "prsn_airbag_id"
    severity = F.col("prsn_injry_sev_id")
    drivers = tables.distinct(
        "primary_person", *UNIT_KEY, airbag, severity, where=cond.is_driver()
    )
    counts_by_unit = drivers.groupBy(*UNIT_KEY, airbag, severity).count()
    count = F.col("count")
    severity_counts = lookup_join(
        tables.distinct("units", *UNIT_KEY, style), counts_by_unit, UNIT_KEY
    ).select(
        style,
        airbag,
        *(
            F.when(severity == code, count).alias(name)
            for name, code in SEVERITY_COLUMNS.items()
        ),
        F.when(cond.has_severity(), 0).otherwise(count).alias("unclear"),
        count.alias("drivers"),
    )
    return sum_by_key([severity_counts], [style, airbag])


def alcohol_by_zip(tables: CrashTables) -> DataFrame:
    """Compute the positive alcohol test rate per driver zip, and its ratio to the overall rate."""
    drivers = tables.distinct(
        "primary_person",
        "drvr_zip",
        "prsn_alc_rslt_id",
        where=cond.is_driver() & cond.has_zip(),
    )
    zip_counts = materialize(
        drivers.groupBy("drvr_zip").agg(
            F.count("*").alias("drivers"),
            F.count_if(cond.has_alcohol_test_result()).alias("tested"),
            F.count_if(cond.tested_positive()).alias("positives"),
        )
    )
    rate = F.try_divide("positives", "tested")
    overall_rate = zip_counts.select(
        F.try_divide(F.sum("positives"), F.sum("tested"))
    ).scalar()
    return zip_counts.withColumns(
        {"positive_rate": rate, "rate_ratio": F.try_divide(rate, overall_rate)}
    )


def flight_by_licence(tables: CrashTables) -> DataFrame:
    """Count total, hit-and-run and uncharged hit-and-run units by driver licence type and class."""
    licence_columns = ("drvr_lic_type_id", "drvr_lic_cls_id")
    licences = (
        tables.persons.filter(cond.is_driver())
        .select(*UNIT_KEY, *licence_columns)
        .distinct()
    )
    flag_dfs = [
        tables.stored("units").select(
            *UNIT_KEY, F.lit(True).alias("known"), cond.fled().alias("fled")
        ),
        tables.stored("charges").select(*UNIT_KEY, F.lit(True).alias("charged")),
    ]
    return (
        licences.join(merge_flags(flag_dfs, UNIT_KEY).filter("known"), list(UNIT_KEY))
        .groupBy(*licence_columns)
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if("fled").alias("fled_units"),
            F.count_if(F.col("fled") & ~F.col("charged")).alias("fled_uncharged"),
            share("fled").alias("fled_rate"),
        )
    )


def speeding_by_licence_condition(tables: CrashTables) -> DataFrame:
    """Compute the share of units charged with speeding for each endorsement and restriction."""
    licence_conditions = union_all(
        tables.stored(table).select(
            *UNIT_KEY, F.lit(kind).alias("kind"), F.col(column).alias("code")
        )
        for kind, (table, column) in LICENCE_CONDITIONS.items()
    )
    speeding_units = (
        tables.charges.filter(cond.is_speeding()).select(*UNIT_KEY).distinct()
    )
    return (
        licence_conditions.filter(cond.has_unit_nbr() & F.isnotnull("code"))
        .distinct()
        .join(
            speeding_units.withColumn("speeding", F.lit(True)), list(UNIT_KEY), "left"
        )
        .groupBy("kind", "code")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if("speeding").alias("speeding_units"),
            share("speeding").alias("speeding_rate"),
        )
    )
