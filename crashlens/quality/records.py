"""Record consistency checks within and across tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.operators.broadcasts import filter_by_keys
from crashlens.operators.grouping import count_by_key, union_all
from crashlens.operators.joins import salted_join
from crashlens.sources.schemas import COLUMNS, CRASH_KEY, CRASH_TABLES, UNIT_KEY
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

# Tables with a foreign key to a unit or, if they have no unit number, to a crash.
DEPENDENT_TABLES = tuple(name for name in CRASH_TABLES if name != "units")


def find_conflicting_units(tables: CrashTables) -> DataFrame:
    """Find units with multiple distinct ``versions`` and list the columns that differ."""
    keyed_units = tables.stored("units").filter(cond.has_unit_nbr())
    # Most units have one row, so find duplicate keys first and compare only those rows.
    duplicate_keys = materialize(
        keyed_units.groupBy(*UNIT_KEY).count().filter(F.col("count") > 1).drop("count")
    )
    differing_columns = [
        F.when(_has_multiple_values(name), name)
        for name in COLUMNS["units"]
        if name not in UNIT_KEY
    ]
    return (
        filter_by_keys(
            tables.units, duplicate_keys, duplicate_keys.count(), "left_semi"
        )
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def find_orphan_records(tables: CrashTables) -> DataFrame:
    """Count rows, by table and key, whose unit (or crash, for damages) is missing from ``units``.

    ``crash_known`` distinguishes a missing unit in a known crash from an entirely missing crash.
    """

    def select_foreign_keys(name: str) -> DataFrame:
        if "unit_nbr" in COLUMNS[name]:
            return tables.distinct(name, *UNIT_KEY)
        return tables.distinct(name, *CRASH_KEY).withColumn("unit_nbr", F.lit(None))

    rows_per_table = count_by_key(
        UNIT_KEY,
        units=tables.stored("units").filter(cond.has_unit_nbr()),
        **{name: select_foreign_keys(name) for name in DEPENDENT_TABLES},
    )
    unmatched = materialize(rows_per_table.filter(F.col("units") == 0))
    known_crashes = tables.units.select(
        "crash_id", F.lit(True).alias("crash_known")
    ).distinct()
    is_matched_damage = (F.col("table_name") == "damages") & F.col("crash_known")
    return (
        salted_join(unmatched, known_crashes, CRASH_KEY, "left")
        .fillna({"crash_known": False})
        .unpivot(
            [*UNIT_KEY, "crash_known"], DEPENDENT_TABLES, "table_name", "orphan_rows"
        )
        .filter((F.col("orphan_rows") > 0) & ~is_matched_damage)
        .select("table_name", *UNIT_KEY, "orphan_rows", "crash_known")
    )


def find_death_count_mismatches(tables: CrashTables) -> DataFrame:
    """Find units whose death count differs from the number of their persons recorded as killed.

    A count is null if its table has no data for the unit, and is treated as 0 in the comparison.
    """
    units = tables.stored("units").select(*UNIT_KEY, "death_cnt")
    persons = tables.stored("primary_person").select(
        *UNIT_KEY,
        F.lit(True).alias("is_person"),
        F.when(cond.is_killed(), F.col("prsn_nbr")).alias("killed_nbr"),
    )
    return (
        union_all([units, persons])
        .filter(cond.has_unit_nbr())
        .groupBy(*UNIT_KEY)
        .agg(
            F.max("death_cnt").alias("unit_deaths"),
            F.when(F.bool_or("is_person"), F.count_distinct("killed_nbr")).alias(
                "person_deaths"
            ),
        )
        .filter(F.zeroifnull("unit_deaths") != F.zeroifnull("person_deaths"))
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values in ``column``, counting null as a value."""
    is_partly_null = F.count(column).between(1, F.count("*") - 1)
    return (F.min(column) != F.max(column)) | is_partly_null
