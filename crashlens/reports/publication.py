"""Counts for public release, with a minimum cell size to prevent re-identification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.functions import groups
from crashlens.operators.grouping import sum_by_key, union_all
from crashlens.sources.schemas import PERSON_KEY
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

MIN_CELL_PERSONS = 10

_CELL = ("zip_area", "age_from", "gender")


def casualty_counts(tables: CrashTables) -> DataFrame:
    """Count distinct persons, casualties and deaths by home zip, age band and gender.

    Cells with fewer than ten persons are generalized and merged until they reach that size.
    ``pooled`` is the generalization level: 1 truncates the zip to three digits, 2 suppresses it,
    3 also suppresses age and 4 also gender. Only the final, fully suppressed cell may be smaller.

    Persons are deduplicated by keeping the record with the worst outcome. A null unit or person
    number is treated as a regular key value, so such records are merged rather than double-counted.
    """
    record = F.struct(
        cond.is_killed().cast("int").alias("killed"),
        cond.is_casualty().cast("int").alias("casualties"),
        F.when(cond.has_valid_zip(), F.col("drvr_zip")).alias("zip_area"),
        groups.age_from().alias("age_from"),
        groups.gender().alias("gender"),
    )
    persons = (
        tables.stored("primary_person")
        .groupBy(*PERSON_KEY)
        .agg(F.max(record).alias("record"))
    )
    cells = materialize(
        sum_by_key([persons.select("record.*", F.lit(1).alias("persons"))], _CELL)
    )
    meets_min_size = F.col("persons") >= MIN_CELL_PERSONS
    steps = [
        ("zip_area", F.substring("zip_area", 1, 3)),
        *((name, F.lit(None)) for name in _CELL),
    ]

    level_dfs = []
    for column, generalized in steps:
        level_dfs.append(cells.filter(meets_min_size))
        cells = sum_by_key(
            [cells.filter(~meets_min_size).withColumn(column, generalized)], _CELL
        )
    return union_all(
        level_df.select(
            F.lit(level).alias("pooled"), *_CELL, "persons", "casualties", "killed"
        )
        for level, level_df in enumerate([*level_dfs, cells])
    )
