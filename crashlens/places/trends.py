"""Monthly crash and casualty trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.grouping import sum_by_key
from crashlens.places.reports import get_latest_reports
from crashlens.sources.tables import CrashTables

_STATE_COLUMN = "veh_lic_state_id"


def monthly_casualties(tables: CrashTables) -> DataFrame:
    """Aggregate crashes, injuries and deaths by month and plate state, with trend metrics.

    ``crash_change`` is the change from the previous calendar month, and ``casualties_12m`` is the
    rolling sum over this month and the previous eleven. Months without crashes count as 0. Crashes
    without a timestamp are grouped under a null month, for which both metrics are null.
    """
    casualties = F.col("tot_injry_cnt").alias("injuries"), F.col("death_cnt").alias(
        "deaths"
    )
    per_crash = sum_by_key(
        [tables.distinct("units", "crash_id", _STATE_COLUMN, *casualties)],
        ["crash_id", _STATE_COLUMN],
    )
    month = F.trunc(F.col("crash_time").cast("date"), "month").alias("crash_month")
    with_time = per_crash.join(
        get_latest_reports(tables, "crash_time"), "crash_id", "left"
    )
    counts = with_time.select(
        month, _STATE_COLUMN, F.lit(1).alias("crashes"), "injuries", "deaths"
    )

    month_index = F.year("crash_month") * 12 + F.month("crash_month")
    window = Window.partitionBy(_STATE_COLUMN).orderBy(month_index)
    prev_month_crashes = F.zeroifnull(
        F.sum("crashes").over(window.rangeBetween(-1, -1))
    )
    casualties_12m = F.sum(F.col("injuries") + F.col("deaths")).over(
        window.rangeBetween(-11, 0)
    )
    has_month = F.isnotnull("crash_month")
    return sum_by_key([counts], ["crash_month", _STATE_COLUMN]).withColumns(
        {
            "crash_change": F.when(has_month, F.col("crashes") - prev_month_crashes),
            "casualties_12m": F.when(has_month, casualties_12m),
        }
    )
