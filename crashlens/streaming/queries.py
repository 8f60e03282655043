"""Entry points for the streaming jobs.

Each job processes the files available in ``data_dir`` and returns its output table in
``store_dir``. Rerunning with the same ``store_dir``, after success or failure, resumes from the
checkpoint; by default, a job starts from scratch in a new directory on shared storage. With a
trigger ``interval`` such as ``"5 minutes"``, it polls for new files until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.deduplication import deduplicate_rows
from crashlens.sources.deliveries import QUARANTINE, bad_lines, parse_valid_rows
from crashlens.sources.schemas import DELIVERY_LOG, REPORTS
from crashlens.sources.tables import CrashTables, read_table
from crashlens.sources.workspace import new_folder
from crashlens.streaming import monitors
from crashlens.streaming.runtime import StreamStore, finish, read_stream
from crashlens.streaming.surges import SurgeTracker


def stream_ingest_persons(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the delivered person files, deduplicating rows and quarantining invalid lines."""
    store = _create_stream_store(spark, store_dir, interval)
    lines_df = read_stream(spark, data_dir, DELIVERY_LOG)
    dataset = "primary_person"
    persons_df = parse_valid_rows(lines_df, dataset)
    tables = {
        dataset: deduplicate_rows(persons_df, persons_df.columns),
        QUARANTINE: bad_lines(lines_df, [dataset]),
    }
    finish(store.append(**tables))
    return read_table(spark, store.folder, dataset)


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain counts of delivered files, data lines and invalid lines per day and dataset."""
    counts_df = monitors.daily_intake(read_stream(spark, data_dir, DELIVERY_LOG))
    store = _create_stream_store(spark, store_dir, interval)
    return store.update(
        counts_df, "daily_intake", ["delivery_day", "dataset"]
    ).final_rows()


def stream_male_fatality_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain an alert and running count for each crash with more than two male fatalities."""
    alerts_df = monitors.male_fatality_alerts(
        read_stream(spark, data_dir, "primary_person")
    )
    store = _create_stream_store(spark, store_dir, interval)
    return store.update(alerts_df, "male_fatality_alerts", ["crash_id"]).final_rows()


def stream_speeding_by_make(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain speeding totals per vehicle make, using a stream-static join to the units table."""
    with monitors.vehicle_make_lookup(CrashTables.read(spark, data_dir)) as join_makes:
        deltas_df = monitors.compute_speeding_deltas(
            read_stream(spark, data_dir, "charges"), join_makes
        )
        store = _create_stream_store(spark, store_dir, interval)
        return store.add(deltas_df, "speeding_by_make", ["veh_make_id"]).final_rows()


def stream_alcohol_zips(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count alcohol-related car crashes per driver ZIP from separate person and unit streams."""
    deltas_df = monitors.compute_alcohol_zip_deltas(
        read_stream(spark, data_dir, "primary_person"),
        read_stream(spark, data_dir, "units"),
    )
    store = _create_stream_store(spark, store_dir, interval)
    return store.add(deltas_df, "alcohol_zips", ["drvr_zip"]).final_rows()


def stream_states_without_females(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count crashes without females per plate state, retracting any later found to involve one."""
    deltas_df = monitors.compute_plate_state_deltas(
        read_stream(spark, data_dir, "primary_person"),
        read_stream(spark, data_dir, "units"),
    )
    store = _create_stream_store(spark, store_dir, interval)
    return store.add(
        deltas_df, "states_without_females", ["veh_lic_state_id"]
    ).final_rows()


def stream_road_surges(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track surges: three or more crashes on one road, each within an hour of the previous one."""
    store = _create_stream_store(spark, store_dir, interval)
    tracker = SurgeTracker(
        spark, store.folder, lambda: read_table(spark, data_dir, REPORTS)
    )
    # Files aren't ordered by entry time, but each full backlog is newer than the previous one.
    reports_df = read_stream(spark, data_dir, REPORTS, whole_backlog=True)
    return (
        store.keep_current(reports_df, tracker.surges, tracker.update)
        .final_rows()
        .drop("is_open")
    )


def _create_stream_store(
    spark: SparkSession, store_dir: str | None, interval: str | None
) -> StreamStore:
    return StreamStore(store_dir or new_folder(spark, "streams"), interval)
