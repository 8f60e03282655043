"""Test spatiotemporal analyses on hand-computed cases at the distance and time thresholds."""

from datetime import datetime, timedelta

from crashlens.places import hot_spots, secondary
from crashlens.sql_text import read_sql
from crashlens.streaming.queries import stream_road_surges
from crashlens.streaming.surges import SurgeTracker
from tests.support import (
    to_multiset,
    make_report,
    run_sql,
    make_crash_tables,
    collect_tuples,
    make_unit,
    write_tables,
)

# Just before the daylight saving time transition that skips an hour in many time zones.
START_TIME = datetime(2023, 3, 26, 1, 30)


def after(minutes):
    return START_TIME + timedelta(minutes=minutes)


def test_cluster_extends_along_road_until_gap_exceeds_fifty_metres(spark):
    coordinates = [(30 * step, 40 * step) for step in range(1, 41) for _ in range(5)]
    coordinates += (
        [(1200, 1651)] * 10 + [(1200, 1701), (1200, 1751), (1200, 1801)] + [(0, 0)] * 20
    )
    reports = [
        make_report(n, east_m=east, north_m=north)
        for n, (east, north) in enumerate(coordinates)
    ]
    units = [make_unit(7, death_cnt=1), make_unit(7, 2, death_cnt=2)]
    clusters_df = hot_spots.find_crash_clusters(
        make_crash_tables(spark, crash_reports=reports, units=units)
    )
    assert to_multiset(clusters_df) == to_multiset(
        [(0, 200, 200, 1, 615.0, 820.0), (200, 12, 11, 0, 1200.0, 1663.5)]
    )


def test_secondary_crash_requires_strictly_earlier_crash_within_thresholds(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    cases = [(0, 1, 0), (0, 1, 0), (120, 1201, 1600), (121, 1, -1), (60, -2000, 0)]
    reports = [
        make_report(n, crash_time=after(minutes), east_m=east, north_m=north)
        for n, (minutes, east, north) in enumerate(cases)
    ]
    secondary_df = secondary.find_secondary_crashes(
        make_crash_tables(spark, crash_reports=reports)
    )
    assert collect_tuples(secondary_df) == [(2, 2, 0, 2000.0, 120.0)]


def test_surges_merge_close_and_are_evicted_from_state_across_restarts(
    spark, tmp_path, caplog
):
    data_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")

    def process_batch(arrival_minutes, crashes):
        reports = [
            make_report(
                crash_id, after(arrival_minutes), crash_time=after(minutes), road_id=1
            )
            for crash_id, minutes in crashes
        ]
        surges_df = stream_road_surges(
            spark, write_tables(data_dir, crash_reports=reports), store_dir
        )
        assert to_multiset(surges_df) == to_multiset(
            run_sql(data_dir, read_sql("stream_road_surges"))
        )
        return sorted(row.crashes for row in surges_df.collect())

    assert process_batch(200, [(1, 0), (2, 60), (3, 180), (3, 190)]) == []
    assert process_batch(336 * 60 + 120, [(4, 120), (5, 119)]) == [4]
    assert process_batch(90_000, [(6, 90_000), (7, 90_000), (8, 89_990)]) == [3, 4]
    state_df = SurgeTracker(spark, store_dir, None).open_runs.read()
    assert to_multiset(state_df.select("crash_id")) == to_multiset([(6,), (7,), (8,)])
    assert "out of order" not in caplog.text
    assert process_batch(300, [(9, 250)]) == [3, 5]
    assert "out of order" in caplog.text
