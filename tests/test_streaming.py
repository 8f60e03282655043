"""Test that streaming results match batch results across micro-batch splits and restarts."""

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from crashlens.plans.queries import curate_tables
from crashlens.sources.snapshots import SnapshotTable
from crashlens.sources.tables import read_table
from crashlens.streaming import monitors, queries
from crashlens.streaming.runtime import StreamStore, finish, read_stream
from tests.support import (
    to_multiset,
    delivery,
    make_person,
    collect_tuples,
    make_unit,
    write_tables,
)

STREAMING_QUERIES = {
    "delivered_persons": queries.stream_ingest_persons,
    "stream_daily_intake": queries.stream_daily_intake,
    "crashes_over_two_males_killed": queries.stream_male_fatality_alerts,
    "stream_speeding_by_make": queries.stream_speeding_by_make,
    "stream_alcohol_zips": queries.stream_alcohol_zips,
    "stream_states_without_females": queries.stream_states_without_females,
    "stream_road_surges": queries.stream_road_surges,
}


def make_male_fatality(person_number):
    return make_person(1, prsn_nbr=person_number, prsn_gndr_id="MALE", death_cnt=1)


@pytest.mark.parametrize("table_written", [False, True])
def test_late_female_record_is_counted_once_when_failed_batch_is_replayed(
    spark, tmp_path, monkeypatch, table_written
):
    units = [
        make_unit(1, veh_lic_state_id="A"),
        make_unit(1, 2),
        make_unit(2, veh_lic_state_id="A"),
    ]
    data_dir = write_tables(tmp_path / "data", units=units)
    store_dir = str(tmp_path / "store")

    def run_stream():
        return to_multiset(
            queries.stream_states_without_females(spark, data_dir, store_dir)
        )

    assert run_stream() == to_multiset([("A", 2, 2), (None, 1, 1)])

    original_publish = SnapshotTable.publish

    def failing_publish(*args):
        if table_written:
            original_publish(*args)
        raise OSError("made-up failure")

    write_tables(data_dir, primary_person=[make_person(1, prsn_gndr_id="FEMALE")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(SnapshotTable, "publish", failing_publish)
        run_stream()
    write_tables(data_dir, units=[*units, make_unit(1, 3, veh_lic_state_id="B")])
    assert run_stream() == to_multiset([("A", 2, 1), (None, 1, 0), ("B", 1, 0)])


def test_running_stream_emits_alert_on_third_fatality_and_updates_it(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", primary_person=[make_male_fatality(n) for n in (1, 2, 2)]
    )
    alerts_df = monitors.male_fatality_alerts(
        read_stream(spark, data_dir, "primary_person")
    )
    store = StreamStore(str(tmp_path / "store"), "1 second")
    stream = store.update(alerts_df, "alerts", ["crash_id"])

    def wait_for_batch_rows(batch_id):
        deadline = time.monotonic() + 120
        while batch_id not in stream.table.snapshots():
            assert not stream.query.awaitTermination(1) and time.monotonic() < deadline
        return collect_tuples(stream.table.read())

    try:
        assert wait_for_batch_rows(0) == []
        write_tables(data_dir, primary_person=[make_male_fatality(3)])
        assert wait_for_batch_rows(1) == [(1, 3)]
        write_tables(
            data_dir, primary_person=[make_male_fatality(1), make_male_fatality(4)]
        )
        assert wait_for_batch_rows(2) == [(1, 4)]
    finally:
        stream.query.stop()


def test_malformed_person_lines_are_quarantined_once(spark, tmp_path):
    lines = delivery(1, "primary_person", [make_person(1), "bad"]) + delivery(
        2, "units", ["bad"]
    )
    data_dir = write_tables(tmp_path / "data", csv_lines=lines)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert queries.stream_ingest_persons(spark, data_dir, store_dir).count() == 1
    quarantine_df = spark.read.parquet(f"{store_dir}/quarantine.parquet")
    assert collect_tuples(quarantine_df) == [
        (1, 3, "primary_person", "field_count", "bad")
    ]


def test_stream_rejects_store_when_existing_rows_would_be_hidden(spark, tmp_path):
    lines = delivery(1, "primary_person", [make_person(3)])
    data_dir = write_tables(
        tmp_path / "data",
        primary_person=[make_person(1), make_person(2)],
        csv_lines=lines,
    )
    store_dir = str(tmp_path / "store")
    curate_tables(spark, data_dir, store_dir)
    with pytest.raises(ValueError, match="hide the rows in .*primary_person"):
        queries.stream_ingest_persons(spark, data_dir, store_dir)
    assert (
        read_table(spark, store_dir, "primary_person").count() == 2
        and not spark.streams.active
    )


def test_second_stream_failure_stops_long_running_first_stream(spark, tmp_path):
    data_dir = write_tables(tmp_path, primary_person=[make_person(1)])
    persons_df = read_stream(spark, data_dir, "primary_person")
    failing_df = persons_df.selectExpr(
        "IF(crash_id = 0, 0, raise_error('made-up failure')) AS id"
    )
    streams = StreamStore(str(tmp_path / "store"), "1 second").append(
        sound=persons_df, broken=failing_df
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        finish(streams)
    assert not spark.streams.active


def test_micro_batch_writes_only_changed_alerts(spark, tmp_path):
    fatalities = [
        make_male_fatality(n) | {"crash_id": crash_id}
        for crash_id in range(500)
        for n in range(3)
    ]
    data_dir = write_tables(tmp_path / "data", primary_person=fatalities)
    store_dir = tmp_path / "store"
    queries.stream_male_fatality_alerts(spark, data_dir, str(store_dir))
    write_tables(data_dir, primary_person=[make_male_fatality(9)])
    alerts_df = queries.stream_male_fatality_alerts(spark, data_dir, str(store_dir))
    assert to_multiset(alerts_df) == to_multiset(
        [(crash_id, 3 + (crash_id == 1)) for crash_id in range(500)]
    )
    latest_version_dir = max(store_dir.glob("male_fatality_alerts/version-*"))
    assert collect_tuples(spark.read.parquet(str(latest_version_dir))) == [(1, 4)]
