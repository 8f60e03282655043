"""Test that jobs that write tables are idempotent and tolerate reordering and interruption."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from crashlens.operators import broadcasts
from crashlens.plans import append, curate, queries
from crashlens.reports.queries import vehicle_register
from crashlens.sources import workspace
from crashlens.sources.snapshots import RETAINED_SNAPSHOTS, SnapshotTable
from crashlens.sources.tables import read_table, replace_table
from crashlens.sql_text import read_sql
from tests.support import (
    to_multiset,
    make_damage,
    delivery,
    make_dataframe,
    run_sql,
    collect_tuples,
    make_unit,
    write_tables,
)


def collect_unit_colors(units_df):
    return to_multiset(
        units_df.select("crash_id", "unit_nbr", "veh_color_id", "outcome")
    )


def test_second_ingest_overwrites_tables_and_quarantine(
    spark, tmp_path, sample_dir, messy_dir
):
    store_dir = str(tmp_path)
    queries.ingest_csv_files(spark, sample_dir, store_dir)
    queries.ingest_csv_files(spark, messy_dir, store_dir)
    query_names = {"damages": "delivered_damages", "quarantine": "quarantine_bad_lines"}
    for table, query_name in query_names.items():
        stored_df = spark.read.parquet(f"{store_dir}/{table}.parquet")
        assert to_multiset(stored_df) == to_multiset(
            run_sql(messy_dir, read_sql(query_name))
        )


def test_curation_is_idempotent_and_output_is_valid_input(spark, tmp_path, messy_dir):
    curated_dir = str(tmp_path / "once")
    recurated_dir = write_tables(tmp_path / "twice", units=[make_unit(1)])
    queries.curate_tables(spark, messy_dir, curated_dir)
    report = queries.curate_tables(spark, curated_dir, recurated_dir).collect()
    assert all(
        row.rows_read == row.rows_kept and not row.rows_with_copies for row in report
    )
    assert to_multiset(read_table(spark, recurated_dir, "units")) == to_multiset(
        run_sql(messy_dir, "SELECT DISTINCT * FROM units")
    )
    expected_register = run_sql(messy_dir, read_sql("vehicle_register"))
    assert to_multiset(vehicle_register(spark, recurated_dir)) == to_multiset(
        expected_register
    )


def test_curation_writes_nothing_if_table_or_column_is_missing(
    spark, tmp_path, messy_dir
):
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    shutil.copytree(
        messy_dir, data_dir, ignore=shutil.ignore_patterns("restrictions.parquet")
    )
    with pytest.raises(AnalysisException, match="restrictions"):
        queries.curate_tables(spark, str(data_dir), str(store_dir))
    missing_column_df = read_table(spark, messy_dir, "restrictions").drop("unit_nbr")
    missing_column_df.write.parquet(str(data_dir / "restrictions.parquet"))
    with pytest.raises(
        ValueError, match="restrictions.parquet lacks these columns: unit_nbr"
    ):
        queries.curate_tables(spark, str(data_dir), str(store_dir))
    assert not store_dir.exists()


@pytest.mark.parametrize("job", [queries.curate_tables, queries.append_delivered_rows])
def test_job_refuses_to_overwrite_input(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, units=[make_unit(1)])
    with pytest.raises(ValueError, match="overwrite the input"):
        job(spark, data_dir, f"file://{data_dir}/")
    assert read_table(spark, data_dir, "units").count() == 1


def test_append_recovers_from_partial_write_and_is_idempotent(spark, tmp_path):
    entries = [
        make_damage(1, "GATE"),
        make_damage(1, ""),
        make_damage(2, "HEDGE"),
        make_damage(2, "HEDGE"),
        "bad",
    ]
    data_dir = write_tables(
        tmp_path / "data",
        damages=entries[:2] * 2,
        csv_lines=delivery(1, "damages", entries),
    )
    store_dir = str(tmp_path / "store")
    queries.curate_tables(spark, data_dir, store_dir)
    # Simulate a run that failed after committing its first file.
    write_tables(store_dir, damages=[make_damage(1, None)])

    def run_append():
        return collect_tuples(
            queries.append_delivered_rows(spark, data_dir, store_dir).filter(
                "good_lines > 0"
            )
        )

    assert run_append() == [("damages", 3, 4, 1, 4, 1)]
    assert run_append() == [("damages", 4, 4, 0, 4, 0)]
    expected = [(1, "GATE"), (1, ""), (1, None), (2, "HEDGE")]
    assert to_multiset(read_table(spark, store_dir, "damages")) == to_multiset(expected)


@pytest.mark.parametrize(
    "job", [queries.append_delivered_rows, queries.refresh_analyses]
)
def test_job_preserves_rows_in_externally_written_store(spark, tmp_path, job):
    lines = delivery(1, "units", [make_unit(1)])
    data_dir = write_tables(tmp_path / "data", units=[make_unit(0)], csv_lines=lines)
    existing_rows = [make_unit(crash_id) for crash_id in range(100, 200)]
    store_dir = write_tables(tmp_path / "store", units=existing_rows)
    job(spark, data_dir, store_dir)
    assert to_multiset(read_table(spark, store_dir, "units")) == to_multiset(
        make_dataframe(spark, "units", [*existing_rows, make_unit(1)])
    )


def test_append_reports_target_schema_mismatch_before_writing(
    spark, tmp_path, messy_dir
):
    replace_table(
        make_dataframe(spark, "units", [make_unit(1)]).drop("vin"),
        str(tmp_path),
        "units",
    )
    with pytest.raises(ValueError, match="units.parquet lacks these columns: vin"):
        queries.append_delivered_rows(spark, messy_dir, str(tmp_path))
    assert [table.name for table in tmp_path.iterdir()] == ["units.parquet"]


def test_seed_store_recovers_from_interrupted_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", units=[make_unit(1), make_unit(2), make_unit(2)]
    )
    store_dir = write_tables(tmp_path / "store", units=[make_unit(1)])
    (tmp_path / "store" / "units.parquet" / curate.SEEDED_MARKER).touch()
    curate.seed_store(spark, data_dir, store_dir, ["units"])
    assert to_multiset(read_table(spark, store_dir, "units")) == to_multiset(
        make_dataframe(spark, "units", [make_unit(1), make_unit(2)])
    )


def test_incremental_append_parses_only_new_lines(spark, tmp_path):
    first_delivery = delivery(
        1, "damages", [make_damage(1, "GATE"), make_damage(2, "HEDGE"), "bad"]
    )
    data_dir = write_tables(tmp_path / "da ta", csv_lines=first_delivery)
    store_dir = str(tmp_path / "store")
    queries.append_delivered_rows(spark, data_dir, store_dir)
    write_tables(
        data_dir, csv_lines=delivery(2, "damages", [make_damage(3, "WALL"), "worse"])
    )
    *_, damages_result = append.append_deliveries(spark, data_dir, store_dir)
    assert (
        damages_result.parsed_lines,
        damages_result.good_lines,
        damages_result.after.count(),
    ) == (1, 3, 3)
    quarantined_df = spark.read.parquet(f"{store_dir}/quarantine.parquet").select(
        "line_text"
    )
    assert to_multiset(quarantined_df) == to_multiset([("bad",), ("worse",)])

    queries.curate_tables(spark, data_dir, store_dir)
    *_, damages_result = append.append_deliveries(spark, data_dir, store_dir)
    assert (
        damages_result.parsed_lines,
        damages_result.good_lines,
        damages_result.after.count(),
    ) == (3, 3, 3)


def test_refresh_diffs_against_saved_results_after_intervening_append(spark, tmp_path):
    def make_motorcycle(crash_id, vin):
        return make_unit(crash_id, vin=vin, veh_body_styl_id="MOTORCYCLE")

    first_delivery = delivery(1, "units", [make_motorcycle(2, "V2")])
    data_dir = write_tables(
        tmp_path / "data", units=[make_motorcycle(1, "")], csv_lines=first_delivery
    )
    dirs = data_dir, str(tmp_path / "store"), str(tmp_path / "answers")
    assert collect_tuples(queries.refresh_analyses(spark, *dirs)) == [
        ("Analysis2", "V2", None, 0, 1)
    ]

    # Simulate a refresh that failed after its append step.
    write_tables(dirs[1], units=[make_motorcycle(3, "V2")])
    assert collect_tuples(queries.refresh_analyses(spark, *dirs)) == [
        ("Analysis2", "V2", None, 1, 2)
    ]


@pytest.mark.parametrize("size", [3, broadcasts.MAX_BROADCAST_KEYS + 1])
def test_find_new_rows_returns_same_result_with_and_without_broadcast(spark, size):
    # These two rows have the same hash because Spark's hash functions skip nulls.
    stored_row = make_unit(1, veh_color_id="RED")
    colliding_row = make_unit(1, veh_make_id="RED")
    delivered_df = make_dataframe(
        spark, "units", [stored_row, colliding_row, colliding_row]
    )
    new_df = broadcasts.find_new_rows(
        delivered_df, size, make_dataframe(spark, "units", [stored_row, make_unit(2)])
    )
    assert to_multiset(new_df) == to_multiset(
        make_dataframe(spark, "units", [colliding_row])
    )


def test_upsert_handles_out_of_order_and_replayed_corrections(spark, tmp_path):
    stored_rows = [
        make_unit(1, veh_color_id="RED"),
        make_unit(1, veh_color_id="BLUE"),
        make_unit(1, None),
        make_unit(2),
    ]
    newer_delivery = delivery(
        1,
        "units",
        [make_unit(1, veh_color_id="GREY"), make_unit(1), make_unit(3)],
        day=9,
    )
    older_rows = [
        make_unit(1, veh_color_id="OLD"),
        make_unit(2, veh_color_id="OLD"),
        make_unit(4, None),
        "bad",
    ]
    data_dir = write_tables(
        tmp_path / "data", units=stored_rows, csv_lines=newer_delivery
    )
    late_data_dir = write_tables(
        tmp_path / "late", csv_lines=delivery(2, "units", older_rows, day=2)
    )
    store_dir = str(tmp_path / "store")

    null_key_row = (1, None, None, "kept")
    assert collect_unit_colors(
        queries.upsert_unit_corrections(spark, data_dir, store_dir)
    ) == to_multiset(
        [
            (1, 1, None, "replaced"),
            null_key_row,
            (2, 1, None, "kept"),
            (3, 1, None, "inserted"),
        ]
    )
    expected_final = to_multiset(
        [
            (1, 1, None, "kept"),
            null_key_row,
            (2, 1, "OLD", "replaced"),
            (3, 1, None, "kept"),
        ]
    )
    assert (
        collect_unit_colors(
            queries.upsert_unit_corrections(spark, late_data_dir, store_dir)
        )
        == expected_final
    )
    assert (
        collect_unit_colors(
            queries.upsert_unit_corrections(spark, late_data_dir, store_dir)
        )
        == expected_final
    )
    rejected_df = spark.read.parquet(f"{store_dir}/unusable_lines.parquet").select(
        "line_nbr", "reason"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [(4, "no_unit_nbr"), (5, "field_count")]
    )


def test_single_correction_writes_one_row(spark, tmp_path):
    stored_rows = [make_unit(crash_id, veh_color_id="RED") for crash_id in range(100)]
    data_dir = write_tables(
        tmp_path / "data",
        units=stored_rows,
        csv_lines=delivery(1, "units", [make_unit(1)]),
    )
    store_dir = tmp_path / "store"
    queries.upsert_unit_corrections(spark, data_dir, str(store_dir))
    write_tables(
        data_dir, csv_lines=delivery(2, "units", [make_unit(2, veh_color_id="BLUE")])
    )
    for _ in range(2):
        units_df = queries.upsert_unit_corrections(spark, data_dir, str(store_dir))
    assert to_multiset(units_df.select("veh_color_id")) == {
        ("RED",): 98,
        (None,): 1,
        ("BLUE",): 1,
    }
    version_dirs = sorted(store_dir.glob("corrected_units/version-*"))
    assert [
        spark.read.parquet(str(version_dir)).count() for version_dir in version_dirs
    ] == [100, 1]


def test_small_changes_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.publish(spark.range(100_000))
    for number in range(12):
        table.amend(spark.range(number, number + 1, numPartitions=1))
    assert table.read().count() == 100_012 and table.read(before=12).count() == 100_011
    assert (
        0 in table.snapshots() and len(table.snapshots()) <= 8 and not table.outdated()
    )


def test_failed_publish_preserves_current_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.publish(spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('made-up failure')) id"
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.publish(failing_df)
    assert table.read().count() == 3
    table.publish(table.read().union(spark.range(2)))
    assert table.read().count() == 5


def test_writer_expires_only_its_own_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").publish(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(RETAINED_SNAPSHOTS + 1):
        table.publish(spark.range(1))
    assert sorted(table.snapshots()) == [0, *range(2, RETAINED_SNAPSHOTS + 2)]


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )
    assert Path(workspace.new_folder(spark, "answers")).parent == checkpoint_dir


def make_session_without_shared_storage(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_only_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.prepare_checkpoint_dir(
            make_session_without_shared_storage("yarn", [])
        )
    local_session = make_session_without_shared_storage("local[2]", [])
    assert workspace.prepare_checkpoint_dir(
        local_session
    ) == workspace.prepare_checkpoint_dir(local_session)
    assert Path(workspace.prepare_checkpoint_dir(local_session)).parent == tmp_path
