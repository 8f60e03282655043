"""Test that unaffected rows are not shuffled. All records are synthetic."""

import hashlib

import pytest

from crashlens.operators import broadcasts, sieves
from crashlens.plans import curate, queries
from crashlens.sources.csv_files import write_csv_folder
from crashlens.sources.csv_tables import CsvLayout, read_csv_table
from crashlens.sources.tables import read_table
from tests.support import to_multiset, delivery, make_dataframe, make_unit, write_tables
from tests.task_metrics import collect_task_metric

# These VINs compress poorly, so shuffling full rows shows up in the shuffle bytes written.
UNITS = [
    make_unit(number, vin=hashlib.sha512(bytes(number)).hexdigest())
    for number in range(5_000)
]
TEXT_BYTES = sum(len(row["vin"]) for row in UNITS)


@pytest.fixture
def shuffled(spark, event_log_dir, as_if_large):
    """Provide a runner that executes an action and returns its result and total shuffle bytes written."""

    def run(action):
        result, bytes_per_task = collect_task_metric(
            spark, event_log_dir, "Shuffle Bytes Written", action
        )
        return result, sum(bytes_per_task)

    return run


@pytest.mark.parametrize(
    ("words", "telling"), [(1, ()), (sieves.MAX_WORDS, ("crash_id",))]
)
def test_deduplication_is_exact_regardless_of_bloom_filter_saturation(
    spark, as_if_large, monkeypatch, words, telling
):
    monkeypatch.setattr(sieves, "MAX_WORDS", words)
    colliding_rows = [
        make_unit(1, None, veh_color_id="RED"),
        make_unit(1, None, veh_make_id="RED"),
    ]
    df = make_dataframe(
        spark, "units", [*UNITS[:300], *UNITS[:100], *colliding_rows, {}, {}]
    )
    assert to_multiset(
        sieves.deduplicate_with_bloom_filter(df, telling)
    ) == to_multiset(df.distinct())


def test_upsert_does_not_shuffle_unchanged_units(spark, tmp_path, shuffled):
    lines = delivery(1, "units", [make_unit(0), make_unit(-1)])
    data_dir = write_tables(tmp_path, units=[*UNITS, *UNITS[:2]], csv_lines=lines)
    rows, shuffle_bytes = shuffled(
        lambda: to_multiset(
            queries.upsert_unit_corrections(spark, data_dir).select("vin", "outcome")
        )
    )
    unchanged_rows = [(row["vin"], "kept") for row in UNITS[1:]]
    assert rows == to_multiset(
        [(None, "replaced"), (None, "inserted"), *unchanged_rows]
    )
    assert shuffle_bytes < TEXT_BYTES / 3


def test_seed_store_shuffles_only_duplicate_rows(spark, tmp_path, shuffled):
    data_dir = write_tables(tmp_path / "data", units=UNITS + UNITS[:2])
    store_dir = str(tmp_path / "store")
    _, shuffle_bytes = shuffled(
        lambda: curate.seed_store(spark, data_dir, store_dir, ["units"])
    )
    assert to_multiset(read_table(spark, store_dir, "units")) == to_multiset(
        make_dataframe(spark, "units", UNITS)
    )
    assert shuffle_bytes < TEXT_BYTES / 3


def test_find_new_rows_does_not_shuffle_store_above_broadcast_limit(
    spark, monkeypatch, shuffled
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_KEYS", 10)
    delivered_df = make_dataframe(spark, "units", [*UNITS[:49], make_unit(-1)])
    stored_df = make_dataframe(spark, "units", UNITS)
    new_rows, shuffle_bytes = shuffled(
        lambda: to_multiset(broadcasts.find_new_rows(delivered_df, 50, stored_df))
    )
    assert new_rows == to_multiset(make_dataframe(spark, "units", [make_unit(-1)]))
    assert shuffle_bytes < TEXT_BYTES / 3


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_csv_load_shuffles_only_duplicate_rows(spark, tmp_path, shuffled, compression):
    write_csv_folder(
        make_dataframe(spark, "units", UNITS + UNITS[:2]), str(tmp_path), compression
    )
    layout = CsvLayout(dialect="rfc4180")
    rows, shuffle_bytes = shuffled(
        lambda: to_multiset(
            read_csv_table(spark, [str(tmp_path)], "units", layout).rows
        )
    )
    assert rows == to_multiset(make_dataframe(spark, "units", UNITS))
    assert shuffle_bytes < TEXT_BYTES / 3
