"""Tests for code standardization and for detecting code drift between deliveries."""

import pytest

from crashlens.analyses.queries import two_wheeler_vins
from crashlens.operators import broadcasts
from crashlens.plans import standardize
from crashlens.quality.column_values import measure_code_drift
from crashlens.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_dataframe,
    make_crash_tables,
    collect_tuples,
    make_unit,
    write_tables,
)


@pytest.mark.parametrize("broadcast_limit", [0, broadcasts.MAX_BROADCAST_BYTES])
def test_analyses_use_standardized_codes(spark, tmp_path, monkeypatch, broadcast_limit):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", broadcast_limit)
    styles = {
        1: "MOTORCYCLE",
        2: "MOTORCYCLE",
        3: "motorcycle ",
        4: "MOTOR CYCLE",
        5: None,
    }
    units = [
        make_unit(n, vin=f"v{n}", veh_body_styl_id=style) for n, style in styles.items()
    ]
    near_duplicate = {**units[0], "veh_body_styl_id": " MOTORCYCLE"}
    data_dir = write_tables(tmp_path / "data", units=[*units, near_duplicate])
    store_dir = str(tmp_path / "store")

    report_df = standardize.store_standardized(spark, data_dir, store_dir)
    assert to_multiset(report_df) == to_multiset(
        [("primary_person", 0, 0, 0), ("units", 5, 2, 2)]
    )
    units[2]["veh_body_styl_id"] = "MOTORCYCLE"
    assert to_multiset(read_table(spark, store_dir, "units")) == to_multiset(
        make_dataframe(spark, "units", units)
    )
    assert sorted(collect_tuples(two_wheeler_vins(spark, store_dir))) == [
        ("v1",),
        ("v2",),
        ("v3",),
    ]


def test_renamed_code_causes_drift_only_in_its_column(spark):
    def make_tables(*flags):
        rows = [
            make_unit(n, veh_hnr_fl=flag, veh_color_id="RED")
            for n, flag in enumerate(flags)
        ]
        return make_crash_tables(spark, units=rows)

    drift_df = measure_code_drift(
        make_tables("N", "N", "N", "Y"), make_tables(*["N"] * 6, "YES", "YES")
    )
    assert collect_tuples(drift_df.filter("distance > 0")) == [
        ("units", "veh_hnr_fl", 4, 8, 0.25, 1, "YES")
    ]
