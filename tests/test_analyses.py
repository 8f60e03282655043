"""Test edge cases of the ten analyses on small, hand-checkable inputs."""

import logging

import pytest

from crashlens.analyses import queries, standard, strict
from crashlens.analyses.catalog import run_analysis
from tests.support import (
    to_multiset,
    charge,
    make_damage,
    make_person,
    read_csv_lines,
    make_crash_tables,
    collect_tuples,
    make_unit,
)

MALE_FATALITY = {"prsn_gndr_id": "MALE", "death_cnt": 1}
DRIVER_FATALITY_NO_AIRBAG = {
    "prsn_type_id": "DRIVER",
    "prsn_airbag_id": "NOT DEPLOYED",
    "death_cnt": 1,
}
LICENSED_DRIVER = {"drvr_lic_type_id": "DRIVER LICENSE"}
HEAVILY_DAMAGED_UNIT = {
    "veh_body_styl_id": "PICKUP",
    "veh_dmag_scl_2_id": "DAMAGED 5",
    "fin_resp_type_id": "",
}


def test_fatality_count_deduplicates_only_identical_rows(spark):
    rows_with_duplicate = [
        make_person(1, prsn_nbr=number, **MALE_FATALITY) for number in (1, 2, 2)
    ]
    conflicting_rows = [
        make_person(2, None, None, prsn_age=age, **MALE_FATALITY)
        for age in (30, 31, None)
    ]
    tables = make_crash_tables(
        spark, primary_person=rows_with_duplicate + conflicting_rows
    )
    assert collect_tuples(standard.male_fatality_crashes(tables)) == [(2, 3)]


def test_two_wheeler_analysis_saves_duplicates_and_logs_distinct_count(
    spark, tmp_path, caplog
):
    vins = ["V1", "V1", "", " ", None]
    units = [
        make_unit(crash_id, vin=vin, veh_body_styl_id="MOTORCYCLE")
        for crash_id, vin in enumerate(vins)
    ]
    units.append(make_unit(9, vin="V9", veh_body_styl_id="MOTORCYCLE WITH SIDE SEAT"))
    with caplog.at_level(logging.INFO, "crashlens"):
        result = run_analysis(
            make_crash_tables(spark, units=units), "analysis_2", str(tmp_path)
        )
    assert to_multiset(result.rows) == to_multiset([("V1",), ("V1",), ("",), (" ",)])
    assert result.row_count == 4
    assert "analysis_2: 3 distinct vehicle numbers" in caplog.text


def test_airbag_deaths_use_person_level_death_count(spark):
    tables = make_crash_tables(
        spark,
        primary_person=[
            make_person(1, **DRIVER_FATALITY_NO_AIRBAG),
            make_person(2, **{**DRIVER_FATALITY_NO_AIRBAG, "death_cnt": 0}),
            make_person(3, **DRIVER_FATALITY_NO_AIRBAG),
        ],
        units=[
            make_unit(
                1,
                vin="V1",
                veh_make_id="A",
                veh_body_styl_id="CARGO HAULER",
                death_cnt=0,
            ),
            make_unit(
                2,
                vin="V2",
                veh_make_id="B",
                veh_body_styl_id="POLICE CAR/TRUCK",
                death_cnt=1,
            ),
            make_unit(
                3, vin=None, veh_make_id="C", veh_body_styl_id="POLICE CAR/TRUCK"
            ),
        ],
    )
    assert collect_tuples(standard.makes_by_airbag_deaths(tables)) == [
        ("A", 1),
        ("C", 0),
    ]


def test_null_unit_number_does_not_match_in_join(spark):
    tables = make_crash_tables(
        spark,
        primary_person=[
            make_person(1, None, prsn_type_id="DRIVER", drvr_lic_cls_id="CLASS C")
        ],
        units=[make_unit(1, None, vin="V1", veh_hnr_fl="Y")],
    )
    assert collect_tuples(standard.licensed_hit_and_runs(tables)) == [(0,)]


def test_crashes_with_males_differ_from_crashes_without_females(spark):
    genders = [(1, "MALE"), (1, "MALE"), (1, "FEMALE"), (2, "MALE"), (2, "FEMALE")]
    tables = make_crash_tables(
        spark,
        primary_person=[
            make_person(crash_id, n, prsn_gndr_id=gender)
            for n, (crash_id, gender) in enumerate(genders)
        ],
        units=[
            make_unit(crash_id, veh_lic_state_id=state)
            for crash_id, state in enumerate("BAA")
        ],
    )
    assert collect_tuples(standard.state_by_crashes_with_males(tables)) == [("A", 2)]
    assert collect_tuples(strict.state_by_crashes_without_females(tables)) == [("B", 1)]


def test_makes_third_to_fifth_uses_dense_rank(spark):
    injury_counts = {
        "NA": 9,
        "A": 6,
        "B": 6,
        "C": 5,
        "D": 4,
        "E": 4,
        "UNKNOWN": 3,
        "F": 2,
        "G": 1,
    }
    tables = make_crash_tables(
        spark,
        units=[
            make_unit(crash_id, veh_make_id=make)
            for crash_id, make in enumerate(injury_counts)
        ],
        primary_person=[
            make_person(crash_id, prsn_nbr=number, prsn_injry_sev_id="POSSIBLE INJURY")
            for crash_id, injury_count in enumerate(injury_counts.values())
            for number in range(injury_count)
        ],
    )
    assert sorted(collect_tuples(standard.makes_third_to_fifth(tables))) == [
        ("D",),
        ("E",),
        ("F",),
        ("UNKNOWN",),
    ]


def test_top_ethnicity_can_be_null_for_units_without_persons(spark):
    styles = ["VAN", "VAN", "VAN", "BUS", "BUS", "UNKNOWN"]
    tables = make_crash_tables(
        spark,
        units=[
            make_unit(crash_id, veh_body_styl_id=style)
            for crash_id, style in enumerate(styles)
        ],
        primary_person=[
            make_person(crash_id, prsn_ethnicity_id="GROUP A")
            for crash_id in (0, 3, 5, 99)
        ],
    )
    expected = [("VAN", None), ("BUS", None), ("BUS", "GROUP A")]
    assert to_multiset(standard.ethnicity_by_body_style(tables)) == to_multiset(
        expected
    )


def test_zip_ranking_breaks_ties_by_code_point_and_excludes_pickups(spark):
    zip_codes = ["00001", "07051", "7051", "NA", "", "UNKNOWN", "na", None]
    tables = make_crash_tables(
        spark,
        units=[
            make_unit(crash_id, veh_body_styl_id="VAN" if crash_id else "PICKUP")
            for crash_id in range(8)
        ],
        primary_person=[
            make_person(crash_id, drvr_zip=zip_code, prsn_alc_rslt_id="Positive")
            for crash_id, zip_code in enumerate(zip_codes)
        ],
    )
    actual = [
        zip_code
        for zip_code, _ in collect_tuples(standard.zips_by_positive_tests(tables))
    ]
    assert actual == ["", "07051", "7051", "NA", "UNKNOWN"]


def test_no_damage_entry_differs_from_absence_of_property_damage(spark):
    tables = make_crash_tables(
        spark,
        units=[make_unit(crash_id, **HEAVILY_DAMAGED_UNIT) for crash_id in (1, 2, 3)],
        damages=[
            make_damage(1, "GATE - NO DAMAGE"),
            make_damage(1, "FENCE"),
            make_damage(2, "NONE"),
        ],
    )
    assert collect_tuples(standard.wrecks_marked_no_damage(tables)) == [(1,)]
    assert to_multiset(strict.wrecks_without_property_damage(tables)) == to_multiset(
        [(2, True), (3, False)]
    )


def test_speeding_counts_person_charge_pairs_except_in_strict_variant(spark):
    tables = make_crash_tables(
        spark,
        units=[
            make_unit(1, veh_make_id="A", veh_lic_state_id="QA", veh_color_id="RED")
        ],
        primary_person=[
            make_person(1, prsn_nbr=number, **LICENSED_DRIVER) for number in (1, 2)
        ],
        charges=[
            charge(1, "SPEEDING"),
            charge(1, "UNSAFE SPEED", prsn_nbr=3),
            charge(1, "speeding"),
        ],
    )
    assert collect_tuples(standard.makes_by_speeding(tables)) == [("A", 4)]
    assert collect_tuples(strict.makes_by_speeding_charges(tables)) == [("A", 1)]


def test_null_counts_toward_top_colors_limit(spark):
    colors = [None, *"ABCDEFGHIJ"]
    units = [
        make_unit(n, veh_lic_state_id="QA", veh_color_id=color)
        for n, color in enumerate(colors)
    ]
    result_rows = standard.get_units_in_top_states_and_colors(
        make_crash_tables(spark, units=units)
    ).collect()
    assert sorted(row.veh_color_id for row in result_rows) == list("ABCDEFGHI")


def test_empty_result_writes_header_only_csv(spark, empty_dir, tmp_path):
    assert queries.top_state_crashes_with_males(
        spark, empty_dir, str(tmp_path)
    ).isEmpty()
    assert read_csv_lines(tmp_path / "Analysis5") == [["VEH_LIC_STATE_ID,crash_count"]]


def test_unknown_analysis_error_includes_its_name(spark, tmp_path):
    with pytest.raises(ValueError, match="'run_analysis'"):
        run_analysis(make_crash_tables(spark), "run_analysis", str(tmp_path))
