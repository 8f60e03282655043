"""Tests for matched comparisons, smoothed rates and published counts, using hand-computed cases."""

import pytest

from crashlens.models.hot_spots import with_smoothed_rate
from crashlens.reports import matched, publication
from crashlens.sources.schemas import PERSON_KEY
from crashlens.sources.tables import CrashTables, create_local_dataframe
from tests.support import (
    to_multiset,
    make_person,
    make_crash_tables,
    collect_tuples,
    make_unit,
)


def make_occupants(crash_id, restraint, killed_count, uninjured_count):
    severities = ["KILLED"] * killed_count + ["NOT INJURED"] * uninjured_count
    first_person_nbr = 100 if restraint == "BELTED" else 0
    return [
        make_person(
            crash_id,
            prsn_nbr=person_nbr,
            prsn_rest_id=restraint,
            prsn_injry_sev_id=severity,
        )
        for person_nbr, severity in enumerate(severities, first_person_nbr)
    ]


def make_rates_df(spark, counts_by_zip):
    rows = [
        (zip_code, tested, positives, positives / tested)
        for zip_code, (tested, positives) in counts_by_zip.items()
    ]
    schema = "drvr_zip string, tested bigint, positives bigint, positive_rate double"
    return create_local_dataframe(spark, rows, schema)


def test_belt_risk_ratio_controls_for_crash_severity(spark):
    severe = make_occupants(1, "BELTED", 2, 3) + make_occupants(1, "NONE", 40, 10)
    mild = make_occupants(2, "BELTED", 5, 45) + make_occupants(2, "NONE", 1, 4)
    all_belted = make_occupants(3, "BELTED", 0, 30)
    corrected = [
        record | {"prsn_injry_sev_id": "NOT INJURED", "prsn_age": 30}
        for record in severe
    ]
    tables = make_crash_tables(
        spark, primary_person=severe + mild + all_belted + corrected
    )
    (fatality_row,) = matched.belt_effect(tables).filter("outcome = 'killed'").collect()
    assert fatality_row[1:6] == (2, 55, 7, 55, 41)
    assert fatality_row.ratio_low < fatality_row.risk_ratio == pytest.approx(0.5)
    assert fatality_row.ratio_low * fatality_row.ratio_high == pytest.approx(0.25)


def test_fault_requires_exactly_two_driven_units_and_one_with_contributing_factor(
    spark,
):
    factors_by_crash = {
        1: ["DROWSY", "NA"],
        2: [None, "DROWSY"],
        3: ["DROWSY", None],
        4: ["DROWSY", "DROWSY"],
        5: ["DROWSY", None, None],
    }
    units = [
        make_unit(crash_id, unit_nbr, contrib_factr_1_id=factor)
        for crash_id, factors in factors_by_crash.items()
        for unit_nbr, factor in enumerate(factors)
    ]
    drivers = [
        make_person(crash_id, unit_nbr, prsn_type_id="DRIVER", prsn_age=age)
        for crash_id in factors_by_crash
        for unit_nbr, age in enumerate([19, 95])
    ]
    # This driver hit a parked car.
    units += [make_unit(6, 1, contrib_factr_1_id="DROWSY"), make_unit(6, 2)]
    drivers.append(make_person(6, 1, prsn_type_id="DRIVER", prsn_age=19))
    actual_df = matched.fault_by_age(
        make_crash_tables(spark, units=units, primary_person=drivers)
    )
    assert to_multiset(actual_df) == to_multiset(
        [(10, None, 2, 1, 2.0), (80, None, 1, 2, 0.5)]
    )


def test_harm_by_style_counts_own_and_other_vehicle_deaths(spark):
    units = [
        make_unit(1, 7, veh_body_styl_id="PICKUP"),
        make_unit(1, 9, veh_body_styl_id="MOTORCYCLE", death_cnt=1),
        make_unit(2, 1, veh_body_styl_id="PICKUP", death_cnt=1),
    ]
    assert to_multiset(
        matched.harm_by_style(make_crash_tables(spark, units=units * 2))
    ) == to_multiset([("PICKUP", 1, 0, 1, 0.0, 1.0), ("MOTORCYCLE", 1, 1, 0, 1.0, 0.0)])


def test_hot_spot_is_flagged_for_many_positives_but_not_for_one(spark):
    baseline_counts = {f"{number:05d}": (200, 20) for number in range(20)}
    actual_df = with_smoothed_rate(
        make_rates_df(spark, {**baseline_counts, "LUCKY": (1, 1), "HOT": (200, 80)})
    )
    smoothed_rates = dict(collect_tuples(actual_df.select("drvr_zip", "smoothed_rate")))
    assert (
        smoothed_rates["00000"] < smoothed_rates["LUCKY"] < 0.2
        and 0.35 < smoothed_rates["HOT"] < 0.4
    )
    assert collect_tuples(actual_df.filter("is_hot_spot").select("drvr_zip")) == [
        ("HOT",)
    ]


@pytest.mark.parametrize("positives", [(0, 0), (10, 10), (4, 5)])
def test_zip_rates_within_sampling_noise_shrink_to_overall_rate(spark, positives):
    actual_df = with_smoothed_rate(
        make_rates_df(spark, {"A": (10, positives[0]), "B": (10, positives[1])})
    )
    overall_rate = sum(positives) / 20
    assert (
        collect_tuples(actual_df.select("smoothed_rate", "is_hot_spot"))
        == [(overall_rate, False)] * 2
    )


def test_published_counts_pool_small_cells_and_preserve_total(spark, sample_dir):
    tables = CrashTables.read(spark, sample_dir)
    cells = publication.casualty_counts(tables).collect()
    small_cells = [
        cell for cell in cells if cell.persons < publication.MIN_CELL_PERSONS
    ]
    assert (
        all(cell[1:4] == (None, None, None) for cell in small_cells)
        and len(small_cells) <= 1
    )
    assert (
        sum(cell.persons for cell in cells)
        == tables.persons.select(*PERSON_KEY).distinct().count()
    )
    assert {len(cell.zip_area or "") for cell in cells} == {0, 3, 5}


def test_minimum_cell_size_counts_distinct_persons(spark):
    persons = [
        make_person(crash_id, drvr_zip="07051", prsn_age=30) for crash_id in range(9)
    ]
    tables = make_crash_tables(
        spark, primary_person=[*persons, persons[0] | {"death_cnt": 1}]
    )
    assert collect_tuples(publication.casualty_counts(tables)) == [
        (4, None, None, None, 9, 0, 1)
    ]
