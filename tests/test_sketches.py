"""Test that sketch estimates stay within their documented error bounds."""

import math

import pytest

from crashlens.sketches import estimates, queries
from crashlens.sources.tables import CrashTables
from tests.support import fetch_sql_rows, collect_tuples


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=3) if exact else 0


def assert_frequent_item_counts(estimated, exact):
    total = sum(exact.values())
    assert {
        text for text, count in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for text, count in estimated.items():
        assert exact[text] >= 0.001 * total
        assert abs(count - exact[text]) <= math.ceil(0.001 * total)


def test_vehicles_per_make(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT veh_make_id, count(DISTINCT vin), count(DISTINCT vin) FILTER (veh_hnr_fl = 'Y')
        FROM units GROUP BY 1""",
    )
    estimated = {
        row[0]: row[1:]
        for row in collect_tuples(queries.approx_vehicles_per_make(spark, data_dir))
    }
    assert estimated == {
        make: (approx_count(vehicle_count), approx_count(hit_and_run_count))
        for make, vehicle_count, hit_and_run_count in exact
    }


def test_crash_counts_at_every_rollup_level(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT
            ['state_make', 'state', 'make', 'all'][grouping(veh_lic_state_id, veh_make_id) + 1],
            veh_lic_state_id, veh_make_id, count(DISTINCT crash_id)
        FROM units GROUP BY CUBE (veh_lic_state_id, veh_make_id) HAVING count(*) > 0""",
    )
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(queries.approx_crash_counts_rollup(spark, data_dir))
    }
    assert estimated == {row[:3]: approx_count(row[3]) for row in exact}


def test_sketches_stay_small_and_merge_across_periods(spark):
    def build_sketches(start, end):
        crashes_df = spark.range(start, end).toDF("crash_id")
        units_df = crashes_df.selectExpr(
            "*", "'QA' AS veh_lic_state_id", "'A' AS veh_make_id"
        )
        return estimates.crash_sketches(CrashTables.of(units=units_df))

    sketches_df = build_sketches(0, 600_000).union(build_sketches(400_000, 1_000_000))
    assert all(len(row.sketch) < 40_000 for row in sketches_df.collect())
    assert [
        row[3] for row in collect_tuples(estimates.crashes_from_sketches(sketches_df))
    ] == [approx_count(10**6)] * 4


def test_age_quantiles(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        """SELECT prsn_injry_sev_id, prsn_gndr_id, list(prsn_age ORDER BY prsn_age)
        FROM (SELECT DISTINCT * FROM primary_person)
        WHERE contains(prsn_type_id, 'DRIVER') AND prsn_age BETWEEN 0 AND 120 GROUP BY 1, 2""",
    )
    rows = collect_tuples(queries.approx_driver_age_quantiles(spark, data_dir))
    estimated = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(groups)
    for severity, gender, ages in groups:
        count, *quantiles = estimated[severity, gender]
        assert count == len(ages) and quantiles == sorted(quantiles)
        for probability, estimated_age in zip(
            estimates.AGE_QUANTILES.values(), quantiles, strict=True
        ):
            ranks = [
                rank for rank, age in enumerate(ages, start=1) if age == estimated_age
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_frequent_charges(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT charge, count(*) FROM (SELECT DISTINCT * FROM charges)
        WHERE charge IS NOT NULL GROUP BY 1""",
    )
    assert_frequent_item_counts(
        dict(collect_tuples(queries.approx_frequent_charges(spark, data_dir))),
        dict(exact),
    )


def test_frequent_charges_when_cardinality_exceeds_sketch_capacity(spark):
    charge_expr = "IF(id < 100000, concat('COMMON ', floor(sqrt(id) / 2)), concat('RARE ', id)) AS charge"
    charges_df = spark.range(400_000).selectExpr("id AS crash_id", charge_expr)
    estimated = dict(
        collect_tuples(estimates.frequent_charges(CrashTables.of(charges=charges_df)))
    )
    assert estimated
    assert_frequent_item_counts(
        estimated, dict(collect_tuples(charges_df.groupBy("charge").count().toArrow()))
    )
