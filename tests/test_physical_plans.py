"""Test physical plan properties that don't affect results but matter for performance at scale."""

import re

import pytest

from crashlens.analyses import standard, strict
from crashlens.analyses.catalog import ANALYSES, REQUIRED_COLUMNS
from crashlens.operators.joins import SkewAwarePartitioner
from crashlens.plans.curate import seed_store
from crashlens.sources.deliveries import parse_valid_rows, read_delivery_log
from crashlens.sources.schemas import COLUMNS, UNIT_KEY, to_ddl
from crashlens.sources.tables import CrashTables, create_local_dataframe
from tests.support import to_multiset, get_executed_plan


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(
        [field.partition(":")[0] for field in schema.split(",")] for schema in schemas
    )


@pytest.fixture
def tables(spark, sample_dir, as_if_large, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return CrashTables.read(spark, sample_dir)


def test_columns_are_pruned_when_duplicates_cannot_affect_result(tables):
    plan = get_executed_plan(standard.state_by_crashes_with_males(tables))
    assert get_scanned_columns(plan) == [
        ["crash_id", "prsn_gndr_id"],
        ["crash_id", "veh_lic_state_id"],
    ]
    assert "EqualTo(prsn_gndr_id,MALE)" in plan


@pytest.mark.parametrize(
    "answer",
    [
        standard.makes_by_airbag_deaths,
        standard.licensed_hit_and_runs,
        standard.zips_by_positive_tests,
        standard.wrecks_marked_no_damage,
        strict.wrecks_without_property_damage,
    ],
)
def test_analysis_prunes_columns_and_uses_sort_merge_joins(tables, answer):
    plan = get_executed_plan(answer(tables))
    assert max(map(len, get_scanned_columns(plan))) <= 5
    assert (
        "SortMergeJoin" in plan and "Broadcast" not in plan and "Cartesian" not in plan
    )


@pytest.mark.parametrize("number", [3, 4, 6, 7, 8])
def test_each_table_is_shuffled_once_without_hot_keys(tables, number):
    plan = get_executed_plan(ANALYSES[f"analysis_{number}"].answer(tables))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(crash_id#\d+L, unit_nbr", plan))
        == 2
    )
    assert plan.count("Exchange ") == 4


def test_speeding_aggregation_shuffles_each_of_three_tables_once(tables, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(standard, "materialize", capture_plan)
    standard.makes_by_speeding(tables)
    assert [plan.count("Exchange ") for plan in plans] == [4]


@pytest.mark.parametrize("number", [3, 4, 6, 7, 8, 10])
def test_hot_key_plan_returns_same_result_as_default_plan(
    spark, messy_dir, monkeypatch, number
):
    def run_analysis():
        return to_multiset(
            ANALYSES[f"analysis_{number}"].answer(CrashTables.read(spark, messy_dir))
        )

    expected = run_analysis()
    monkeypatch.setattr(
        CrashTables,
        "by_unit",
        lambda *_: SkewAwarePartitioner(UNIT_KEY, has_hot_key=True),
    )
    assert run_analysis() == expected


def test_curated_table_is_not_deduplicated_again(spark, tables, sample_dir, tmp_path):
    assert "Exchange" in get_executed_plan(standard.two_wheelers(tables))
    seed_store(spark, sample_dir, str(tmp_path), ["units"])
    plan = get_executed_plan(
        standard.two_wheelers(CrashTables.read(spark, str(tmp_path)))
    )
    assert "Exchange" not in plan
    assert get_scanned_columns(plan) == [["vin", "veh_body_styl_id"]]


def test_rank_limit_is_applied_before_shuffle(tables):
    plan = get_executed_plan(standard.makes_third_to_fifth(tables))
    assert re.search(
        r"Exchange SinglePartition.*\n.*WindowGroupLimit.*5, Partial", plan
    )


def test_parsing_splits_lines_once_and_pushes_down_dataset_filter(
    spark, tables, sample_dir
):
    plan = get_executed_plan(
        parse_valid_rows(read_delivery_log(spark, sample_dir), "damages")
    )
    assert plan.count("regexp_extract_all") == 1
    assert "EqualTo(dataset,damages)" in plan


@pytest.mark.parametrize("analysis", ANALYSES.values(), ids=ANALYSES)
def test_analysis_requires_only_declared_columns(spark, analysis):
    minimal_dfs = {
        name: create_local_dataframe(
            spark, [], to_ddl({column: COLUMNS[name][column] for column in columns})
        )
        for name, columns in analysis.needs.items()
    }
    result_df = analysis.answer(CrashTables.of(**minimal_dfs))
    assert result_df.columns == analysis.header.lower().split(",")
    assert all(
        set(df.columns) <= set(REQUIRED_COLUMNS[name])
        for name, df in minimal_dfs.items()
    )


def test_analyses_on_same_tables_measure_skew_once(tables, monkeypatch):
    calls = []
    monkeypatch.setattr(
        SkewAwarePartitioner,
        "measured",
        lambda *_: calls.append(1) or SkewAwarePartitioner(UNIT_KEY),
    )
    for number in (3, 4, 6, 7, 8):
        ANALYSES[f"analysis_{number}"].answer(tables)
    assert len(calls) == 1
