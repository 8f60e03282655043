"""Tests for the batch pipeline, from settings file to CSV output, and for the CLI."""

import json
from pathlib import Path

import pytest

from crashlens.__main__ import discover_jobs, parse_arguments
from crashlens.analyses.catalog import ANALYSES, to_string_columns
from crashlens.operators.grouping import union_all
from crashlens.plans import queries
from crashlens.plans.batch import (
    BatchFailedError,
    load_tables,
    run_analyses,
    run_analyses_independently,
    run_batch,
)
from crashlens.plans.settings import Settings, read_settings
from crashlens.sources.schemas import DATASETS
from crashlens.sources.tables import (
    CrashTables,
    MissingColumnsError,
    read_table,
    replace_table,
)
from crashlens.sql_text import read_sql
from tests.support import (
    to_multiset,
    format_csv_row,
    format_csv_header,
    run_sql,
    read_csv_lines,
    fetch_sql_rows,
    collect_tuples,
    make_unit,
)


@pytest.fixture
def sections(tmp_path, messy_dir):
    """Write each messy table as two CSV files and return batch settings that read them."""
    (tmp_path / "in").mkdir()
    for name in DATASETS:
        lines = [
            format_csv_row(name, row)
            for row in run_sql(messy_dir, f"FROM {name}").to_pylist()
        ]
        for part in (0, 1):
            text = "\n".join(
                [format_csv_header(name), *lines[part::2], "-- PAGE BREAK --"]
            )
            (tmp_path / "in" / f"{name}-{part}.csv").write_text(text, encoding="utf-8")
    data_config = {
        "input_path": str(tmp_path / "in"),
        "output_path": str(tmp_path / "out"),
    }
    data_config |= {name: f"{name}-*.csv" for name in DATASETS}
    return {
        "data": data_config | {"units": ["units-0.csv", "units-1.csv"]},
        "analyses": list(ANALYSES),
    }


def write_settings_file(directory, sections):
    path = directory / "settings.json"
    path.write_text(json.dumps(sections))
    return str(path)


def test_csv_batch_writes_all_ten_results_with_headers(
    spark, tmp_path, sections, messy_dir
):
    results = run_batch(spark, write_settings_file(tmp_path, sections))

    # Empty strings in CSV input are read as null.
    null_if_empty_ctes = ", ".join(
        f"{name} AS (SELECT if(COLUMNS(*)::TEXT = '', NULL, COLUMNS(*)) FROM main.{name})"
        for name in DATASETS
    )
    expected = fetch_sql_rows(
        messy_dir, f"WITH {null_if_empty_ctes} {read_sql('ten_answers')}"
    )
    actual_df = union_all(
        to_string_columns(result.analysis, result.rows) for result in results
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    assert sum(result.row_count for result in results) == len(expected)
    assert [
        read_csv_lines(tmp_path / "out" / f"Analysis{n}")[0][0] for n in range(1, 11)
    ] == [
        "CRASH_ID,NO_OF_MALES_KILLED",
        "VIN",
        "VEH_MAKE_ID,COUNT_VEHICLES",
        "NO_OF_VEHICLES",
        "VEH_LIC_STATE_ID,crash_count",
        "VEH_MAKE_ID",
        "VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID",
        "DRVR_ZIP,crash_count",
        "CRASH_ID",
        "VEH_MAKE_ID,total_offenses",
    ]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("inputs-*"))


@pytest.mark.parametrize(("keep", "saved_rows"), [(False, 0), (True, 1)])
def test_bad_lines_are_reported_and_included_only_if_configured(
    spark, tmp_path, sections, caplog, keep, saved_rows
):
    motorcycle = make_unit(
        1, vin="V1", veh_mod_year="NA", veh_body_styl_id="MOTORCYCLE"
    )
    lines = [format_csv_header("units"), format_csv_row("units", motorcycle)]
    (tmp_path / "in" / "one.csv").write_text("\n".join(lines))
    data_config = sections["data"] | {"units": "one.csv", "keep_bad_lines": keep}
    (result,) = run_batch(
        spark,
        write_settings_file(tmp_path, {"data": data_config, "analyses": "analysis_2"}),
    )
    assert result.row_count == saved_rows
    assert "units: 1 bad lines" in caplog.text
    (bad_line,) = spark.read.parquet(
        str(tmp_path / "out" / "bad_lines" / "units.parquet")
    ).collect()
    assert bad_line.file.endswith("/one.csv") and bad_line[1:] == (
        2,
        "not_integer",
        lines[1],
    )


@pytest.fixture
def delivered(tmp_path, messy_dir):
    """Rebuild the CSV files from the messy delivery log and return batch settings for them."""
    files_sql = """SELECT dataset, file_id, string_agg(line_text || chr(10), '' ORDER BY line_nbr)
        FROM csv_lines GROUP BY ALL"""
    for dataset, file_id, text in fetch_sql_rows(messy_dir, files_sql):
        (tmp_path / f"{dataset}-{file_id}.csv").write_text(text, encoding="utf-8")
    data_config = {"input_path": str(tmp_path), "output_path": str(tmp_path / "out")}
    return {
        "data": data_config | {name: f"{name}-*.csv" for name in DATASETS},
        "analyses": list(ANALYSES),
    }


def test_delivered_files_match_delivery_log_results(
    spark, tmp_path, delivered, messy_dir
):
    results = run_batch(spark, write_settings_file(tmp_path, delivered))
    actual_df = union_all(
        to_string_columns(result.analysis, result.rows) for result in results
    )
    assert to_multiset(actual_df) == to_multiset(
        run_sql(messy_dir, read_sql("run_all_analyses"))
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "bad_lines" / "*")).drop(
        "file"
    )
    expected_sql = (
        f"SELECT line_nbr, reason, line_text FROM ({read_sql('quarantine_bad_lines')})"
    )
    assert to_multiset(quarantined_df) == to_multiset(run_sql(messy_dir, expected_sql))


def test_settings_can_enable_type_inference(spark, tmp_path, delivered):
    delivered["data"] |= {"csv": {"types": "inferred"}, "damages": "few.csv"}
    (tmp_path / "few.csv").write_text("id\n007,1.5\n7,1.50\n\n8\n")
    settings_path = write_settings_file(tmp_path, delivered)
    store_dir = str(tmp_path / "store")
    column_stats = {
        row[:2]: row[2:]
        for row in load_tables(spark, settings_path, store_dir).collect()
    }
    assert column_stats["damages", "crash_id"] == ("int", 2, 0, 2)
    assert column_stats["damages", "damaged_property"] == ("double", 2, 1, 1)
    assert column_stats["units", "crash_id"][0] == "string" and len(column_stats) == 40
    tables = CrashTables.read(spark, store_dir)
    assert (
        run_analyses(spark, tables, ["analysis_7"], str(tmp_path / "out"))[0].row_count
        > 0
    )


def test_missing_column_fails_only_dependent_analyses(spark, tmp_path, messy_dir):
    store_dir = str(tmp_path / "store")
    output_dir = tmp_path / "out"
    for name in DATASETS:
        replace_table(
            read_table(spark, messy_dir, name).drop("prsn_gndr_id"), store_dir, name
        )
    for job in ("crashes_over_two_males_killed", "top_state_crashes_without_females"):
        with pytest.raises(
            MissingColumnsError, match="primary_person lacks .*: prsn_gndr_id"
        ):
            discover_jobs()[job](spark, store_dir)
    results_df = run_analyses_independently(
        spark, CrashTables.read(spark, store_dir), str(output_dir)
    )
    expected_failures = [
        (f"Analysis{n}", "primary_person.prsn_gndr_id", None, None) for n in (1, 5)
    ]
    assert to_multiset(results_df.filter("missing_column IS NOT NULL")) == to_multiset(
        expected_failures
    )
    expected_dirs = {f"Analysis{n}" for n in range(1, 11) if n not in (1, 5)}
    assert {path.name for path in output_dir.iterdir()} == expected_dirs


def test_example_settings_are_valid(spark):
    pytest.importorskip("yaml")
    settings = read_settings(
        spark, str(Path(__file__).parents[1] / "settings.example.yml")
    )
    assert settings.analyses == tuple(ANALYSES)
    assert Settings.from_sections(json.loads(settings.to_json())) == settings


@pytest.mark.parametrize("entry", ["data", "analyses", "output_path", "damages"])
def test_missing_setting_error_includes_key(sections, entry):
    sections["data"].pop(entry, None)
    sections.pop(entry, None)
    with pytest.raises(KeyError, match=entry):
        Settings.from_sections(sections)


def test_missing_settings_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.yml"):
        run_batch(spark, str(tmp_path / "absent.yml"))


@pytest.mark.parametrize("entry", ["input_path", "charges"])
def test_missing_input_fails_before_writing_output(spark, tmp_path, sections, entry):
    sections["data"][entry] = str(tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run_batch(spark, write_settings_file(tmp_path, sections))
    assert not (tmp_path / "out").exists()


def test_failed_analysis_preserves_earlier_output_and_aborts_batch(
    spark, tmp_path, messy_dir
):
    units_only = CrashTables.of(units=read_table(spark, messy_dir, "units"))
    with pytest.raises(BatchFailedError, match="analysis_1") as exc_info:
        run_analyses(spark, units_only, ["analysis_1", "analysis_2"], str(tmp_path))
    assert exc_info.value.finished == []
    assert not list(tmp_path.iterdir())

    with pytest.raises(BatchFailedError, match="Unknown analysis 'analysis_0'"):
        run_analyses(spark, units_only, ["analysis_2", "analysis_0"], str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["Analysis2"]


def test_rerun_after_failure_does_not_duplicate_output(spark, tmp_path, sample_dir):
    query_names = {
        1: "crashes_over_two_males_killed",
        2: "two_wheeler_vins",
        7: "top_ethnicity_per_body_style",
        9: "insured_wrecks_marked_no_damage",
    }
    row_counts = {
        n: run_sql(sample_dir, read_sql(name)).num_rows
        for n, name in query_names.items()
    }
    assert collect_tuples(
        queries.run_stop_and_rerun(spark, sample_dir, str(tmp_path))
    ) == [
        (1, 1, "analysis_1", "done", row_counts[1], True),
        (1, 2, "analysis_2", "done", row_counts[2], True),
        (1, 3, "analysis_11", "failed", None, False),
        (1, 4, "analysis_9", "not_run", None, False),
        *(
            (2, step, f"analysis_{n}", "done", row_counts[n], True)
            for step, n in enumerate(row_counts, 1)
        ),
    ]
    for number, count in row_counts.items():
        assert (
            sum(
                len(part) - 1 for part in read_csv_lines(tmp_path / f"Analysis{number}")
            )
            == count
        )


def test_batch_command_prints_results_from_parquet_tables(
    spark, tmp_path, messy_dir, capsys
):
    data_config = {"input_path": messy_dir, "output_path": str(tmp_path / "out")}
    data_config |= {name: f"{name}.parquet" for name in DATASETS}
    settings_path = write_settings_file(
        tmp_path, {"data": data_config, "analyses": "analysis_5"}
    )
    args = parse_arguments(["batch", settings_path])
    args.run(spark, args)
    ((state, crash_count),) = fetch_sql_rows(
        messy_dir, read_sql("top_state_crashes_with_males")
    )
    stdout = capsys.readouterr().out
    assert f"Analysis5: state {state}" in stdout and f"|{crash_count}" in stdout


def test_job_command_forwards_arguments_and_saves_result(spark, tmp_path, messy_dir):
    store_dir = str(tmp_path / "store")
    result_dir = str(tmp_path / "result")
    args = parse_arguments(
        ["job", "quarantine_bad_lines", messy_dir, store_dir, "--save", result_dir]
    )
    args.run(spark, args)
    assert to_multiset(spark.read.parquet(result_dir)) == to_multiset(
        spark.read.parquet(f"{store_dir}/quarantine.parquet")
    )


def test_deliver_command_ingests_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    data_dir = str(tmp_path / "data")
    landing_dir.mkdir()
    args = parse_arguments(["deliver", "damages", str(landing_dir), data_dir])
    for crash_id in (1, 2):
        (landing_dir / f"{crash_id}.csv").write_text(
            f"{format_csv_header('damages')}\n{crash_id},GATE\nbad\n"
        )
        args.run(spark, args)
    report_df = queries.ingest_csv_files(spark, data_dir).filter("file_count > 0")
    assert collect_tuples(report_df) == [("damages", 2, 4, 2, 0, 2, 2)]


@pytest.mark.parametrize(
    "words", [["new_folder", "data"], ["casualty_cube", "data", "surplus"]]
)
def test_job_command_rejects_unknown_job_or_extra_arguments(words, capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["job", *words])
    assert words[0] in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
