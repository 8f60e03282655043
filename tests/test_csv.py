"""Tests for CSV I/O and delivery log parsing. The malformed lines here are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from crashlens.functions.csv_fields import is_integer
from crashlens.quality.delivered_files import infer_column_types
from crashlens.sources import deliveries
from crashlens.sources.csv_files import read_csv_folder, write_csv_folder
from crashlens.sources.csv_tables import CsvLayout, read_csv_table
from crashlens.sources.tables import create_local_dataframe
from tests.support import (
    to_multiset,
    make_damage,
    delivery,
    make_dataframe,
    read_csv_lines,
    collect_tuples,
)

TEXT_SCHEMA = "id int, text string"
HEADER_LAYOUT = CsvLayout(columns="header")


def delivered(spark, dataset, lines):
    return make_dataframe(spark, "csv_lines", delivery(1, dataset, lines))


def test_csv_output_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(11)
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "É",
        "😀",
        "NA",
        "'",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3_000)]
    rows = list(enumerate([*texts, "", None, "text", "x" * 2_000_000]))
    write_csv_folder(create_local_dataframe(spark, rows, TEXT_SCHEMA), str(tmp_path))
    assert to_multiset(
        read_csv_folder(spark, str(tmp_path), TEXT_SCHEMA, keep_empty_text=True)
    ) == to_multiset(rows)
    table = read_csv_table(
        spark, [str(tmp_path)], "damages", CsvLayout(dialect="rfc4180")
    )
    assert to_multiset(table.rows) == to_multiset(
        [(row_id, text or None) for row_id, text in rows]
    )
    assert table.bad_lines.isEmpty()


def test_csv_output_is_overwritten_with_header_in_every_file(spark, tmp_path):
    write_csv_folder(spark.range(100), str(tmp_path))
    df = create_local_dataframe(spark, [(1, 'a, "b"'), (2, "")], TEXT_SCHEMA)
    write_csv_folder(df.repartitionByRange(2, "id"), str(tmp_path))
    assert read_csv_lines(tmp_path) == [
        ["id,text", '1,"a, ""b"""'],
        ["id,text", '2,""'],
    ]
    assert to_multiset(
        read_csv_folder(spark, str(tmp_path), TEXT_SCHEMA)
    ) == to_multiset([(1, 'a, "b"'), (2, None)])


def test_zip_leading_zero_is_preserved_only_with_declared_schema(spark, tmp_path):
    (tmp_path / "zips.csv").write_text("CRASH_ID,DRVR_ZIP\n1,07051\n")
    for types, expected in (("inferred", 7051), ("declared", "07051")):
        layout = CsvLayout(columns="header", types=types)
        df = read_csv_table(spark, [str(tmp_path)], "primary_person", layout).rows
        assert collect_tuples(df.select("crash_id", "drvr_zip")) == [(1, expected)]


def test_unknown_dialect_is_rejected():
    with pytest.raises(ValueError, match="dialect must be delivery or rfc4180"):
        CsvLayout(dialect="tabs")


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_table(spark, [str(tmp_path / "absent.csv")], "units")


def test_csv_columns_are_mapped_by_header(spark, tmp_path):
    lines = [
        "CHARGE,DESK NO.,UNIT_NBR,CRASH_ID",
        '"RAN \\"STOP\\", TWICE",A,1,7000000001',
        '"RAN \\"STOP\\", TWICE",A,01,7000000001',
        '"RAN \\"STOP\\", TWICE",B,1,7000000001',
        " NA,,,2",
        "SPEEDING,A,NA,3",
        "SPEEDING,A,1,",
        "SPEEDING,A,1",
        "SPEEDING,A,1,4,5",
    ]
    (tmp_path / "charges.csv").write_text("\r\n".join(lines))
    (tmp_path / "other order.csv").write_text("crash_id,charge\n5,X")
    df = read_csv_table(spark, [str(tmp_path)], "charges", HEADER_LAYOUT).rows
    duplicate_row = (7000000001, 1, None, 'RAN "STOP", TWICE', None, None)
    other_rows = [(2, None, None, " NA", None, None), (5, None, None, "X", None, None)]
    assert to_multiset(df) == to_multiset([duplicate_row, duplicate_row, *other_rows])
    with pytest.raises(ValueError, match="prsn_nbr"):
        read_csv_table(
            spark, [str(tmp_path)], "charges", HEADER_LAYOUT, ["crash_id", "prsn_nbr"]
        )


@pytest.mark.parametrize("keep", [False, True])
def test_bad_csv_lines_are_reported_and_optionally_kept(spark, tmp_path, keep):
    lines = [
        "CRASH_ID,UNIT_NBR,CHARGE",
        "1,,A",
        "1,NA,A",
        "1,NA,A",
        "1,1.0,A",
        ",1,B",
        "2,1",
    ]
    (tmp_path / "charges.csv").write_text("\n".join(lines))
    table = read_csv_table(
        spark, [str(tmp_path)], "charges", HEADER_LAYOUT, keep_bad_lines=keep
    )
    malformed_rows = [(1, None, "A"), (1, None, "A"), (None, 1, "B"), (2, 1, None)]
    expected = [(1, None, "A"), *(malformed_rows if keep else [])]
    assert to_multiset(
        table.rows.select("crash_id", "unit_nbr", "charge")
    ) == to_multiset(expected)
    assert to_multiset(table.bad_lines.select("line_text")) == to_multiset(
        list(zip(lines[2:]))
    )


def test_delivery_log_round_trips_arbitrary_text(spark):
    rng = random.Random(12)
    tokens = ['"', ",", " ", "\\x", "\\\\y", "é", "\r", "￿", "NA"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2_000)]
    rows = list(enumerate([*texts, '",' * 100_000]))
    lines_df = delivered(spark, "damages", [make_damage(*row) for row in rows])
    assert to_multiset(deliveries.parse_valid_rows(lines_df, "damages")) == to_multiset(
        rows
    )


def test_bad_lines_report_first_failed_validation(spark):
    expected_reasons = {
        "": "field_count",
        "1,1,1,A,B": "field_count",
        ",1,1,A,B,C,": "field_count",
        "," * 50_000: "field_count",
        '1,1,1,"' + 'NEVER CLOSED \\" ' * 50_000: "field_count",
        "1,1,1" + f",{'LONG ' * 50_000}" * 4: "field_count",
        '"",NA,1,A,B,C': "no_crash_id",
        "1,NA,1,A,B,C": "not_integer",
        "1,1.0,1,A,B,C": "not_integer",
        "1, 1,1,A,B,C": "not_integer",
        "1,1\n,1,A,B,C": "not_integer",
        "1,2147483648,1,A,B,C": "not_integer",
        "﻿7000000001,1,1,A,B,C": "not_integer",
    }
    valid_lines = ['+1,"-2147483648",,,"",007']
    lines_df = delivered(spark, "charges", [*expected_reasons, *valid_lines])
    assert (
        dict(
            collect_tuples(deliveries.bad_lines(lines_df).select("line_text", "reason"))
        )
        == expected_reasons
    )
    expected_row = (1, -(2**31), None, None, None, "007")
    assert collect_tuples(deliveries.parse_valid_rows(lines_df, "charges")) == [
        expected_row
    ]


@pytest.mark.parametrize(("sql_type", "bits"), [("int", 32), ("bigint", 64)])
def test_is_integer_enforces_exact_type_bounds(spark, sql_type, bits):
    limit = 2 ** (bits - 1)
    offsets = [
        0,
        *(
            sign * 10**exponent
            for sign in (1, -1)
            for exponent in range(len(str(limit)))
        ),
    ]
    numbers = [0, 9, 10 * limit, *(limit + offset for offset in offsets)]
    texts = [
        f"{prefix}{number}"
        for number in numbers
        for prefix in ("", "+", "-", "00", "-00")
    ]
    actual_df = create_local_dataframe(spark, zip(texts), "text string").select(
        "text", is_integer(F.col("text"), sql_type)
    )
    assert dict(collect_tuples(actual_df)) == {
        text: -limit <= int(text) < limit for text in texts
    }


def test_infers_narrowest_type_per_column(spark):
    lines = ['007,2147483648,1e3,1,,"9"', f"+1,1,.5,NA,,{'9' * 20}", "x,x,x"]
    inferred_df = infer_column_types(delivered(spark, "charges", lines)).filter(
        "dataset = 'charges'"
    )
    types = [
        row.inferred_type for row in inferred_df.orderBy("column_position").collect()
    ]
    assert types == ["int", "bigint", "double", "string", "string", "double"]


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    contents = [
        [f"{number},ENTRY {name}" for number in range(300)] + ["", name]
        for name in "AB"
    ]
    for number, lines in enumerate(contents):
        (tmp_path / f"{number}.csv").write_text("\n".join(lines))
    log_df = deliveries.read_delivered_files(spark, str(tmp_path), "damages")
    lines_by_file = {}
    for row in log_df.collect():
        lines_by_file.setdefault(row.file_id, {})[row.line_nbr] = row.line_text
    actual = sorted(lines_by_file.values(), key=lambda lines: lines[1])
    assert actual == [dict(enumerate(lines, start=1)) for lines in contents]
    assert log_df.dtypes == make_dataframe(spark, "csv_lines", []).dtypes


def test_small_files_are_coalesced_into_few_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.openCostInBytes": "128m"})
    parallelism = spark.sparkContext.defaultParallelism
    for number in range(3 * parallelism):
        (tmp_path / f"{number}.csv").write_text(f"HEADER\n{number}\n")
    lines_df = deliveries.numbered_lines(spark, [str(tmp_path)]).select(
        "line_nbr", "line_text"
    )
    expected = [
        line
        for number in range(3 * parallelism)
        for line in ((1, "HEADER"), (2, str(number)))
    ]
    assert to_multiset(lines_df) == to_multiset(expected)
    assert lines_df.rdd.getNumPartitions() <= parallelism
