"""Helpers for building small tables and comparing results. All test records are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from crashlens.sources.schemas import COLUMNS, to_ddl
from crashlens.sources.tables import CrashTables, create_local_dataframe, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_unit(crash_id, unit_nbr=1, **values):
    return {"crash_id": crash_id, "unit_nbr": unit_nbr, **values}


def make_person(crash_id, unit_nbr=1, prsn_nbr=1, **values):
    return make_unit(crash_id, unit_nbr, prsn_nbr=prsn_nbr, **values)


def charge(crash_id, description, unit_nbr=1, prsn_nbr=1, **values):
    return make_person(crash_id, unit_nbr, prsn_nbr, charge=description, **values)


def make_damage(crash_id, description):
    return {"crash_id": crash_id, "damaged_property": description}


def make_report(crash_id, entered_at=datetime(2024, 1, 1), **values):
    return {
        "report_id": crash_id,
        "crash_id": crash_id,
        "entered_at": entered_at,
        **values,
    }


def format_csv_row(dataset, row):
    """Serialize a record as a CSV line in the source file format."""

    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = value == "" or "," in text or '"' in text
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    return ",".join(format_field(row.get(column)) for column in COLUMNS[dataset])


def format_csv_header(dataset):
    return ",".join(COLUMNS[dataset]).upper()


def delivery(file_id, dataset, lines, day=1, header=None):
    """Build delivery log rows for one file. ``lines`` holds raw strings or records to serialize."""
    csv_lines = [
        line if isinstance(line, str) else format_csv_row(dataset, line)
        for line in lines
    ]
    return [
        {
            "file_id": file_id,
            "line_nbr": line_nbr,
            "dataset": dataset,
            "delivered_at": datetime(2024, 1, day, 23, 30),
            "line_text": text,
        }
        for line_nbr, text in enumerate(
            [format_csv_header(dataset) if header is None else header, *csv_lines],
            start=1,
        )
    ]


def write_tables(data_dir, **tables):
    """Append a Parquet file to each given table in ``data_dir``; create the rest empty if missing."""
    for name, columns in COLUMNS.items():
        table_dir = Path(table_path(str(data_dir), name))
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, [])
            assert all(row.keys() <= columns.keys() for row in rows)
            schema = pa.schema(
                {
                    column: ARROW_TYPES[data_type]
                    for column, data_type in columns.items()
                }
            )
            part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            # Write to a hidden file, then rename, as a running stream may be watching the directory.
            temp_path = table_dir / ".unfinished"
            pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
            temp_path.rename(part_path)
    return str(data_dir)


def make_dataframe(spark, name, rows):
    """Create a DataFrame from records using the schema of table ``name``."""
    values = [[row.get(column) for column in COLUMNS[name]] for row in rows]
    return create_local_dataframe(spark, values, to_ddl(COLUMNS[name]))


def make_crash_tables(spark, **tables):
    """Build in-memory crash tables. Unspecified tables are empty."""
    return CrashTables(lambda name: make_dataframe(spark, name, tables.get(name, [])))


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(data_dir, statement):
    return collect_tuples(run_sql(data_dir, statement))


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result.collect()]


def to_multiset(rows):
    """Return an unordered multiset of rows, with floats rounded to ten significant digits."""
    rows = rows if isinstance(rows, list) else collect_tuples(rows)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def get_executed_plan(df):
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_csv_lines(directory):
    """Read the lines of every CSV file in a directory, returning one list per file."""
    part_paths = sorted(Path(directory).glob("*.csv"))
    return [path.read_text(encoding="utf-8").splitlines() for path in part_paths]
