"""Parquet table I/O. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashlens.operators.deduplication import deduplicate_rows, select_with_fingerprint
from crashlens.operators.joins import SkewAwarePartitioner
from crashlens.operators.sieves import deduplicate_with_bloom_filter
from crashlens.sources import files
from crashlens.sources.schemas import COLUMNS, DEDUP_HASH_COLUMNS, UNIT_KEY, to_ddl

# Marker file indicating that a table has no duplicate rows. Overwriting the table removes it.
DISTINCT_MARKER = "_DISTINCT"

# The streaming file sink's metadata log. When present, readers see only the files listed in it.
STREAM_LOG = "_spark_metadata"


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks these columns: {', '.join(columns)}")
        self.source = source
        self.columns = columns


class CrashTables:
    """Provides access to the crash tables with exact duplicate rows removed.

    Deduplication costs a shuffle only where it can affect the result. When a full table is followed
    by a narrower ``distinct``, ``max`` or ``count_distinct``, Catalyst eliminates the step and
    prunes unused columns. Curated tables skip deduplication entirely.

    Accessing a table that is missing a ``required`` column raises :class:`MissingColumnsError`.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        is_curated: Callable[[str], bool] = lambda name: False,
        required: Mapping[str, Iterable[str]] | None = None,
    ):
        self._load = cache(load)
        self._is_curated = cache(is_curated)
        self._required = required or {}
        self._unit_work: dict[tuple[str, ...], SkewAwarePartitioner] = {}
        self._counting = threading.Lock()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CrashTables:
        """Load tables lazily from ``data_dir``, requiring all declared columns on access."""
        load = partial(read_present_columns, spark, data_dir)
        return cls(load, partial(is_curated, spark, data_dir), COLUMNS)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> CrashTables:
        """Wrap DataFrames from any other source, such as a catalog, keyed by table name."""
        return cls(dataframes.__getitem__)

    def needing(self, required: Mapping[str, Iterable[str]]) -> CrashTables:
        """Return a view of the same tables that validates only the ``required`` columns."""
        tables = CrashTables(self._load, self._is_curated, required)
        tables._unit_work, tables._counting = self._unit_work, self._counting
        return tables

    def stored(self, name: str) -> DataFrame:
        """Return a table without deduplication, for operations that duplicates don't affect."""
        df = self._load(name)
        require_columns(name, df.columns, self._required.get(name, ()))
        return df

    def distinct(
        self, name: str, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Return a table's distinct rows, optionally filtered by ``where``.

        When counting rows, pass only the ``columns`` needed to avoid shuffling the rest.
        Rows that differ only in unselected columns are still treated as distinct.
        """
        df = self.stored(name) if where is None else self.stored(name).where(where)
        if self._is_curated(name):
            return df.select(*columns) if columns else df
        return deduplicate_rows(df, columns) if columns else df.distinct()

    def for_storing(self, name: str) -> DataFrame:
        """Return distinct full rows. Duplicates are detected eagerly so only they are shuffled."""
        df = self.stored(name)
        if self._is_curated(name):
            return df
        return deduplicate_with_bloom_filter(df, DEDUP_HASH_COLUMNS.get(name, ()))

    def by_unit(self, *names: str) -> SkewAwarePartitioner:
        """Return a cached unit-key partitioner for these tables. The first call counts the keys."""
        tables = list(map(self.stored, names))
        with self._counting:
            if names not in self._unit_work:
                self._unit_work[names] = SkewAwarePartitioner.measured(
                    UNIT_KEY, *tables
                )
            return self._unit_work[names]

    def gathered(
        self,
        partitioner: SkewAwarePartitioner,
        name: str,
        *value_columns: str,
        where: Column | None = None,
    ) -> DataFrame:
        """Like :meth:`distinct`, but also apply ``partitioner`` and include its key columns."""
        df = self.stored(name) if where is None else self.stored(name).where(where)
        columns = [*partitioner.keys, *value_columns]
        if self._is_curated(name):
            return partitioner.gather(df.select(*columns))
        return (
            partitioner.gather(select_with_fingerprint(df, columns))
            .distinct()
            .select(*columns)
        )

    @property
    def persons(self) -> DataFrame:
        return self.distinct("primary_person")

    @property
    def units(self) -> DataFrame:
        return self.distinct("units")

    @property
    def charges(self) -> DataFrame:
        return self.distinct("charges")

    @property
    def damages(self) -> DataFrame:
        return self.distinct("damages")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, assuming that all columns are present."""
    return spark.read.schema(to_ddl(COLUMNS[name])).parquet(table_path(data_dir, name))


def read_present_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns present in a table's files, cast to their declared types."""
    df = spark.read.parquet(table_path(data_dir, name))
    if df.dtypes == list(COLUMNS[name].items()):
        return df
    present = {column.lower() for column in df.columns}
    declared = (
        (column, dtype) for column, dtype in COLUMNS[name].items() if column in present
    )
    return df.select(
        *(df[column].try_cast(dtype).alias(column) for column, dtype in declared)
    )


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns in a table's files, raising if a declared column is missing."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    require_columns(path, df.columns, COLUMNS[name])
    return df


def require_columns(
    source: str, actual_columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise an error naming ``source`` if a required column is missing, ignoring source casing."""
    present = {column.lower() for column in actual_columns}
    missing = [column for column in required if column not in present]
    if missing:
        raise MissingColumnsError(source, missing)


def replace_table(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite a table with ``rows`` and return a DataFrame backed by the written files."""
    path = table_path(data_dir, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_curated_table(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Like :func:`replace_table` for already distinct rows; marks the table as deduplicated."""
    stored_df = replace_table(rows, data_dir, name)
    mark_table(stored_df.sparkSession, data_dir, name, DISTINCT_MARKER)
    return stored_df


def append_to_table(rows: DataFrame, data_dir: str, name: str) -> None:
    """Append ``rows`` to a table by moving in complete files from a staging directory.

    Spark's built-in append would also commit leftover task output from a killed run, which would
    create duplicate rows.
    """
    path = table_path(data_dir, name)
    staging = files.ScratchFolder(rows.sparkSession, path, "_staging")
    try:
        rows.write.parquet(staging.path)
        staging.hand_over("part-*", path)
    finally:
        staging.remove()


def mark_table(spark: SparkSession, data_dir: str, name: str, marker: str) -> None:
    """Write an empty marker file to a table's directory. Overwriting the table removes it."""
    files.write_text(spark, files.join(table_path(data_dir, name), marker), "")


def has_data_files(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table's path holds anything other than markers and hidden files."""
    path = table_path(data_dir, name)
    return files.is_file(spark, path) or files.exists(spark, files.join(path, "[^_.]*"))


def is_curated(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is marked as fully written and deduplicated."""
    return files.has_entry(spark, table_path(data_dir, name), DISTINCT_MARKER)


def observe_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed while ``rows`` is written, avoiding a second pass.

    Write the returned DataFrame without another shuffle: metrics from retried tasks are counted
    exactly once only in a job's final stage.
    """
    observation = Observation()
    return rows.observe(observation, *aggregates), observation


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, such as a job report, that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
