"""Streaming table sources and exactly-once table sinks.

Crash records have no event time, and duplicates or join matches may arrive arbitrarily late, so a
watermark can't evict state without changing results. State is kept on disk in RocksDB instead, and
the jobs keep it small by filtering and projecting first.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crashlens.operators.grouping import union_all
from crashlens.sources import files
from crashlens.sources.schemas import COLUMNS, to_ddl
from crashlens.sources.snapshots import SnapshotTable
from crashlens.sources.tables import (
    STREAM_LOG,
    has_data_files,
    read_checked_table,
    table_path,
)

# Approximate limit on Parquet input per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30

# Spark skips files that are this much older than the newest file. The default is one week.
MAX_FILE_AGE = "365000d"

POLL_SECONDS = 1

# State store defaults, applied unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, whole_backlog: bool = False
) -> DataFrame:
    """Read a table as a file stream with its declared schema. Each new file adds rows.

    With ``whole_backlog``, each micro-batch includes all available files, with no size limit.
    """
    if has_data_files(spark, data_dir, name):
        read_checked_table(spark, data_dir, name)
    reader = spark.readStream.schema(to_ddl(COLUMNS[name])).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if not whole_backlog:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # Use a glob so that the path can match either a single file or a directory.
    return reader.parquet(files.join(data_dir, f"{{{name}.parquet}}"))


@dataclass(frozen=True)
class StreamStore:
    """A directory of streaming output tables and their checkpoints.

    A query restarted on the same directory resumes from its checkpoint. Without a trigger
    ``interval`` such as ``"5 minutes"``, it processes the available data and stops.
    """

    folder: str
    interval: str | None = None

    def append(self, **tables: DataFrame) -> list[StreamingQuery]:
        """Append streams to the named Parquet tables, which must have no data from other writers.

        Readers see only the files in the sink's metadata log, so existing files would be hidden.
        """
        for name, df in tables.items():
            spark = df.sparkSession
            path = table_path(self.folder, name)
            is_log_missing = not files.has_entry(spark, path, STREAM_LOG)
            if is_log_missing and has_data_files(spark, self.folder, name):
                raise ValueError(
                    f"A stream would hide the rows in {path}; give it its own store"
                )
        return [
            self._start(
                df.sparkSession,
                df.writeStream.format("parquet").option(
                    "path", table_path(self.folder, name)
                ),
                name,
            )
            for name, df in tables.items()
        ]

    def add(
        self, deltas_df: DataFrame, name: str, keys: Sequence[str]
    ) -> RunningTotals:
        """Add a stream of deltas, which may be negative, to a table of totals per key."""
        return self._fold(deltas_df, name, keys, F.sum)

    def update(
        self, counts_df: DataFrame, name: str, keys: Sequence[str]
    ) -> RunningTotals:
        """Upsert streaming counts into a table. Counts only grow, so the maximum is the latest."""
        return self._fold(counts_df, name, keys, F.max)

    def keep_current(
        self,
        df: DataFrame,
        table: SnapshotTable,
        write_batch: Callable[[DataFrame, int], None],
    ) -> RunningTotals:
        """Commit each micro-batch to ``table`` via ``write_batch``, versioned by batch ID."""

        def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in table.snapshots():
                # This replayed batch is already committed, but must run to update the state store.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                write_batch(batch_df, batch_id)

        writer = df.writeStream.outputMode("update").foreachBatch(
            write_batch_idempotently
        )
        name = posixpath.basename(table.folder)
        return RunningTotals(self._start(df.sparkSession, writer, name), table)

    def _fold(
        self,
        df: DataFrame,
        name: str,
        keys: Sequence[str],
        agg_func: Callable[[str], Column],
    ) -> RunningTotals:
        """Maintain a merge-on-read aggregate table, writing only changed keys per micro-batch."""
        measures = [
            agg_func(column).alias(column)
            for column in df.columns
            if column not in keys
        ]
        table = SnapshotTable(
            df.sparkSession,
            files.join(self.folder, name),
            df.schema.toDDL(),
            lambda layer_dfs: union_all(layer_dfs).groupBy(*keys).agg(*measures),
        )
        return self.keep_current(df, table, table.amend)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = files.join(self.folder, "checkpoints", name)
        with _start_lock, _apply_default_settings(spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


@dataclass(frozen=True)
class RunningTotals:
    """A started streaming query and the table it maintains."""

    query: StreamingQuery
    table: SnapshotTable

    def final_rows(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        finish([self.query])
        return self.table.read()


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
