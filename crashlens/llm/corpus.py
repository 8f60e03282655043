"""Shared definitions of document text, words and row keys for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Names of the columns returned by ``row_key``.
ROW_KEY_COLUMNS = ["row_id", "row_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table, such as ``documents``, ``pages`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and one label column, such as ``quality`` or ``toxic``, aliased to ``label``."""
    label = F.col(label_col).cast("int").alias("label")
    return read_corpus_table(spark, data_dir, "labels").select("doc_id", label)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise re-evaluate it, or copy a binary column, per element.
    """
    return F.transform(F.array(value), func)[0]


def row_key(*extra_cols: str) -> list[Column]:
    """Return two non-null key columns that identify a document even with null or duplicate ids.

    Rows share a key only if they match on ``doc_id``, ``text`` and ``extra_cols``.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias(ROW_KEY_COLUMNS[0]),
        F.xxhash64("doc_id", text_or_empty(), *extra_cols).alias(ROW_KEY_COLUMNS[1]),
    ]


def deduplicate_by_row_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep one record per ``row_key``, nested in a ``row`` struct to avoid column name collisions."""
    row = F.col("row")
    return (
        docs.select(*row_key(*extra_cols), F.struct("*").alias("row"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.min_by(row, F.xxhash64(row.cast("string"))).alias("row"))
    )
