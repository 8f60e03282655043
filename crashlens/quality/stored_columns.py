"""Profile the columns of stored tables, regardless of the types they were loaded with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.grouping import sum_by_key, union_all
from crashlens.sources.tables import create_local_dataframe, table_path

_COLUMN_KEY = ("dataset", "column_name", "stored_type")


def describe_columns(
    spark: SparkSession, store_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Return each column's ``stored_type``, ``stored_rows``, ``null_count`` and ``distinct_values``."""
    columns, exploded_tables = [], []
    for name in table_names:
        df = spark.read.parquet(table_path(store_dir, name))
        string_values = F.array(
            *(df[index].cast("string") for index in range(len(df.columns)))
        )
        exploded = df.select(F.posexplode(string_values).alias("number", "value"))
        exploded_tables.append(
            exploded.withColumn("number", F.col("number") + len(columns))
        )
        columns += [(name, *column) for column in df.dtypes]
    value_counts = union_all(exploded_tables).groupBy("number", "value").count()
    counts = value_counts.select(
        "number",
        F.col("count").alias("stored_rows"),
        F.when(F.isnull("value"), F.col("count")).alias("null_count"),
        F.isnotnull("value").cast("int").alias("distinct_values"),
    )
    schema = ", ".join(["number int", *(f"{column} string" for column in _COLUMN_KEY)])
    column_metadata = create_local_dataframe(
        spark, [(index, *column) for index, column in enumerate(columns)], schema
    )
    totals = sum_by_key([column_metadata.select("number"), counts], ["number"])
    return column_metadata.join(totals, "number").drop("number")
