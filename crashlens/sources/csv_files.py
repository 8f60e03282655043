"""Read and write results as folders of CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Results use RFC 4180 quoting and preserve whitespace, so any string round-trips unchanged.
RESULT_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is set to something else, so use a Unicode noncharacter.
_SENTINEL_TEXT = "\ufdd0"


def write_csv_folder(
    df: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Overwrite ``folder`` with one CSV file per partition. Empty input writes just the header."""
    df.write.mode("overwrite").options(**RESULT_FORMAT).csv(
        folder, compression=compression
    )


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read a folder written by :func:`write_csv_folder`.

    Empty strings are read as null unless ``keep_empty_text`` is set.
    """
    null_value = _SENTINEL_TEXT if keep_empty_text else ""
    reader = spark.read.schema(schema).options(**RESULT_FORMAT)
    return reader.csv(folder, multiLine=True, nullValue=null_value)
