"""Fuzzy matching of spelling variants in charge descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.aggregates import most_frequent
from crashlens.functions.text import letters_only
from crashlens.operators.components import connected_components
from crashlens.operators.joins import with_group_totals
from crashlens.operators.near_matches import find_one_edit_edges
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize


def cluster_charge_spellings(tables: CrashTables) -> DataFrame:
    """Map each normalized charge to ``usual_form``, the most frequent spelling in its cluster.

    Charges are normalized by keeping only ASCII letters and uppercasing them. Clusters are the
    connected components of spellings linked by a Levenshtein distance of 1.
    """
    # Materialize the generated ids before use, so they can't change if an executor is lost.
    spellings = materialize(
        tables.charges.groupBy(letters_only("charge").alias("charge_form"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("node", F.monotonically_increasing_id())
        .filter(F.col("charge_form") != "")
    )
    edges = find_one_edit_edges(
        spellings.select("node", "charge_form").toDF("id", "text")
    )
    clustered = spellings.join(connected_components(edges), "node", "left").select(
        "charge_form", "row_count", F.coalesce("component", "node").alias("component")
    )
    return with_group_totals(
        materialize(clustered),
        ["component"],
        most_frequent("charge_form", "row_count").alias("usual_form"),
        F.sum("row_count").alias("group_rows"),
    ).drop("component")
