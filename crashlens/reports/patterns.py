"""Co-occurrence reports for charges within a unit and contributing factors within a crash."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.operators.item_pairs import find_frequent_pairs
from crashlens.operators.item_sets import find_frequent_itemsets
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import CrashTables

# Minimum support for a factor set, as a count and as a fraction of crashes. Both must be met.
MIN_FACTOR_CRASHES = 5
MIN_FACTOR_SHARE = Fraction(1, 1000)


def charge_pairs(tables: CrashTables) -> DataFrame:
    """Find pairs of charge texts that co-occur in at least two units.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    charges = tables.stored("charges").filter(
        cond.has_unit_nbr() & F.isnotnull("charge")
    )
    pairs = find_frequent_pairs(
        charges.select(F.struct(*UNIT_KEY), "charge").toDF("basket", "item")
    )
    return pairs.toDF(
        "charge_a", "charge_b", "units_both", "units_a", "units_b", "lift"
    )


def factor_sets(tables: CrashTables) -> DataFrame:
    """Find frequent itemsets of contributing factors, of any size, with fatal crash counts."""
    factors = F.explode(F.array("contrib_factr_1_id", "contrib_factr_2_id"))
    unit_factors = tables.stored("units").withColumn("factor", factors)
    items = unit_factors.select(
        F.col("crash_id").alias("basket"),
        F.when(cond.is_known("factor"), F.col("factor")).alias("item"),
        cond.is_fatal_unit().alias("marked"),
    )
    return find_frequent_itemsets(items, MIN_FACTOR_CRASHES, MIN_FACTOR_SHARE).select(
        F.array_join("items", " + ").alias("factors"),
        F.size("items").alias("factor_count"),
        F.col("baskets").alias("crashes"),
        F.col("marked_baskets").alias("fatal_crashes"),
    )
