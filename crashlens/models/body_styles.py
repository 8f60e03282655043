"""Predict a vehicle's body style from the styles recorded for similar vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.aggregates import most_frequent
from crashlens.functions.conditions import is_known
from crashlens.models.holdout import is_held_out
from crashlens.operators.broadcasts import join_lookup
from crashlens.operators.joins import lookup_join
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

FEATURE_COLUMNS = ("veh_make_id", "veh_mod_id", "veh_mod_year")

# Column combinations that define groups of similar vehicles.
PEER_GROUPS = (
    ("veh_make_id", "veh_mod_id", "veh_mod_year"),
    ("veh_make_id", "veh_mod_id"),
    ("veh_mod_id",),
    ("veh_make_id",),
)

# Pseudocount added to each peer group's total, so small unanimous groups get low confidence.
CONFIDENCE_SMOOTHING = 5


def with_predicted_style(tables: CrashTables) -> DataFrame:
    """Return each units row with ``held_out`` and a style predicted from make, model and year."""
    held_out = is_held_out("crash_id").alias("held_out")
    # Wrapping the columns in a struct makes the join key null-safe.
    vehicle = F.struct(*FEATURE_COLUMNS).alias("vehicle")
    units = materialize(
        tables.distinct(
            "units", *UNIT_KEY, "vin", "veh_body_styl_id", held_out, vehicle
        )
    )
    return join_lookup(units, build_style_lookup(units), ["vehicle"]).drop("vehicle")


def build_style_lookup(units: DataFrame) -> DataFrame:
    """Build a lookup from ``vehicle`` to ``predicted_style``, trained without the held-out rows.

    Each peer group's most frequent style is a candidate, and the one with the highest confidence is
    selected. Vehicles without peers fall back to the most frequent style overall.
    """
    style = F.when(
        ~F.col("held_out") & is_known("veh_body_styl_id"), F.col("veh_body_styl_id")
    )
    examples = units.select("vehicle", style.alias("style"))
    votes = materialize(
        examples.groupBy("vehicle", "style").agg(F.count("style").alias("votes"))
    )
    total_votes = F.sum("votes").alias("votes")
    top_style = most_frequent("style", "votes").alias("proposal")

    memberships = votes.withColumn("peers", F.explode(_peer_keys()))
    candidates = (
        memberships.groupBy("peers", "style")
        .agg(total_votes)
        .groupBy("peers")
        .agg(
            top_style,
            (F.max("votes") / (F.sum("votes") + CONFIDENCE_SMOOTHING)).alias(
                "certainty"
            ),
        )
    )
    predictions = (
        lookup_join(memberships.select("vehicle", "peers"), candidates, ["peers"])
        .groupBy("vehicle")
        .agg(most_frequent("proposal", "certainty").alias("proposal"))
    )
    fallback_style = votes.groupBy("style").agg(total_votes).select(top_style).scalar()
    return predictions.select(
        "vehicle", F.coalesce("proposal", fallback_style).alias("predicted_style")
    )


def _peer_keys() -> Column:
    """Return a vehicle's join key for each peer group: the group index and its column values."""

    def build_key(index: int, columns: tuple[str, ...]) -> Column:
        values = [F.col("vehicle")[name].cast("string") for name in columns]
        return F.array(F.lit(str(index)), *values)

    return F.array(
        *(build_key(index, columns) for index, columns in enumerate(PEER_GROUPS))
    )
