"""Logistic regression for a person's risk of fatal or incapacitating injury in a crash."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import codes
from crashlens.functions import conditions as cond
from crashlens.models.holdout import is_held_out
from crashlens.operators.joins import lookup_join
from crashlens.sources.schemas import PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import CrashTables, create_local_dataframe
from crashlens.sources.workspace import materialize

# Weight, in persons, of each pseudo-observation added to keep the coefficients finite.
PRIOR_WEIGHT = 0.1

TOLERANCE = 1e-4


def person_features() -> dict[str, Column]:
    """Return person-level features. None uses severity or casualty counts, to avoid label leakage."""
    age = F.when(cond.has_age(), F.col("prsn_age"))
    return {
        "unbelted": cond.is_unbelted(),
        "airbag_deployed": F.col("prsn_airbag_id").startswith("DEPLOYED"),
        "passenger": F.col("prsn_type_id") == "PASSENGER",
        "pedestrian": F.col("prsn_type_id") == "PEDESTRIAN",
        "alcohol": cond.tested_positive(),
        "male": cond.is_male(),
        "aged_45_or_more": age >= 45,
        "aged_65_or_more": age >= 65,
    }


def unit_features() -> dict[str, Column]:
    """Return unit-level features. None uses injury severity or casualty counts."""
    damage = F.col("veh_dmag_scl_1_id")
    return {
        "two_wheeler": F.col("veh_body_styl_id").contains("MOTORCYCLE"),
        "speed_factor": cond.factor_contains("SPEED"),
        "alcohol_factor": cond.factor_contains("ALCOHOL"),
        "undamaged": damage == "NO DAMAGE",
        **{
            f"damage_{level}": damage.startswith(f"DAMAGED {level}")
            for level in range(1, 8)
        },
        "heavy_second_damage": F.col("veh_dmag_scl_2_id").isin(
            *codes.HEAVY_DAMAGE_SCALES
        ),
    }


def feature_names() -> list[str]:
    """Return the feature names in the order of the model's coefficients."""
    return [*person_features(), *unit_features()]


def build_examples(tables: CrashTables) -> DataFrame:
    """Build one row per numbered person, with ``held_out`` and a ``circumstances`` feature bitmask.

    Each feature, like the ``serious`` label, is true if it is true in any version of the record.
    ``serious`` is null if no version has a known severity.
    """
    person_flags = person_features()
    serious = F.bool_or(F.when(cond.has_severity(), cond.is_seriously_injured()))
    persons = (
        tables.stored("primary_person")
        .filter(cond.has_unit_nbr() & F.isnotnull("prsn_nbr"))
        .groupBy(*PERSON_KEY)
        .agg(
            serious.alias("serious"),
            _bits(person_flags, first_bit=0).alias("person_bits"),
        )
    )
    unit_bits = _bits(unit_features(), first_bit=len(person_flags)).alias("unit_bits")
    units = tables.stored("units").groupBy(*UNIT_KEY).agg(unit_bits)
    return lookup_join(persons, units, UNIT_KEY, "left").select(
        *PERSON_KEY,
        "serious",
        is_held_out("crash_id").alias("held_out"),
        (F.col("person_bits") + F.zeroifnull("unit_bits")).alias("circumstances"),
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the labeled rows from :func:`build_examples` that aren't held out."""
    weighted_examples = (
        examples.filter(F.isnotnull("serious") & ~F.col("held_out"))
        .groupBy("circumstances", F.col("serious").cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # Add both labels for each feature alone, to handle constant features and perfect separation.
    feature_count = len(feature_names())
    prior_masks = [0, *(1 << bit for bit in range(feature_count))]
    prior = create_local_dataframe(
        examples.sparkSession,
        [(mask, label, PRIOR_WEIGHT) for mask in prior_masks for label in (0.0, 1.0)],
        "circumstances int, label double, weight double",
    )
    features = array_to_vector(F.array(*map(_has_feature, range(feature_count))))
    regression = LogisticRegression(
        family="binomial", weightCol="weight", tol=TOLERANCE
    )
    # Every iteration runs one task per partition, so rebalance this small dataset into few partitions.
    training_df = (
        weighted_examples.unionByName(prior)
        .hint("rebalance")
        .withColumn("features", features)
    )
    return regression.fit(materialize(training_df))


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add ``risk`` to rows from :func:`build_examples`, using a newly trained or loaded model.

    Risk is computed directly from the coefficients. ``model.transform`` would build a vector for
    each row, and fails for a newly trained model once the session has observed any metrics.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = sum(
        (weight * _has_feature(bit) for bit, weight in weights), model.intercept
    )
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds))).drop("circumstances")


def _bits(features: dict[str, Column], first_bit: int) -> Column:
    """Aggregate features into a bitmask, setting each bit if any row in the group has the feature."""
    indexed_features = enumerate(features.values(), start=first_bit)
    return F.bit_or(
        sum(
            F.when(condition, 1 << bit).otherwise(0)
            for bit, condition in indexed_features
        )
    )


def _has_feature(bit: int) -> Column:
    return F.getbit("circumstances", F.lit(bit)).cast("double")
