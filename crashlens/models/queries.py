"""Model entry points that run on the tables in ``data_dir``.

Functions that take a ``model_dir`` save their MLlib model there, defaulting to a new directory in
the shared workspace. It must not exist yet, so a model used for scoring is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.models import (
    body_styles,
    charge_categories,
    death_odds,
    enforcement,
    hot_spots,
    injury_risk,
    property_kinds,
    zip_profiles,
)
from crashlens.reports.people import alcohol_by_zip
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize, new_folder


def serious_injury_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a model of death or incapacitating injury and score everyone with a known outcome."""
    examples = injury_risk.build_examples(CrashTables.read(spark, data_dir))
    labeled_examples = materialize(examples.dropna(subset="serious"))
    model = injury_risk.train(labeled_examples)
    model.save(model_dir or new_folder(spark, "injury_model"))
    return injury_risk.score(model, labeled_examples)


def driver_death_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver fatality odds ratios for an undeployed airbag and other factors."""
    return death_odds.compute_odds_ratios(CrashTables.read(spark, data_dir))


def classify_charges(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign an offence category to each charge text, including speeding without the word SPEED."""
    texts = charge_categories.build_labeled_texts(CrashTables.read(spark, data_dir))
    model = charge_categories.train(texts)
    if model is not None:
        model.save(model_dir or new_folder(spark, "charge_model"))
    return charge_categories.classify(model, texts.drop("coded_rows"))


def enforcement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charge rates for alcohol, speeding, hit-and-run, unlicensed and uninsured driving."""
    tables = CrashTables.read(spark, data_dir)
    return enforcement.compute_charging_gaps(
        tables, charge_categories.resolve_categories(tables)
    )


def impute_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unit's body style so that analyses can include units where it is missing."""
    return body_styles.with_predicted_style(CrashTables.read(spark, data_dir))


def zip_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster home ZIP codes into four profiles by alcohol, speeding and hit-and-run rates."""
    return zip_profiles.with_profile(
        zip_profiles.rates_by_zip(CrashTables.read(spark, data_dir))
    )


def zip_alcohol_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find home ZIP codes whose positive test rate is too high to be small-sample noise."""
    return hot_spots.with_smoothed_rate(
        alcohol_by_zip(CrashTables.read(spark, data_dir))
    )


def damaged_property_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover property categories in the damage entries and assign each entry to one."""
    return property_kinds.categorize_damage_entries(CrashTables.read(spark, data_dir))
