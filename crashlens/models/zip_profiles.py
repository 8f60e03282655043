"""Clustering of drivers' home ZIP codes by alcohol, speeding and hit-and-run rates."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import conditions as cond
from crashlens.functions.aggregates import share
from crashlens.operators.grouping import merge_flags
from crashlens.operators.joins import lookup_join
from crashlens.parallel import run_concurrently
from crashlens.sources.schemas import UNIT_KEY
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

NUM_CLUSTERS = 4
MIN_DRIVERS = 20
RATE_COLUMNS = ("alcohol_rate", "speeding_rate", "fled_rate")

# k-means can converge to a poor local optimum, so keep the best of several initializations.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 50


def rates_by_zip(tables: CrashTables) -> DataFrame:
    """Compute the three rates for each five-digit ZIP code with enough drivers to be meaningful."""
    alcohol = cond.tested_positive().alias("alcohol")
    drivers = tables.distinct(
        "primary_person",
        *UNIT_KEY,
        "drvr_zip",
        alcohol,
        where=cond.is_driver() & cond.has_valid_zip(),
    )
    speeding_charges = tables.stored("charges").filter(cond.is_speeding())
    events = [
        speeding_charges.select(*UNIT_KEY, F.lit(True).alias("speeding")),
        tables.stored("units")
        .filter(cond.fled())
        .select(*UNIT_KEY, F.lit(True).alias("fled")),
    ]
    return (
        lookup_join(drivers, merge_flags(events, UNIT_KEY), UNIT_KEY, "left")
        .groupBy("drvr_zip")
        .agg(
            F.count("*").alias("drivers"),
            share("alcohol").alias("alcohol_rate"),
            share("speeding").alias("speeding_rate"),
            share("fled").alias("fled_rate"),
        )
        .filter(F.col("drivers") >= MIN_DRIVERS)
    )


def with_profile(rates: DataFrame) -> DataFrame:
    """Add ``cluster_nbr`` to the output of :func:`rates_by_zip` using k-means on unscaled rates."""
    features_df = materialize(
        rates.withColumn("features", array_to_vector(F.array(*RATE_COLUMNS)))
    )
    # MLlib's k-means fails with fewer than two distinct points.
    if features_df.select(*RATE_COLUMNS).distinct().count() < 2:
        return features_df.drop("features").withColumn("cluster_nbr", F.lit(0))
    estimators = [
        KMeans(
            k=NUM_CLUSTERS,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster_nbr",
        )
        for seed in SEEDS
    ]
    models = run_concurrently(
        rates.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
