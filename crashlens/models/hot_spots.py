"""Small-area rates, smoothed to reduce sampling noise.

The highest raw rates come from ZIP codes with only one or two tests. An empirical Bayes estimator
shrinks each rate toward the overall rate, more strongly for smaller samples (Marshall, "Mapping
disease and mortality rates using empirical Bayes estimators", 1991).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard deviations by which a hot spot must exceed the overall rate (95% one-sided confidence).
HOT_SPOT_Z = 1.645


def with_smoothed_rate(rates: DataFrame) -> DataFrame:
    """Return ZIP codes with any ``tested`` drivers, adding ``smoothed_rate`` and ``is_hot_spot``.

    If sampling noise explains all the variance, each gets the overall rate and none is a hot spot.
    """
    tested = F.col("tested")
    positives = F.col("positives")
    raw_rate = F.col("positive_rate")
    tested_zips = rates.filter(tested > 0)

    mean = F.sum(positives) / F.sum(tested)
    observed_variance = F.sum(positives * raw_rate) / F.sum(tested) - mean * mean
    sampling_variance = mean * (1 - mean) / F.avg(tested)
    prior = F.struct(
        mean.alias("mean"),
        F.greatest(observed_variance - sampling_variance, F.lit(0)).alias("variance"),
    )

    prior_mean = F.col("prior.mean")
    prior_var = F.col("prior.variance")
    reliability = F.zeroifnull(
        F.try_divide(prior_var, prior_var + prior_mean * (1 - prior_mean) / tested)
    )
    excess_rate = reliability * (raw_rate - prior_mean)
    return tested_zips.withColumn("prior", tested_zips.select(prior).scalar()).select(
        "drvr_zip",
        tested,
        positives,
        raw_rate,
        (prior_mean + excess_rate).alias("smoothed_rate"),
        (excess_rate > HOT_SPOT_Z * F.sqrt(prior_var * (1 - reliability))).alias(
            "is_hot_spot"
        ),
    )
