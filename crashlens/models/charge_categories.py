"""Classify charge texts into offence categories, training on the minority labeled by clerks."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.aggregates import most_frequent
from crashlens.functions.text import normalize_text, trigrams
from crashlens.models.holdout import is_held_out
from crashlens.sources.tables import CrashTables
from crashlens.sources.workspace import materialize

NUM_HASH_FEATURES = 2**13
SMOOTHING = 0.1


def build_labeled_texts(tables: CrashTables) -> DataFrame:
    """Return each charge text with its most frequent clerk category, ``coded_rows`` and ``held_out``.

    The result is materialized eagerly. The holdout is skipped if it would leave no training rows.
    """
    texts = materialize(
        tables.charges.filter(F.isnotnull("charge"))
        .groupBy("charge", "charge_cat_id")
        .agg(F.count("charge_cat_id").alias("votes"))
        .groupBy("charge")
        .agg(
            most_frequent("charge_cat_id", "votes").alias("clerk_category"),
            F.sum("votes").alias("coded_rows"),
        )
        .withColumn("held_out", F.isnotnull("clerk_category") & is_held_out("charge"))
    )
    return (
        texts.withColumn("held_out", F.lit(False))
        if _filter_training_rows(texts).isEmpty()
        else texts
    )


def train(texts: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes to the training rows of :func:`build_labeled_texts`, or return None if empty.

    Features are character trigrams, which are robust to typos and abbreviations. Fitting takes a
    single pass. Each text is weighted by the square root of its labeled row count.
    """
    training_texts = _filter_training_rows(texts)
    label_indexer = StringIndexer(inputCol="clerk_category", outputCol="label").fit(
        training_texts
    )
    if not label_indexer.labels:
        return None
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="trigrams", outputCol="features", numFeatures=NUM_HASH_FEATURES
            ),
            NaiveBayes(smoothing=SMOOTHING, weightCol="weight"),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labels,
            ),
        ]
    )
    weighted_texts = _with_trigrams(training_texts).withColumn(
        "weight", F.sqrt("coded_rows")
    )
    return pipeline.fit(label_indexer.transform(weighted_texts))


def classify(model: PipelineModel | None, charges: DataFrame) -> DataFrame:
    """Add ``predicted_category`` based on the ``charge`` column; it is null if ``model`` is None."""
    if model is None:
        return charges.withColumn("predicted_category", F.lit(None).cast("string"))
    return model.transform(_with_trigrams(charges)).select(
        *charges.columns, "predicted_category"
    )


def resolve_categories(tables: CrashTables) -> DataFrame:
    """Map each ``charge`` to its clerk ``category``, or one predicted by a model fit on all labels."""
    texts = build_labeled_texts(tables).withColumn("held_out", F.lit(False))
    category = F.coalesce("clerk_category", "predicted_category").alias("category")
    return classify(train(texts), texts).select("charge", category)


def _filter_training_rows(texts: DataFrame) -> DataFrame:
    return texts.filter(F.isnotnull("clerk_category") & ~F.col("held_out"))


def _with_trigrams(charges: DataFrame) -> DataFrame:
    return charges.withColumn("trigrams", trigrams(normalize_text("charge")))
