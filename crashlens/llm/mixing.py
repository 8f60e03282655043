"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the queue's cumulative word count through that document, divided by the source's target. Sorting by
finish time interleaves the queues so that every prefix of the mix has the target proportions. The
mix is truncated when the word budget is exhausted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.corpus import (
    ROW_KEY_COLUMNS,
    row_key,
    deduplicate_by_row_key,
    text_or_empty,
    word_count,
)
from crashlens.llm.running_totals import (
    get_range_count,
    hash_to_range,
    with_exclusive_running_total,
)
from crashlens.operators.broadcasts import join_lookup
from crashlens.sources.workspace import materialize

# Uniquely identifies a row, even among duplicates.
_ROW_INSTANCE_KEY = [*ROW_KEY_COLUMNS, "repeat"]


@dataclass(frozen=True)
class MixSettings:
    """Word budget (as a multiple of the corpus size) and maximum samples per document."""

    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, ordered by name with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(weight_cycle)), source_index % len(weight_cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def compute_mix_allocations(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how much each input row contributes to the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``, with sizes
    in words. ``weights`` holds a ``weight`` per ``source``. Null is treated as a regular source,
    and sources without a positive weight are not sampled. Documents are never split, so a source
    may miss its target by about one document.

    Null texts and texts with no words have size 0 and are not sampled. Duplicate rows and rows with
    null ids count as separate documents. Ties in finish time are broken by hash for determinism.
    Other columns are ignored, and empty input produces empty output.
    """
    docs_with_targets = _with_targets(docs, weights, settings)
    copy_counts = (
        _schedule_samples(docs_with_targets, settings)
        .groupBy(*_ROW_INSTANCE_KEY)
        .agg(F.count("*").alias("copies"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return (
        docs_with_targets.join(copy_counts, _ROW_INSTANCE_KEY, "left")
        .withColumn("copies", F.zeroifnull("copies"))
        .select("doc_id", "size", "source_size", "target", sampled_words, "copies")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    position_column: str | None = None,
) -> DataFrame:
    """Return each full row once per copy allocated by :func:`compute_mix_allocations`.

    Rows with the same id, text and source are duplicates, and one of them represents the group.
    If set, ``position_column`` adds or replaces a column with the row's word offset in the mix.
    """
    schedule = _schedule_samples(_with_targets(docs, weights, settings), settings)
    mixed = deduplicate_by_row_key(docs, "source").join(schedule, ROW_KEY_COLUMNS)
    if position_column:
        mixed = mixed.withColumn(
            "row", F.col("row").withField(position_column, F.col("position"))
        )
    return mixed.select("row.*")


def _source_join_key() -> Column:
    """Build a null-safe join key from ``source``."""
    prefixed_source = F.concat(F.lit("+"), F.col("source").cast("string"))
    return F.coalesce(prefixed_source, F.lit("")).alias("queue")


def _with_targets(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    size = word_count(text_or_empty()).alias("size")
    row_counts = materialize(
        docs.select(*row_key("source"), "doc_id", _source_join_key(), size)
        .groupBy(*ROW_KEY_COLUMNS, "doc_id", "queue", "size")
        .count()
    )
    doc_sizes = row_counts.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "count"))
    ).drop("count")
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weights_by_source = weights.filter(F.col("weight") > 0).groupBy(_source_join_key())
    weighted_sources = source_sizes.join(
        weights_by_source.agg(F.max("weight").alias("weight")), "queue", "left"
    )
    return join_lookup(
        doc_sizes, _allocate_budget(weighted_sources, settings), ["queue"]
    )


def _allocate_budget(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity.

    This is water-filling: sources are exhausted in order of capacity per unit weight. Assuming that
    only the first k are exhausted never overestimates the words per unit weight left for the rest,
    so the correct level is the maximum over all k.
    """
    weight = F.col("weight").cast("double")
    capacity = F.when(weight > 0, F.col("source_size") * settings.max_epochs).otherwise(
        0
    )
    global_window = Window.partitionBy()
    exhaustion_window = global_window.orderBy(capacity / weight, "queue")
    preceding_capacity = F.sum(capacity).over(
        exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.sum(weight).over(
        exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.greatest(
        F.sum(weight).over(global_window) - F.zeroifnull(preceding_weight), weight
    )
    allocation = F.zeroifnull(weight * F.max("level").over(global_window))
    return (
        sources.withColumn(
            "budget", F.sum("source_size").over(global_window) * settings.budget_share
        )
        .withColumn(
            "level",
            (F.col("budget") - F.zeroifnull(preceding_capacity)) / remaining_weight,
        )
        .select(
            "queue",
            "source_size",
            "budget",
            F.least(allocation, capacity).alias("target"),
        )
    )


def _schedule_samples(docs_with_targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per sampled copy of a document, with its word offset as ``position``."""
    num_ranges = get_range_count(docs_with_targets.sparkSession)
    size = F.col("size")
    queued = (
        docs_with_targets.filter((size > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.lit(list(range(settings.max_epochs)))))
        .withColumn(
            "draw", F.xxhash64(*_ROW_INSTANCE_KEY, "epoch", F.lit(settings.seed))
        )
        .withColumn("range", hash_to_range("draw", num_ranges))
    )
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("ahead") + size
    finish_times = materialize(
        with_exclusive_running_total(
            queued,
            size,
            ["queue", "epoch"],
            ["range", "draw", *_ROW_INSTANCE_KEY],
            "ahead",
        )
        .withColumn("finish", cumulative_words / F.col("target"))
        # Words within the budget have finish times uniform on [0, 1]. Ranges widen beyond that.
        .withColumn("range", F.floor(F.log2(1 + F.col("finish")) * num_ranges))
        .select(*_ROW_INSTANCE_KEY, "size", "budget", "draw", "finish", "range")
    )
    ordered = with_exclusive_running_total(
        finish_times, size, [], ["range", "finish", "draw"], "position"
    )
    return ordered.filter(F.col("position") + size <= F.col("budget")).select(
        *_ROW_INSTANCE_KEY, "position"
    )
