"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

Exact duplicates are first collapsed into one node. Nodes that share a signature form an LSH bucket,
and each is aligned with the bucket's most representative node (the pivot), which connects a cluster
of any size in linear time. Only nodes in buckets that remain split are compared further, against
nodes that share their rare shingles. Buckets are never capped or sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.arrays import sizes_to_offsets, slice_text_batches
from crashlens.llm.corpus import (
    ROW_KEY_COLUMNS,
    row_key,
    deduplicate_by_row_key,
    text_or_empty,
)
from crashlens.llm.order_minhash import (
    SketchSettings,
    has_common_subsequence,
    label_occurrences,
    compute_shingle_sequences,
    sketches,
)
from crashlens.operators.broadcasts import join_by_row_count
from crashlens.operators.components import connected_components
from crashlens.operators.joins import lookup_join
from crashlens.sources.workspace import materialize, scratch_tables

_Materializer = Callable[[DataFrame], DataFrame]

_SKETCH_SCHEMA = (
    "doc_id bigint, row_id bigint, row_hash bigint, "
    "digest binary, size bigint, signatures array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame, settings: SketchSettings = SketchSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's ``class_id`` (minimum id) and ``class_size``.

    A cluster is a connected component of near-duplicate pairs. Texts are compared in full, ignoring
    case and whitespace. Texts shorter than a shingle match only exact duplicates; null texts and
    texts with no words form one cluster. Duplicate rows share a cluster and are all preserved.
    ``class_id`` is null only if every id in the cluster is null. Other columns are ignored, and
    empty input produces empty output.
    """
    return _assign_clusters(docs, settings).select(
        "doc_id", F.col("leader.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SketchSettings = SketchSettings()
) -> DataFrame:
    """Keep the full row with the minimum id in each :func:`cluster_near_duplicates` cluster.

    Ties on id are broken by content hash.
    """
    representative_keys = (
        _assign_clusters(docs, settings)
        .select("leader.*")
        .select(*ROW_KEY_COLUMNS)
        .distinct()
    )
    return (
        deduplicate_by_row_key(docs)
        .join(representative_keys, ROW_KEY_COLUMNS, "semi")
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, settings: SketchSettings) -> DataFrame:
    """Return each row's ``doc_id``, cluster representative (``leader``) and ``class_size``."""
    texts = docs.select(F.col("doc_id").cast("bigint"), *row_key(), text_or_empty())
    leader_sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", *ROW_KEY_COLUMNS
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        doc_sketches = store(
            texts.mapInArrow(
                partial(_compute_sketches, settings=settings), _SKETCH_SCHEMA
            )
        )
        nodes = store(
            doc_sketches.groupBy("digest", "size")
            .agg(
                F.min(leader_sort_key).alias("leader"),
                F.count("*").alias("copies"),
                F.first("signatures").alias("signatures"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        bucket_members = _assign_lsh_buckets(nodes, settings, store)
        candidate_nodes = join_by_row_count(
            nodes, store(bucket_members.filter("is_first").select("node")), ["node"]
        )
        candidate_keys = store(
            candidate_nodes.select("node", "leader.*").drop("doc_id")
        )
        node_texts = join_by_row_count(texts, candidate_keys, ROW_KEY_COLUMNS).select(
            "node", "text"
        )
        candidate_texts = store(node_texts.dropDuplicates(["node"]))
        components = _find_connected_components(
            bucket_members, candidate_texts, settings, store
        )
        component_stats = store(
            join_by_row_count(nodes, components, ["node"])
            .groupBy("component")
            .agg(
                F.min("leader").alias("first_leader"),
                F.sum("copies").alias("all_copies"),
            )
        )
        labelled_nodes = _with_component(nodes, components)
        clusters = join_by_row_count(
            labelled_nodes, component_stats, ["component"], "left"
        ).select(
            "digest",
            F.coalesce("first_leader", "leader").alias("leader"),
            F.coalesce("all_copies", "copies").alias("class_size"),
        )
        assignments = lookup_join(
            doc_sketches.select("doc_id", "digest"), clusters, ["digest"]
        )
        return materialize(assignments.drop("digest"))


def _assign_lsh_buckets(
    nodes: DataFrame, settings: SketchSettings, store: _Materializer
) -> DataFrame:
    """Assign nodes to LSH buckets keyed by ``signature``.

    Near duplicates share at least k signatures with high probability, so each node can skip its
    k - 1 largest buckets and a pair still collides in its smallest shared bucket. This prunes
    buckets of otherwise unrelated texts that share boilerplate.
    """
    node_signatures = nodes.select(
        "node", "size", F.explode("signatures").alias("signature")
    )
    shared_signatures = store(
        node_signatures.groupBy("signature").count().filter(F.col("count") > 1)
    )
    node_window = Window.partitionBy("node")
    bucket_rank = F.row_number().over(node_window.orderBy(F.desc("count"), "signature"))
    return store(
        join_by_row_count(node_signatures, shared_signatures, ["signature"])
        .withColumn("typicality", F.sum("count").over(node_window))
        .withColumn("surplus", bucket_rank - settings.sure_agreements())
        .filter(F.col("surplus") >= 0)
        .withColumn("is_first", F.col("surplus") == 0)
        .drop("count", "surplus")
    )


def _find_connected_components(
    bucket_members: DataFrame,
    texts: DataFrame,
    settings: SketchSettings,
    store: _Materializer,
) -> DataFrame:
    """Find components that connect every near-duplicate pair sharing a bucket."""
    pivot = F.max_by("node", F.struct("typicality", "node")).alias("pivot")
    pivots = store(bucket_members.groupBy("signature").agg(pivot))
    non_pivots = store(
        join_by_row_count(bucket_members, pivots, ["signature"]).filter(
            F.col("node") != F.col("pivot")
        )
    )
    edges = _verify_candidate_pairs(
        non_pivots.select("node", "pivot"), texts, settings, store
    )
    components = connected_components(edges)

    labelled_members = store(_with_component(non_pivots, components))
    is_split = (F.min("component") < F.max("component")).alias("is_split")
    split_buckets = store(
        labelled_members.groupBy("signature").agg(is_split).filter("is_split")
    )
    split_members = join_by_row_count(labelled_members, split_buckets, ["signature"])
    unresolved_nodes = store(split_members.select("node", "size").distinct())
    if unresolved_nodes.isEmpty():
        return components
    shingle_groups = _select_rare_shingle_groups(
        unresolved_nodes, texts, settings, store
    )
    for generate_pairs in (
        _generate_best_candidate_pairs,
        _generate_cross_component_pairs,
    ):
        pairs = generate_pairs(
            store(_with_component(shingle_groups, components)), settings, store
        )
        edges = _verify_candidate_pairs(pairs, texts, settings, store)
        components = connected_components(edges.union(components))
    return components


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_by_row_count(df, components, ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _select_rare_shingle_groups(
    nodes: DataFrame, texts: DataFrame, settings: SketchSettings, store: _Materializer
) -> DataFrame:
    """Prefix-filter each node's shingle groups, with no false negatives.

    A group consists of the shingles that occur in the same set of nodes, identified by ``holders``.
    Any near duplicate must share at least one selected group. Matches between two nodes are bounded
    by the ``limit`` of their rarest shared group: the number of shingles in that group and in all
    more frequent ones.
    """
    shingles = store(
        join_by_row_count(texts, nodes, ["node"], "semi").mapInArrow(
            partial(_explode_shingles, settings=settings), "node bigint, shingle bigint"
        )
    )
    shared_shingles = store(
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("held_by"),
            F.bit_xor(F.xxhash64("node")).alias("holders"),
        )
        .filter(F.col("held_by") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("held_by"), "holders")
    shingle_groups = (
        join_by_row_count(shingles, shared_shingles, ["shingle"])
        .repartition("node")
        .groupBy("node", "holders", "held_by")
        .count()
        .select("node", "holders", F.sum("count").over(frequency_window).alias("limit"))
    )
    can_match = F.col("limit") >= settings.match_share() * (
        F.col("size") + F.col("limit")
    )
    return store(join_by_row_count(shingle_groups, nodes, ["node"]).filter(can_match))


def _generate_best_candidate_pairs(
    parts: DataFrame, settings: SketchSettings, store: _Materializer
) -> DataFrame:
    """Pair each node with its shingle group's easiest node to match, unless already connected.

    One edge per node then suffices for groups in which :func:`_generate_cross_component_pairs`
    would enumerate all pairs.
    """
    slack = F.col("limit") - settings.match_share() * F.col("size")
    pivot = F.max(F.struct(slack.alias("spare"), "node", "component")).alias("pivot")
    return (
        join_by_row_count(
            parts, store(parts.groupBy("holders").agg(pivot)), ["holders"]
        )
        .filter(F.col("component") != F.col("pivot.component"))
        .select("node", "pivot.node")
    )


def _generate_cross_component_pairs(
    parts: DataFrame, settings: SketchSettings, store: _Materializer
) -> DataFrame:
    """Pair nodes outside a shingle group's largest component with cross-component candidates."""
    largest_components = store(
        parts.groupBy("holders", "component")
        .count()
        .groupBy("holders")
        .agg(F.max_by("component", F.struct("count", "component")).alias("home"))
    )
    member = F.struct("node", "component", "size", "limit")
    minority_members = store(
        join_by_row_count(parts, largest_components, ["holders"])
        .filter(F.col("component") != F.col("home"))
        .select("holders", "home", member.alias("a"))
    )
    other_component = F.col("b.component")
    min_matches = settings.match_share() * (F.col("a.size") + F.col("b.size"))
    return (
        join_by_row_count(
            parts.select("holders", member.alias("b")), minority_members, ["holders"]
        )
        .filter(
            (other_component == F.col("home"))
            | (F.col("a.component") < other_component)
        )
        .filter(F.least("a.limit", "b.limit") >= min_matches)
        .select("a.node", "b.node")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SketchSettings, store: _Materializer
) -> DataFrame:
    """Return node pairs (``a``, ``b``) whose texts align. Put skewed keys in the second column."""
    pairs = store(pairs.toDF("a", "b").distinct())
    if pairs.isEmpty():
        return pairs
    pairs_with_text_a = join_by_row_count(texts.toDF("a", "text_a"), pairs, ["a"])
    text_pairs = pairs_with_text_a.join(texts.toDF("b", "text_b"), "b")
    return store(
        text_pairs.mapInArrow(
            partial(_align_pairs, settings=settings), "a bigint, b bigint"
        )
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], settings: SketchSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sequences = compute_shingle_sequences(batch["text"], settings.shingle_words)
        offsets = sizes_to_offsets([settings.signature_count] * len(sequences)).astype(
            np.int32
        )
        signatures = pa.ListArray.from_arrays(
            offsets, sketches(sequences, settings).ravel()
        )
        yield (
            batch.drop_columns("text")
            .append_column("digest", [xxhash.xxh3_128_digest(seq) for seq in sequences])
            .append_column("size", [len(seq) for seq in sequences])
            .append_column("signatures", signatures)
        )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], settings: SketchSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sequences = compute_shingle_sequences(batch["text"], settings.shingle_words)
        nodes = np.repeat(batch["node"].to_numpy(), [len(seq) for seq in sequences])
        shingles = np.concatenate([label_occurrences(seq) for seq in sequences])
        yield pa.record_batch({"node": nodes, "shingle": shingles.view(np.int64)})


def _align_pairs(
    batches: Iterator[pa.RecordBatch], settings: SketchSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(slice_text_batches(batches, "text_a"), "text_b"):
        sequences_by_side = [
            compute_shingle_sequences(batch[f"text_{side}"], settings.shingle_words)
            for side in "ab"
        ]
        is_match = [
            has_common_subsequence(
                first,
                second,
                math.ceil(settings.match_share() * (len(first) + len(second))),
            )
            for first, second in zip(*sequences_by_side)
        ]
        yield batch.select(["a", "b"]).filter(is_match)
