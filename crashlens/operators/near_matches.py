"""Fuzzy matching of strings one edit apart, using blocking keys to avoid pairwise comparison."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import lookup_join

# The prefilter splits codes into this many segments and compares them with one segment removed.
NUM_SEGMENTS = 3

# Two independent 64-bit hashes keep the collision probability below 10**-12, even for 10**13 keys.
_SEEDS = (1, 2)


def find_hamming_neighbours(codes: DataFrame, column: str, length: int) -> DataFrame:
    """Find pairs at Hamming distance 1 among distinct codes of ``length`` characters.

    Returns both full rows as structs ``a`` and ``b``, smaller code first, and the 1-based
    ``position`` where they differ. Codes are grouped only if they match at all other positions,
    so group size is bounded by the alphabet size and no false candidate pairs are generated.
    """
    text = F.col("code")[column]
    width = math.ceil(length / NUM_SEGMENTS)
    starts = F.lit(list(range(1, length + 1, width)))
    segments = codes.select(
        F.struct("*").alias("code"), F.explode(starts).alias("start")
    )
    blocking_key = F.xxhash64("start", F.overlay(text, F.lit(""), "start", width))
    segments = segments.withColumn("outside", blocking_key)

    # Most blocking keys match only one code, so skip generating per-position keys for them.
    shared_keys = segments.groupBy("outside").count().filter(F.col("count") > 1)
    positions = F.sequence(
        "start", F.least(F.col("start") + (width - 1), F.lit(length))
    )
    groups = (
        lookup_join(segments, shared_keys, ["outside"], "left_semi")
        .withColumn("position", F.explode(positions))
        .groupBy("position", F.overlay(text, F.lit(""), "position", 1).alias("others"))
        .agg(F.collect_list("code").alias("codes"))
        .filter(F.size("codes") > 1)
    )
    pairs = groups.withColumn("a", F.explode("codes")).withColumn(
        "b", F.explode("codes")
    )
    return pairs.filter(F.col("a")[column] < F.col("b")[column]).select(
        "a", "b", "position"
    )


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return ``a``-``b`` edges linking the ``id`` of distinct ``text`` values at edit distance 1.

    Two strings are one edit apart if they share a pattern made by replacing one character with a
    wildcard or inserting a wildcard. All strings sharing a pattern (at most the alphabet size plus
    one) are linked to one representative, giving the same components as listing every pair.
    """
    # Append an empty sentinel so that a wildcard can also follow the last character.
    letters = F.array_append(F.split("text", ""), "")
    characters = texts.repartition("id").select(
        "id", F.posexplode(letters).alias("position", "letter")
    )
    replaced, inserted = zip(*map(_gapped_form_hashes, _SEEDS), strict=True)
    hashes = characters.withColumn(
        "forms", F.array(F.struct(*replaced), F.struct(*inserted))
    )
    patterns = hashes.select("id", F.inline("forms").alias("high", "low"))
    min_id = F.min("id").over(Window.partitionBy("high", "low"))
    edges = patterns.select(min_id.alias("a"), F.col("id").alias("b"))
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _gapped_form_hashes(seed: int) -> tuple[Column, Column]:
    """Hash the string with a wildcard replacing this row's letter, and with one inserted before it.

    A pattern's hash is the XOR of its (position, character) hashes. Cumulative XORs give all of a
    string's pattern hashes in time linear in its length, without building the patterns.
    """
    text_window = Window.partitionBy("id")
    suffix_window = text_window.orderBy(F.desc("position")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    char_hash = F.xxhash64(F.lit(seed), "position", "letter")
    shifted_hash = F.xxhash64(F.lit(seed), F.col("position") + 1, "letter")
    text_hash = F.bit_xor(char_hash).over(text_window)
    shift_delta = F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(suffix_window)
    return text_hash.bitwiseXOR(char_hash), text_hash.bitwiseXOR(shift_delta)
