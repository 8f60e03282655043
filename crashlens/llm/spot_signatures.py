"""Document fingerprinting with spot signatures, using only DataFrame operations.

A spot signature is a stopword plus the chain of content words that follows it; see Theobald,
Siddharth and Paepcke, "SpotSigs" (2008). Stopwords occur mostly in prose, so menus, tables and
ads contribute little to a fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.corpus import once, text_or_empty
from crashlens.operators.joins import lookup_join
from crashlens.sources.workspace import materialize

# Articles, auxiliaries, conjunctions and prepositions in English, German, French and Spanish.
COMMON_WORDS = (
    "a an the is are was were be been has have had can will do does did and or of to in on at by "
    "for from with as that this it "
    "der die das den dem des ein eine ist sind war hat wird und von zu mit auf für im als sich "
    "le la les un une est sont et de du au en dans pour par sur avec que qui "
    "el los las una es son fue y del al con por para se su"
).split()

CHAIN_LENGTH = 2

# Floating-point tolerance, so pairs exactly at the threshold are not dropped by rounding.
_EPSILON = 1e-9


def spot_signatures(
    text: Column,
    stopwords: Sequence[str] = COMMON_WORDS,
    chain_length: int = CHAIN_LENGTH,
) -> Column:
    """Return the full text's distinct signatures as a sorted, non-empty array of 64-bit hashes.

    Words are lowercased runs of letters and digits. A chain starts after each run of stopwords and
    skips any further stopwords. If no content word follows a stopword, a chain starts at every
    content word. A text without content words gets one signature, the hash of the whole text. Null
    is treated as empty.
    """
    text = F.lower(F.coalesce(text, F.lit("")))

    def extract_signatures(words: Column) -> Column:
        positions = F.transform(
            words, lambda word, position: F.when(~word.isin(*stopwords), position)
        )
        return once(
            F.array_compact(positions),
            lambda content_positions: hash_chains(words, content_positions),
        )

    def hash_chains(words: Column, content_positions: Column) -> Column:
        def hash_chain(position: Column, index: Column) -> Column:
            chain_words = [
                F.get(words, F.get(content_positions, index + step))
                for step in range(chain_length)
            ]
            return F.xxhash64(F.get(words, position - 1), *chain_words)

        def hash_chain_after_stopword(position: Column, index: Column) -> Column:
            prev_position = F.coalesce(F.get(content_positions, index - 1), F.lit(-1))
            return F.when(position > prev_position + 1, hash_chain(position, index))

        has_stopword_chain = F.get(
            content_positions, F.size(content_positions) - 1
        ) >= F.size(content_positions)
        return (
            F.when(F.size(content_positions) == 0, F.array(F.xxhash64(text)))
            .when(
                has_stopword_chain,
                F.array_compact(
                    F.transform(content_positions, hash_chain_after_stopword)
                ),
            )
            .otherwise(F.transform(content_positions, hash_chain))
        )

    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(once(words, extract_signatures)))


def format_fingerprint(signatures: Column) -> Column:
    """Format a signature set as a string of space-separated hex values."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets.

    If their sizes make ``threshold`` unreachable, skip the intersection and return null.
    """
    sizes = F.size(left), F.size(right)
    similarity = once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return F.when(
        F.least(*sizes) >= threshold * F.greatest(*sizes) - _EPSILON, similarity
    )


def with_fingerprints(docs: DataFrame, compare_cols: Sequence[str] = ()) -> DataFrame:
    """Add a ``fingerprint`` of each row's ``text`` and compare it with other text columns.

    Each column ``x`` in ``compare_cols`` adds ``x_fingerprint`` and a Jaccard similarity ``near_x``
    from 0 to 1. Null is treated as empty text, which also has a fingerprint. All rows are preserved,
    including duplicates. Existing columns with these names are overwritten; the rest are unchanged.
    """

    def build_fingerprints(signatures: Column) -> Column:
        def compare(other_signatures: Column) -> Column:
            similarity = pruned_jaccard(signatures, other_signatures).alias("near")
            return F.struct(
                format_fingerprint(other_signatures).alias("text"), similarity
            )

        comparisons = (
            once(spot_signatures(F.col(name)), compare).alias(name)
            for name in compare_cols
        )
        return F.struct(
            format_fingerprint(signatures).alias("fingerprint"), *comparisons
        )

    result = F.col("fingerprint")
    columns = {"fingerprint": result["fingerprint"]}
    for name in compare_cols:
        columns |= {
            f"{name}_fingerprint": result[name]["text"],
            f"near_{name}": result[name]["near"],
        }
    fingerprint_struct = once(spot_signatures(text_or_empty()), build_fingerprints)
    return docs.withColumn("fingerprint", fingerprint_struct).withColumns(columns)


def find_similar_documents(
    docs: DataFrame, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all fingerprint pairs with a Jaccard similarity of at least ``threshold``.

    Returns ``(members, edges)``. ``members`` maps each row's ``doc_id`` to its ``class_id``, the
    minimum id with the same fingerprint. ``edges`` holds ``class_a`` <= ``class_b`` and their
    ``similarity``. Null and empty texts form one class, duplicate rows and null ids are preserved
    in ``members``, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    doc_signatures = materialize(
        docs.select(
            "doc_id", spot_signatures(text_or_empty()).alias("signatures")
        ).withColumn("digest", F.unhex(F.md5(format_fingerprint(F.col("signatures")))))
    )
    classes = materialize(
        doc_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"), F.first("signatures").alias("signatures")
        )
    )
    members = lookup_join(
        doc_signatures.drop("signatures"), classes.drop("signatures"), ["digest"]
    )
    pairs = _generate_candidate_pairs(classes, threshold)
    for side in "ab":
        pairs = lookup_join(
            pairs, classes.toDF(side, f"class_{side}", f"set_{side}"), [side]
        )
    edges = pairs.select(
        F.least("class_a", "class_b").alias("class_a"),
        F.greatest("class_a", "class_b").alias("class_b"),
        pruned_jaccard(F.col("set_a"), F.col("set_b"), threshold).alias("similarity"),
    )
    return members.drop("digest"), edges.filter(
        F.col("similarity") >= threshold - _EPSILON
    )


def _generate_candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Return digests ``a`` and ``b`` of the set pairs that pass length and prefix filtering.

    Set sizes are partitioned geometrically by a factor of 1 / threshold, so a set's larger matches
    are in its own partition or the next. With signatures ordered rarest first, a similar pair must
    share one early enough that the remainder can still reach the required overlap. This keeps the
    most frequent signatures out of the join.
    """
    postings = classes.select(
        "digest",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    shared_signatures = postings.groupBy("signature").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("digest").orderBy(
        F.desc("count"), "signature"
    )
    size_partition = F.floor(F.log("size") / (_EPSILON - math.log(threshold)))
    prefixes = materialize(
        lookup_join(postings, shared_signatures, ["signature"])
        .withColumn("left", F.row_number().over(frequency_window))
        .filter(F.col("left") >= threshold * F.col("size") - _EPSILON)
        .select(
            "signature",
            size_partition.alias("partition"),
            F.struct("size", "digest", "left"),
        )
    )
    overlap_ratio = threshold / (1 + threshold)
    smaller_set_prefixes = (
        prefixes.toDF("signature", "partition", "a")
        .filter(F.col("a.left") >= 2 * overlap_ratio * F.col("a.size") - _EPSILON)
        .withColumn(
            "partition", F.explode(F.array("partition", F.col("partition") + 1))
        )
    )
    min_overlap = overlap_ratio * (F.col("a.size") + F.col("b.size")) - _EPSILON
    return (
        smaller_set_prefixes.join(
            prefixes.toDF("signature", "partition", "b"), ["signature", "partition"]
        )
        .filter(
            (F.col("a") < F.col("b")) & (F.least("a.left", "b.left") >= min_overlap)
        )
        .select(F.col("a.digest").alias("a"), F.col("b.digest").alias("b"))
        .distinct()
    )
