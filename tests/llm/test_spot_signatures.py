"""Test spot signatures and their similarity join against brute-force references."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from crashlens.llm.spot_signatures import (
    COMMON_WORDS,
    pruned_jaccard,
    find_similar_documents,
    with_fingerprints,
)
from crashlens.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_prose,
    with_clashing_columns,
)
from tests.support import to_multiset


def reference_spot_signatures(text):
    text = (text or "").lower()
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text)
    content_positions = [
        pos for pos, word in enumerate(words) if word not in COMMON_WORDS
    ]
    chains_by_position = {
        pos: (
            *words[pos - 1 : pos],
            *(words[word_pos] for word_pos in content_positions[index : index + 2]),
        )
        for index, pos in enumerate(content_positions)
    }
    anchored_chains = [
        chain
        for pos, chain in chains_by_position.items()
        if pos and words[pos - 1] in COMMON_WORDS
    ]
    return frozenset(anchored_chains or chains_by_position.values() or [text])


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def test_similarity_matches_jaccard_of_spot_signatures(spark):
    article = make_prose("article")
    pairs = [
        (article, replace_words(article, 5, 50, 100)),
        (article, f"Home News Sport Weather {article.upper()}"),
        (article, make_prose("other")),
        ("red green blue black", "red green blue white"),
        ("of the", "of the"),
        ("of the", "the of"),
        ("", None),
        *((text, text and text[: len(text) // 2]) for _, text in EDGE_CASE_ROWS),
    ]
    pairs_df = with_clashing_columns(
        create_local_dataframe(spark, pairs, "text string, other string")
    )
    result_df = with_fingerprints(
        pairs_df.withColumn("fingerprint", F.lit(0)), ["other"]
    ).select("near_other", F.col("fingerprint") == F.col("other_fingerprint"))
    expected = [
        (
            jaccard_similarity(
                reference_spot_signatures(a), reference_spot_signatures(b)
            ),
            reference_spot_signatures(a) == reference_spot_signatures(b),
        )
        for a, b in pairs
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_prunes_pairs_with_size_ratio_below_threshold(spark):
    similarity = pruned_jaccard(F.lit([1, 2]), F.lit([1, 2, 3, 4, 5]), 0.5)
    assert spark.range(1).select(similarity).first()[0] is None


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_finds_all_similar_pairs(spark, threshold):
    rng = random.Random(1)
    texts = [
        replace_words(
            make_prose(index % 5, rng.randint(50, 120)),
            *rng.sample(range(50), index % 4),
        )
        for index in range(90)
    ]
    rows = [*enumerate(texts + texts[:9]), *EDGE_CASE_ROWS]
    doc_signatures = [
        (doc_id, reference_spot_signatures(text)) for doc_id, text in rows
    ]
    class_ids = {
        signatures: min(
            (i for i, other in doc_signatures if other == signatures and i is not None),
            default=None,
        )
        for _, signatures in doc_signatures
    }
    members_df, edges_df = find_similar_documents(documents(spark, rows), threshold)
    assert to_multiset(members_df) == to_multiset(
        [(doc_id, class_ids[signatures]) for doc_id, signatures in doc_signatures]
    )
    assert to_multiset(edges_df) == to_multiset(
        [
            (*sorted([class_ids[a], class_ids[b]]), jaccard_similarity(a, b))
            for a, b in combinations(class_ids, 2)
            if jaccard_similarity(a, b) >= threshold
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert [df.collect() for df in find_similar_documents(documents(spark, []))] == [
        [],
        [],
    ]
