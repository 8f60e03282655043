"""Test source mixing against a reference implementation and running totals against a window sum."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.llm import queries
from crashlens.llm.corpus import read_corpus_table
from crashlens.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    compute_mix_allocations,
    mix_documents,
)
from crashlens.llm.running_totals import with_exclusive_running_total
from crashlens.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose, split
from tests.support import to_multiset, get_executed_plan, collect_tuples


def compute_reference_targets(source_sizes):
    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(source_names, cycle([3, 1, 2])))
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(uncapped_weights.values())
        capped_sources = [
            name
            for name, weight in uncapped_weights.items()
            if weight * words_per_weight > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * words_per_weight
                for name, weight in uncapped_weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            del uncapped_weights[name]


def check_amounts(rows, allocations):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split(text)))
    targets = compute_reference_targets(source_sizes)
    expected = [
        (i, len(split(text)), source_sizes[name], float(targets[name]))
        for i, text, name in rows
    ]
    assert to_multiset([row[:4] for row in allocations]) == to_multiset(expected)
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    for row in allocations:
        assert row.copies <= 2 and row.taken == row.copies * row.size
        sampled_sizes[source_by_doc_id[row.doc_id]] += row.taken
    assert (
        0
        <= 1.5 * source_sizes.total() - sampled_sizes.total()
        < max(max_doc_sizes.values())
    )
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name]
        for name in source_sizes
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    allocations = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(allocations))
    check_amounts(
        collect_tuples(docs.select("doc_id", "text", "source")), allocations.collect()
    )


def test_mix_is_independent_of_partitioning_with_skew_and_edge_cases(spark, configure):
    source_names = ["hot"] * 6 + ["Z", "a", "é", "", None]
    rows = [
        (doc_id, make_prose(doc_id, 40), source_names[doc_id % 11])
        for doc_id in range(330)
    ]
    rows += [(doc_id, text and text[:2000], None) for doc_id, text in EDGE_CASE_ROWS]
    rows += [(500, " ", "wordless")]
    docs = documents(spark, rows)
    allocations = compute_mix_allocations(
        docs, assign_cyclic_weights(docs, (3, 1, 2))
    ).collect()
    check_amounts(rows, allocations)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(
        compute_mix_allocations(
            docs.repartition(5), assign_cyclic_weights(docs, (3, 1, 2))
        )
    ) == to_multiset(allocations)


def test_every_mix_prefix_has_target_proportions(spark):
    docs = documents(
        spark,
        [(n, make_prose(n, 10), "abcd"[n % 4]) for n in range(400)] + EDGE_CASE_ROWS,
    )
    weights = create_local_dataframe(
        spark, [("a", 3), ("b", 1), ("c", 0)], "source string, weight double"
    )
    mixed_df = mix_documents(docs, weights, MixSettings(budget_share=0.03), "position")
    assert mixed_df.dtypes == [*docs.dtypes, ("position", "bigint")]
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(0, 1930, 10))
    imbalances = accumulate({"a": 1, "b": -3}[row.source] for row in rows)
    assert all(abs(imbalance) <= 3 for imbalance in imbalances)
    ids_by_source = defaultdict(list)
    for row in rows:
        ids_by_source[row.source].append(row.doc_id)
    assert len(set(ids_by_source["a"][:100])) == 100 and ids_by_source["a"][
        :100
    ] != sorted(ids_by_source["a"][:100])


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_allocations_are_zero_for_corpus_without_words(spark, rows):
    docs = documents(spark, rows)
    allocations = compute_mix_allocations(docs, assign_cyclic_weights(docs, (1,)))
    assert to_multiset(allocations) == to_multiset(
        [(row[0], 0, 0, 0.0, 0, 0) for row in rows]
    )


def test_running_totals_match_window_sum(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS g", "floor(sqrt(id)) AS r")
    expected_total = F.sum("id").over(Window.partitionBy("g").orderBy("id")) - F.col(
        "id"
    )
    actual = with_exclusive_running_total(df, F.col("id"), ["g"], ["r", "id"], "before")
    assert to_multiset(actual.select("id", "before")) == to_multiset(
        df.select("id", expected_total)
    )
