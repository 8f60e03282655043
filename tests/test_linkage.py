"""Check connected components and fuzzy matching against brute force on chains, hubs and long text."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens.linkage import queries, vehicles, wordings
from crashlens.operators.components import connected_components
from crashlens.operators.local_components import local_roots
from crashlens.operators.near_matches import (
    find_hamming_neighbours,
    find_one_edit_edges,
)
from crashlens.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import (
    to_multiset,
    charge,
    fetch_sql_rows,
    make_crash_tables,
    collect_tuples,
    make_unit,
)


def get_components(node_labels):
    nodes_by_label = defaultdict(list)
    for node, label in node_labels:
        nodes_by_label[label].append(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values()}


def get_nodes(edges):
    return {node for edge in edges for node in edge}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=60
    )
)
def test_local_components_match_brute_force(edges):
    (roots,) = local_roots(
        iter([pd.DataFrame(edges, columns=["a", "b"])]), 1, batches_per_chunk=9
    )
    assert get_components(roots.to_numpy()) == brute_force.components(
        get_nodes(edges), edges
    )


def test_distributed_components_handle_long_chain_hub_and_random_edges(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(10_000), 3_000)))
    hub_edges = [(-(2**63), node) for node in range(20_000, 23_000)]
    random_edges = [tuple(rng.sample(range(30_000, 34_000), 2)) for _ in range(2_000)]
    edges = [
        *chain_edges,
        *hub_edges,
        *random_edges,
        *chain_edges[:5],
        (2**63 - 1, 2**63 - 1),
    ]
    edges_df = create_local_dataframe(spark, edges, "a bigint, b bigint")
    node_labels = collect_tuples(connected_components(edges_df, batches_per_chunk=2))
    assert len(node_labels) == len(get_nodes(edges))
    assert get_components(node_labels) == brute_force.components(
        get_nodes(edges), edges
    )


def test_find_hamming_neighbours_returns_each_pair_once(spark):
    rng = random.Random(1)
    codes = sorted({"".join(rng.choices("aA 😀", k=7)) for _ in range(600)})
    expected = []
    for a, b in combinations(codes, 2):
        positions = [index + 1 for index in range(7) if a[index] != b[index]]
        if len(positions) == 1:
            expected.append((a, b, *positions))
    pairs_df = find_hamming_neighbours(
        create_local_dataframe(spark, zip(codes), "plate string"), "plate", 7
    )
    assert to_multiset(
        pairs_df.select("a.plate", "b.plate", "position")
    ) == to_multiset(expected)


def test_one_edit_edges_are_valid_and_preserve_connectivity(spark):
    rng = random.Random(2)
    texts = sorted(
        {"".join(rng.choices("ABC", k=rng.randint(1, 9))) for _ in range(400)}
    )
    edges = collect_tuples(
        find_one_edit_edges(
            create_local_dataframe(spark, enumerate(texts), "id bigint, text string")
        )
    )
    ids = range(len(texts))
    one_edit_pairs = {
        (a, b)
        for a, b in combinations(ids, 2)
        if brute_force.one_edit_apart(texts[a], texts[b])
    }
    assert one_edit_pairs.issuperset(edges)
    assert brute_force.components(ids, edges) == brute_force.components(
        ids, one_edit_pairs
    )


def test_long_charges_are_compared_without_truncation(spark):
    text = "".join(random.Random(4).choices("ABCDEFG", k=20_000))
    spellings = [text, text.lower(), f"{text}, x!", text[1:], f"{text}YZ"]
    charges = [
        charge(crash_id, spelling) for crash_id, spelling in enumerate(spellings)
    ]
    actual = collect_tuples(
        wordings.cluster_charge_spellings(make_crash_tables(spark, charges=charges))
    )
    summary = [
        (len(normalized), count, canonical == text, total)
        for normalized, count, canonical, total in actual
    ]
    assert to_multiset(summary) == to_multiset(
        [
            (20_000, 2, True, 4),
            (20_001, 1, True, 4),
            (19_999, 1, True, 4),
            (20_002, 1, False, 1),
        ]
    )


def test_duplicate_crashes_require_identical_sets_of_at_least_two_vehicles(spark):
    vehicles_by_crash = {5: "AB", 3: "BAA", 9: "AB", 4: "ABC", 6: "AC", 7: "D", 8: "D"}
    units = [
        make_unit(crash_id, unit_nbr, vin=letter * 17)
        for crash_id, letters in vehicles_by_crash.items()
        for unit_nbr, letter in enumerate(letters)
    ]
    tables = make_crash_tables(
        spark, units=[*units, make_unit(9, 7, vin="UNKNOWN"), make_unit(9, 8)]
    )
    assert to_multiset(vehicles.find_duplicate_crashes(tables)) == to_multiset(
        [(5, 3, 2), (9, 3, 2)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_linked_crash_groups_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    units = fetch_sql_rows(data_dir, "SELECT crash_id, vin FROM units")
    edges = [(crash_id, vin) for crash_id, vin in units if len(vin or "") == 17]
    crash_ids = {crash_id for crash_id, _ in units}
    groups = [
        group & crash_ids
        for group in brute_force.components(crash_ids | get_nodes(edges), edges)
    ]
    expected = [
        (crash_id, min(group), len(group)) for group in groups for crash_id in group
    ]
    assert to_multiset(queries.linked_crash_groups(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_charge_spelling_groups_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = fetch_sql_rows(
        data_dir, "SELECT charge FROM (SELECT DISTINCT * FROM charges)"
    )
    counts = Counter(re.sub("[^A-Za-z]", "", text or "").upper() for (text,) in texts)
    del counts[""]
    edges = [
        pair for pair in combinations(counts, 2) if brute_force.one_edit_apart(*pair)
    ]
    expected = [
        (
            normalized,
            counts[normalized],
            max(sorted(group), key=counts.get),
            sum(map(counts.get, group)),
        )
        for group in brute_force.components(counts, edges)
        for normalized in group
    ]
    assert to_multiset(queries.charge_spelling_groups(spark, data_dir)) == to_multiset(
        expected
    )
