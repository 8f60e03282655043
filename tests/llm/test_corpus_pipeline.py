"""End-to-end tests that check each pipeline stage on a synthetic corpus with known cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm.corpus import read_corpus_table
from crashlens.sources.tables import replace_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    labels,
    make_prose,
)

PASSAGE = make_prose("passage", 60)
CLEAN = [(i, make_prose(i), "abc"[i % 3]) for i in range(60)]
JUNK = [(100 + i, make_prose(100 + i).upper(), "a") for i in range(30)]
DUPLICATES = [(200, make_prose(0), "a"), (201, replace_words(make_prose(1), 50), "b")]
SHARED_PASSAGE_ROWS = [
    (300 + n, f"{make_prose(300 + n)} {n}{PASSAGE}{n}", "c") for n in range(3)
]


def run_and_collect(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    label_rows = [
        (row[0], int(row in CLEAN)) for row in rows if row in CLEAN + JUNK[:20]
    ]
    replace_table(docs, data_dir, "documents")
    replace_table(
        labels(spark, label_rows).toDF("doc_id", "quality"), data_dir, "labels"
    )
    corpus_pipeline.run(spark, data_dir, data_dir)
    tables = {
        name: read_corpus_table(spark, data_dir, name)
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(table.dtypes == docs.dtypes for table in list(tables.values())[:-1])
    return {name: table.collect() for name, table in tables.items()}


def ids(rows):
    return Counter(row[0] for row in rows)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rows = CLEAN + JUNK + DUPLICATES + SHARED_PASSAGE_ROWS + EDGE_CASE_ROWS
    return run_and_collect(spark, str(tmp_path_factory.mktemp("corpus")), rows)


def test_quality_rules_drop_junk_and_short_texts(stages):
    valid_edge_case_ids = Counter([9005, 9006, 9006, 9007, 9007, None])
    assert (
        ids(stages["quality_rules"])
        == ids(CLEAN + DUPLICATES + SHARED_PASSAGE_ROWS) + valid_edge_case_ids
    )


def test_near_dedup_keeps_one_document_per_cluster(stages):
    assert ids(stages["near_dedup"]) == ids(stages["quality_rules"]) - Counter(
        [200, 201, 9006]
    )


def test_suffix_array_dedup_removes_only_shared_passage(stages):
    expected = Counter(
        (row.doc_id, row.text.replace(PASSAGE, "")) for row in stages["near_dedup"]
    )
    assert (
        Counter((row.doc_id, row.text) for row in stages["suffix_array_dedup"])
        == expected
    )
    assert all(row.n_chars == len(row.text) for row in stages["suffix_array_dedup"])


def test_mixing_samples_each_document_at_most_twice(stages):
    copy_counts = Counter((row.doc_id, row.text) for row in stages["mixing"])
    assert set(copy_counts.values()) == {1, 2}
    assert copy_counts.keys() <= {
        (row.doc_id, row.text) for row in stages["suffix_array_dedup"]
    }


def test_packing_includes_every_mixed_document_in_full(stages):
    chunks = stages["packing"]
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert ids(first_chunks) == ids(stages["mixing"])
    assert sum(len(chunk.ids) for chunk in chunks) == 4 * sum(
        chunk.doc_tokens for chunk in first_chunks
    )
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not any(run_and_collect(spark, str(tmp_path), []).values())
