"""Test token counting and sequence packing against the tokenizer libraries run on full texts."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crashlens.llm import queries
from crashlens.llm.corpus import read_corpus_table
from crashlens.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    plan_placements,
)
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.vocabulary import Encoder, TokenizerSpec
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose
from tests.support import to_multiset, collect_tuples

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2028\u3000\u0301'.,1aAéàΣİ中😀",
    "  ",
    "'s",
    "<|endoftext|>",
]


@cache
def library(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name == PIECE_BPE:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def word_encoder(name):
    return Encoder(TokenizerSpec.load(name, word_local=True))


def counts_of(rows, name):
    return [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]


def reference_token_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*library(WORD_BPE)(text or ""), 1], "<u4")
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def packing_efficiency(placements, capacity):
    """Validate (sequence ID, offset, length) placements and return the fraction of capacity used."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*spans) for spans in sequences.values()):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return sum(length for _, _, length in placements) / (capacity * len(sequences) or 1)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded_texts = (
        word_encoder(name).ids(pa.array(["skipped", *texts]).slice(1)).to_pylist()
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded_texts] == list(
        map(library(name), texts)
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer_spec = TokenizerSpec.load(BYTE_BPE, word_local=True)
    cache_dir = str(tmp_path)
    extended_rows = [*EDGE_CASE_ROWS, (1, "new text"), (2, "new text")]
    for rows in ([], EDGE_CASE_ROWS, extended_rows, extended_rows):
        counts_df = count_tokens(documents(spark, rows), tokenizer_spec, cache_dir)
        assert to_multiset(counts_df) == to_multiset(counts_of(rows, BYTE_BPE))
        assert spark.read.parquet(cache_dir).count() == len(
            {text or "" for _, text in rows}
        )


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    rows = [(1, make_prose(1)), (2, None)]
    for name in (BYTE_BPE, PIECE_BPE):
        counts_df = count_tokens(
            documents(spark, rows), TokenizerSpec.load(name), str(tmp_path)
        )
        assert to_multiset(counts_df) == to_multiset(counts_of(rows, name))


def test_rejects_unsupported_tokenizer_file_type():
    with pytest.raises(ValueError, match="neither"):
        TokenizerSpec.load("ranks.txt")


def test_jobs_match_tokenizer_libraries_on_sample_data(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected_counts = [(*row, row[2] > 512) for row in counts_of(rows, BYTE_BPE)]
    assert to_multiset(queries.document_token_counts(spark, sample_dir)) == to_multiset(
        expected_counts
    )

    packed_chunks = queries.packed_pieces(spark, sample_dir).collect()
    expected_chunks = [
        (*chunk[:3], zlib.crc32(chunk[4]), chunk[3])
        for chunk in reference_token_chunks(rows, 2048)
    ]
    assert to_multiset([chunk[:5] for chunk in packed_chunks]) == to_multiset(
        expected_chunks
    )
    assert (
        packing_efficiency(
            [(c.sequence_id, c.offset, c.length) for c in packed_chunks], 2048
        )
        > 0.99
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_ROWS, *((n, make_prose(n, n)) for n in range(80))]
    tokenizer_spec = TokenizerSpec.load(WORD_BPE, word_local=True)
    packed_df = pack(
        chunk_documents(documents(spark, rows), tokenizer_spec, 1, 128), 128
    )
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, 7, 128).collect()
    }
    chunks = packed_df.collect()
    unpacked_chunks = [
        (*c[:4], sequences[c.sequence_id][4 * c.offset :][: 4 * c.length])
        for c in chunks
    ]
    assert to_multiset(unpacked_chunks) == to_multiset(
        list(reference_token_chunks(rows, 128))
    )
    assert {len(ids) for ids in sequences.values()} == {4 * 128}
    assert (
        packing_efficiency([(c.sequence_id, c.offset, c.length) for c in chunks], 128)
        > 0.99
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack(
            chunk_documents(documents(spark, []), TokenizerSpec.load(WORD_BPE), 1)
        ).collect()
        == []
    )


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_places_each_chunk_exactly_once(histogram):
    plan = plan_placements(histogram, 24)
    steps = [(placement, step) for placement in plan for step in range(placement.count)]
    ranks = Counter(
        (placement.length, placement.first_rank + step) for placement, step in steps
    )
    assert ranks == Counter(
        (size, rank) for size, n in histogram.items() for rank in range(n)
    )
    packing_efficiency(
        [(p.first_sequence + step, p.offset, p.length) for p, step in steps], 24
    )


def test_plan_fills_sequence_with_most_free_space_first():
    assert plan_placements({8: 1, 6: 1, 2: 1}, 10)[-1] == (2, 0, 1, 1, 6)


def test_compact_plan_tightly_packs_a_trillion_equal_length_chunks():
    plan = plan_placements({100: 10**12}, 2048)
    assert len(plan) == 20 and {placement.count for placement in plan} == {10**12 // 20}


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_placements({11: 1}, 10)
