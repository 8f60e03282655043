"""Pack documents into training sequences with shortest-pack-first histogram packing.

The plan is built from the length histogram alone, as in Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Its size depends on the sequence length, not on the
corpus size. Each chunk is then assigned a placement by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.arrays import slice_text_batches
from crashlens.llm.corpus import text_or_empty
from crashlens.llm.running_totals import (
    get_range_count,
    hash_to_range,
    with_exclusive_running_total,
)
from crashlens.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    ID_BYTES,
    Encoding,
    TokenizerSpec,
    broadcast_encoder,
)
from crashlens.sources.tables import create_local_dataframe
from crashlens.sources.workspace import materialize

SEQUENCE_LENGTH = 2048


class Placement(NamedTuple):
    """Maps ``count`` consecutively ranked chunks of one length to as many consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def chunk_documents(
    docs: DataFrame,
    tokenizer_spec: TokenizerSpec,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian
    32-bit integers). A null or empty text yields only ``end_id``. Duplicate rows and rows with null
    ids each produce their own chunks. Other columns are ignored.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_spec)
    chunk_batches = partial(
        _encode_and_chunk, encode=encode, end_id=end_id, capacity=capacity
    )
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).mapInArrow(
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Every ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced; all others are preserved. Chunks of equal length are ranked by row hash
    for determinism, and duplicate rows are placed separately. Empty input produces empty output.
    """
    spark = chunks.sparkSession
    hashed_chunks = materialize(
        chunks.drop("sequence_id", "offset")
        .select("length", F.struct("*").alias("piece"))
        .withColumn("draw", F.xxhash64(F.col("piece").cast("string")))
        .withColumn("range", hash_to_range("draw", get_range_count(spark)))
    )
    histogram = dict(hashed_chunks.groupBy("length").count().take(capacity + 1))
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_dataframe(spark, plan_placements(histogram, capacity), schema)
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        with_exclusive_running_total(
            hashed_chunks, F.lit(1), ["length"], ["range", "draw"], "rank"
        )
        .join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("count")))
        .select(
            "piece.*",
            (F.col("first_sequence") + relative_rank).alias("sequence_id"),
            "offset",
        )
    )


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements by worst-fit decreasing: longest chunks first, into the emptiest packs.

    Identically filled packs are tracked as one pattern with a count. When no pack has room, new
    packs take as many chunks of the current length as fit, so uniform-length corpora also pack
    well. Each length adds at most three patterns and each placement fills a pattern further, so
    the plan size is bounded by ``capacity`` alone.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    patterns: list[tuple[int, int, int]] = []
    placements = []
    num_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, num_packs = heapq.heappop(patterns)
            else:
                used_tokens = 0
                first_sequence = num_sequences
                num_packs = max(1, remaining // (capacity // length))
                num_sequences += num_packs
            count = min(num_packs, remaining)
            placements.append(
                Placement(length, rank, count, first_sequence, used_tokens)
            )
            rank += count
            heapq.heappush(patterns, (used_tokens + length, first_sequence, count))
            if count < num_packs:
                heapq.heappush(
                    patterns, (used_tokens, first_sequence + count, num_packs - count)
                )
    return placements


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and chunk ``lengths``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _encode_and_chunk(
    batches: Iterator[pa.RecordBatch], encode: Encoding, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, slice_bytes=ENCODING_SLICE_BYTES):
        chunks = []
        for row_index, ids in enumerate(encode(batch["text"]).to_pylist()):
            ids += end_id.to_bytes(ID_BYTES, "little")
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, capacity):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                chunks.append(
                    (row_index, start, len(chunk) // ID_BYTES, num_tokens, chunk)
                )
        row_indices, *columns = map(pa.array, zip(*chunks))
        yield pa.record_batch(
            [batch["doc_id"].take(row_indices), *columns],
            ["doc_id", "start", "length", "doc_tokens", "ids"],
        )
