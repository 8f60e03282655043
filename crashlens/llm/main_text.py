"""Main text extraction for web pages, based on content repeated across pages of the same host.

Pages are parsed into visible blocks map-side, so markup and scripts aren't shuffled. Each host's
pages are then indexed in one suffix array; see :mod:`crashlens.llm.boilerplate`. Large hosts are
hash-partitioned into shards of bounded size. Distinct page counts, in total and per shingle, are
aggregated across all of a host's shards, so the output doesn't depend on the sharding.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.arrays import slice_text_batches
from crashlens.llm.boilerplate import count_shingles, extract_site_texts
from crashlens.llm.corpus import text_or_empty
from crashlens.llm.html_blocks import Block, read_blocks
from crashlens.llm.tallies import (
    PACKED_COUNTS_SCHEMA,
    KeyCounts,
    aggregate_shard_counts,
    pack_shard_counts,
)
from crashlens.operators.broadcasts import join_lookup

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

_PARSED_SCHEMA = (
    "shard bigint, host bigint, shards bigint, page_id bigint, url string, "
    "text_key binary, blocks binary"
)

# Keep the top 28 bits of a hash. They pack into two bytes, with few collisions within a bucket.
_SHORT_HASH_SHIFT = np.uint64(36)


@dataclass(frozen=True)
class ExtractionSettings:
    """The shingle length in words, and the target average shard size in pages and bytes."""

    min_run: int = 8
    shard_pages: int = 400
    shard_bytes: int = 2**22


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Article blocks are joined with single spaces in document order. Pages are never truncated, and
    null or empty HTML yields an empty string. Single-page hosts rely on markup heuristics alone,
    and pages without a host are treated as one site. Duplicate rows don't cause their text to be
    classified as boilerplate; both duplicates and rows with null ids are preserved. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    ).withColumn("host", _extract_host(F.col("url")))
    required_shards = F.greatest(
        F.count("*") / settings.shard_pages,
        F.sum(F.octet_length("html")) / settings.shard_bytes,
    )
    large_hosts = (
        pages_with_host.groupBy("host")
        .agg(F.ceil(required_shards).alias("shards"))
        .filter(F.col("shards") > 1)
    )
    num_shards = F.coalesce("shards", F.lit(1))
    shard_index = F.pmod(F.xxhash64("page_id", "url", "html"), num_shards)
    sharded_pages = join_lookup(pages_with_host, large_hosts, ["host"], "left").select(
        F.xxhash64("host", shard_index).alias("shard"),
        F.xxhash64("host").alias("host"),
        num_shards.alias("shards"),
        "page_id",
        "url",
        "html",
    )
    # Every consumer reads all columns, so Spark reuses the exchange and parses each page only once.
    parsed_pages = sharded_pages.mapInArrow(_parse_pages, _PARSED_SCHEMA).repartition(
        "shard"
    )
    extract_texts = partial(_extract_shard_texts, min_run=settings.min_run)
    counts = _count_host_shingles(parsed_pages, settings.min_run)
    return _apply_per_shard(
        parsed_pages, counts, extract_texts, "page_id bigint, url string, text string"
    )


def _count_host_shingles(parsed_pages: DataFrame, min_run: int) -> DataFrame:
    """Return host-wide counts (``tally``) of cross-shard shingles for each ``shard`` of a large host.

    Most shingles occur on only one page, so the first pass aggregates by a short hash, which can
    only overestimate counts. The second pass aggregates just the shared candidates by full key.
    """
    duplicates = _copies(parsed_pages)
    approx_counts = _apply_per_shard(
        parsed_pages,
        duplicates,
        partial(_count_by_short_hash, min_run=min_run),
        PACKED_COUNTS_SCHEMA,
    )
    side_input = aggregate_shard_counts(approx_counts).unionByName(
        duplicates, allowMissingColumns=True
    )
    exact_counts = _apply_per_shard(
        parsed_pages,
        side_input,
        partial(_count_shared_shingles, min_run=min_run),
        PACKED_COUNTS_SCHEMA,
    )
    return aggregate_shard_counts(exact_counts)


def _copies(parsed_pages: DataFrame) -> DataFrame:
    """Return the ``shard`` and ``text_key`` of duplicate pages that are counted in another shard."""
    page_keys = parsed_pages.mapInArrow(
        _list_multi_shard_pages, "host bigint, shard bigint, text_key binary"
    ).distinct()
    first_shard = F.min("shard").over(Window.partitionBy("host", "text_key"))
    is_duplicate = F.col("shard") != first_shard
    return (
        page_keys.withColumn("is_copy", is_duplicate)
        .filter("is_copy")
        .select("shard", "text_key")
    )


def _apply_per_shard(
    parsed_pages: DataFrame,
    notes: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        parsed_pages.groupBy("shard")
        .cogroup(notes.groupBy("shard"))
        .applyInArrow(func, schema)
    )


def _extract_host(url: Column) -> Column:
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _HOST_PATTERN, 1)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with its blocks, compressed to reduce shuffle size by a third."""
    for batch in slice_text_batches(batches, "html"):
        pages = list(map(read_blocks, batch["html"].to_pylist()))
        texts = ("\n".join(block.text for block in page) for page in pages)
        text_keys = [xxhash.xxh3_128_digest(text.encode()) for text in texts]
        blocks = [
            zlib.compress(json.dumps(page, ensure_ascii=False).encode())
            for page in pages
        ]
        keyed_batch = batch.drop_columns("html").append_column("text_key", text_keys)
        yield keyed_batch.append_column("blocks", blocks)


def _deserialize_blocks(packed: bytes) -> list[Block]:
    return list(map(Block._make, json.loads(zlib.decompress(packed))))


def _list_multi_shard_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(["host", "shard", "text_key"]).filter(
            batch["shards"].to_numpy() > 1
        )


def _count_shard_shingles(
    shard: pa.Table, notes: pa.Table, min_run: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a shard's partial :func:`count_shingles`. Single-shard hosts need no aggregation.

    Shingles of duplicate pages are emitted with a count of 0 so the shard receives their totals.
    """
    pages = {}
    if shard["shards"][0].as_py() > 1:
        pages = dict(zip(shard["text_key"].to_pylist(), shard["blocks"].to_pylist()))
    duplicate_keys = set(notes["text_key"].to_pylist())
    canonical_pages, duplicate_pages = [], []
    for text_key, packed in pages.items():
        texts = [block.text for block in _deserialize_blocks(packed)]
        (duplicate_pages if text_key in duplicate_keys else canonical_pages).append(
            texts
        )
    bucket_hashes, keys, counts = count_shingles(duplicate_pages, min_run)
    return tuple(
        map(
            np.append,
            count_shingles(canonical_pages, min_run),
            (bucket_hashes, keys, np.zeros_like(counts)),
        )
    )


def _count_by_short_hash(shard: pa.Table, notes: pa.Table, min_run: int) -> pa.Table:
    bucket_hashes, _, counts = _count_shard_shingles(shard, notes, min_run)
    return pack_shard_counts(
        shard, bucket_hashes, bucket_hashes >> _SHORT_HASH_SHIFT, counts
    )


def _count_shared_shingles(shard: pa.Table, notes: pa.Table, min_run: int) -> pa.Table:
    bucket_hashes, keys, counts = _count_shard_shingles(shard, notes, min_run)
    # Even if one shard counts every page with a shingle, a duplicate elsewhere may need the total.
    is_shared = (counts > 1) | (
        KeyCounts.received(notes).counts_of(bucket_hashes >> _SHORT_HASH_SHIFT) > 0
    )
    return pack_shard_counts(
        shard, bucket_hashes[is_shared], keys[is_shared], counts[is_shared]
    )


def _extract_shard_texts(shard: pa.Table, counts: pa.Table, min_run: int) -> pa.Table:
    pages = list(map(_deserialize_blocks, shard["blocks"].to_pylist()))
    site_counts = KeyCounts.received(counts) if counts.num_rows else None
    texts = pa.array(extract_site_texts(pages, min_run, site_counts), pa.string())
    return shard.select(["page_id", "url"]).append_column("text", texts)
