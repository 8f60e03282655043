"""Cached token counting, so each text is encoded once per tokenizer version.

The cache is an append-only Parquet table of content digests and token counts, partitioned by the
tokenizer version digest. At worst, an interrupted or repeated run writes duplicate counts, which
are deduplicated on read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.arrays import slice_text_batches
from crashlens.llm.corpus import text_or_empty
from crashlens.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    ID_BYTES,
    Encoding,
    TokenizerSpec,
    broadcast_encoder,
)
from crashlens.operators.broadcasts import MAX_BROADCAST_KEYS
from crashlens.operators.joins import lookup_join
from crashlens.sources import files
from crashlens.sources.workspace import materialize

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame, tokenizer_spec: TokenizerSpec, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, appending new counts to the cache.

    Texts are hashed as UTF-8 bytes. The only normalisation is treating null as an empty string,
    which has no tokens. Texts are never truncated. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    partition_path = files.join(
        cache_dir, f"tokenizer={tokenizer_spec.version_digest()}"
    )
    digest = F.unhex(F.sha2("text", 256))
    texts = docs.select("doc_id", text_or_empty()).withColumn("digest", digest)
    digests = materialize(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")
        )
    )
    cache_misses = _find_cache_misses(texts.drop("doc_id"), digests, partition_path)
    if cache_misses is not None:
        encode = broadcast_encoder(spark, tokenizer_spec)
        new_counts = cache_misses.mapInArrow(
            partial(_count_batch_tokens, encode=encode), CACHE_SCHEMA
        )
        new_counts.write.mode("append").parquet(partition_path)
    doc_counts = lookup_join(
        digests, _read_cached_counts(spark, partition_path), ["digest"], "left"
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    cached_counts = spark.read.schema(CACHE_SCHEMA).parquet(partition_path)
    return cached_counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _find_cache_misses(
    texts: DataFrame, digests: DataFrame, partition_path: str
) -> DataFrame | None:
    """Return one text per uncached digest, or None if every digest is cached."""
    spark = texts.sparkSession
    if not files.exists(spark, partition_path):
        return texts.dropDuplicates(["digest"])
    distinct_digests = digests.select("digest").distinct()
    missing = materialize(
        distinct_digests.join(
            _read_cached_counts(spark, partition_path), "digest", "left_anti"
        )
    )
    missing_count = missing.count()
    if missing_count == 0:
        return None
    if missing_count <= MAX_BROADCAST_KEYS:
        # A broadcast semi join filters out cached texts without shuffling them.
        join_key = F.xxhash64("digest").alias("short")
        texts = texts.select("*", join_key).join(
            F.broadcast(missing.select(join_key)), "short", "semi"
        )
    return texts.dropDuplicates(["digest"]).join(missing, "digest", "semi")


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], encode: Encoding
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, slice_bytes=ENCODING_SLICE_BYTES):
        counts = pc.divide(pc.binary_length(encode(batch["text"])), ID_BYTES)
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})
