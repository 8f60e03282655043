"""Corpus jobs. Each runs one operator with production settings on a table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    main_text,
    mixing,
    near_duplicates,
    packing,
    positive_unlabelled,
    quality_rules,
    repeats,
    token_counts,
    toxicity,
)
from crashlens.llm.corpus import read_corpus_table, read_labels
from crashlens.llm.vocabulary import TokenizerSpec
from crashlens.sources.workspace import new_folder

SOURCE_WEIGHTS = (3, 1, 2)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark documents that pass both the rules and the trained model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality_rules.fit_quality_model(
        docs, read_labels(spark, data_dir, "quality")
    )
    return quality_rules.apply_rules(docs, model)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a positive-unlabelled classifier, using a 25% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    positive_labels = read_labels(spark, data_dir, "quality").filter(
        F.col("label") == 1
    )
    classifier = positive_unlabelled.fit_quality_classifier(
        docs.filter(~is_held_out), positive_labels.filter(~is_held_out)
    )
    return _with_prediction(
        positive_unlabelled.score_quality(docs, classifier),
        is_held_out,
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its toxic passages, using a 20% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    labels = read_labels(spark, data_dir, "toxic")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out))
    return _with_prediction(
        toxicity.score_toxicity(docs, model),
        is_held_out,
        TOXICITY_THRESHOLD,
        "passages",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each document with its exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and return per-document statistics."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a data mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.compute_mix_allocations(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    tokenizer_spec = TokenizerSpec.load(
        PACKING_TOKENIZER, tokenizer_dir, word_local=True
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(docs, tokenizer_spec, END_OF_DOCUMENT_ID)
    return packing.pack(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document. Runs that share a ``cache_dir`` tokenize only uncached text."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        TokenizerSpec.load(COUNTING_TOKENIZER, tokenizer_dir, word_local=True),
        cache_dir or new_folder(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _with_prediction(
    scored: DataFrame, is_held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *extra_cols
    )
