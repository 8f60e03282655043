"""Pipeline that transforms raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage takes the session, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so losing an executor recomputes at most part of one stage. All
stages except the last preserve their input columns, regardless of name. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import mixing, near_duplicates, packing, quality_rules, repeats
from crashlens.llm.corpus import read_corpus_table, read_labels
from crashlens.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from crashlens.llm.vocabulary import TokenizerSpec
from crashlens.session import build_session
from crashlens.sources.tables import table_path
from crashlens.sources.workspace import new_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The model is trained on the rows of ``docs`` that have labels in ``data_dir``. Each row is
    evaluated only on its full text, so duplicate rows and null ids are kept if the text passes.
    """
    model = quality_rules.fit_quality_model(
        docs, read_labels(spark, data_dir, "quality")
    )
    return quality_rules.filter_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Repeated rows count as duplicates, as do all null and empty texts. Null ids sort last.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte passage and recompute ``n_chars`` if present.

    All rows are kept, even if their text becomes empty. Null text stays null.
    """
    deduplicated_df = repeats.with_deduplicated_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null is treated as its own source. Texts with no words are dropped, and duplicate rows are
    counted separately.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the token id chunks into training sequences.

    Each copy of a document gets its own chunks. Null or empty text is encoded as just the
    end-of-document token.
    """
    tokenizer_spec = TokenizerSpec.load(PACKING_TOKENIZER, word_local=True)
    packed_df = packing.pack(
        packing.chunk_documents(docs, tokenizer_spec, END_OF_DOCUMENT_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed chunks.

    Each stage writes its table to ``output_dir``, which defaults to a new directory in the shared
    workspace. An existing table raises an error and is never overwritten.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(table_path(output_dir, name))
        docs = read_corpus_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where each stage's table is written")
    arguments = parser.parse_args()
    with build_session("corpus-pipeline") as session:
        run(session, arguments.data_dir, arguments.output_dir)
