"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, and all return an empty result for empty input.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from doseflow.llm.jaccard_join import drop_near_duplicates
from doseflow.llm.language_id import filter_known_languages, fit_prototypes
from doseflow.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from doseflow.llm.quality_rules import filter_by_quality
from doseflow.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from doseflow.llm.secret_scans import redact_secrets
from doseflow.llm.tasks import materialize_and_clean_shuffle
from doseflow.session import get_session
from doseflow.storage.scratch import discard


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language prototypes on the labelled documents and set `lang` to the detected language.

    Documents that match no language are dropped, including those with null text or no letters.
    If there are no labelled documents to fit on, all documents are kept.
    """
    return filter_known_languages(docs, fit_prototypes(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source.

    Null text counts as short. A null language or source forms its own group.
    """
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its `ids`, sequence and offset.

    Null or empty text produces a single chunk containing only the end-of-document token.
    """
    return pack_pieces(tokenize_into_pieces(docs, get_tokenizer_path(WORD_TOKENIZER)))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage_input = docs
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
        discard(stage_input)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
