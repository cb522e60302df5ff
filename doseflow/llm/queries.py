"""Queries that run each operator with default parameters on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from doseflow.llm.capture_index import build_capture_index
from doseflow.llm.embedding_dedup import cluster_near_duplicate_vectors
from doseflow.llm.jaccard_join import cluster_near_duplicates
from doseflow.llm.language_id import identify_languages, fit_prototypes
from doseflow.llm.licence_scans import BASE_NOTICES, scan_licences
from doseflow.llm.lm_scoring import compute_cross_entropy_difference
from doseflow.llm.packing import tokenize_into_pieces, pack_pieces
from doseflow.llm.piece_sampling import sample_segmentations
from doseflow.llm.quality_rules import evaluate_quality
from doseflow.llm.secret_scans import SECRET_PATTERNS, SecretScanner, find_secrets
from doseflow.llm.warc import read_archives, write_archives
from doseflow.storage.scratch import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = evaluate_quality(_read_table(spark, data_dir))
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "outliers")


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample up to three distinct SentencePiece encodings per document, with inclusion scores."""
    return sample_segmentations(
        _read_table(spark, data_dir), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label."""
    return cluster_near_duplicate_vectors(_read_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(
        _read_table(spark, data_dir), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        _read_table(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and marking the rest `held_out`."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = _read_table(spark, data_dir)
    predictions = identify_languages(docs, fit_prototypes(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is more similar."""
    in_domain_df = _read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return compute_cross_entropy_difference(_read_table(spark, data_dir), in_domain_df)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.8 over five-word shingles."""
    return cluster_near_duplicates(_read_table(spark, data_dir))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index each URL's capture history."""
    archive_path = f"{scratch_folder(spark, 'warc')}/archives"
    write_archives(_read_table(spark, data_dir, "pages"), archive_path)
    records = read_archives(spark, archive_path, payloads=False)
    metadata_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(records.select(*metadata_cols, "url", "date")).drop(
        "url", "date"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, terms, and positions of the three most common notices."""
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter("matches", lambda match: match["phrase"].isin(*phrases))
    return scan_licences(_read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )
