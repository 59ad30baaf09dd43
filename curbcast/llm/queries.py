"""Predefined corpus queries. Each takes `(spark, data_dir)` and uses the default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from curbcast.llm.decontamination import find_contamination
from curbcast.llm.frames import sanitized_text
from curbcast.llm.language_model import score_documents
from curbcast.llm.near_duplicates import find_duplicate_clusters
from curbcast.llm.packing import pack_documents
from curbcast.llm.pii import detect_pii, fit_span_model_from_corpus
from curbcast.llm.quality_classifier import fit_quality_model, score_quality
from curbcast.llm.quality_rules import evaluate_quality
from curbcast.llm.repeated_passages import remove_repeated_passages
from curbcast.llm.sharding import assign_shards
from curbcast.llm.tables import read_corpus_table
from curbcast.llm.tool_calls import build_transcripts


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold`, based only on its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and mark the one to keep in each cluster."""
    return find_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 shards of similar byte size, with a text checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_crc32", crc32(sanitized_text()))
    return assign_shards(docs, keep=["doc_id", "text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "capacity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the checks for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model, with 10% held out."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), _in_fold(0, 10)
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks of 1024-token sequences that match the corpus source mix, with checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, keep=["doc_id", "source"])
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        array_join("matches.item_id", ",").alias("items"),
        coalesce(array_max("matches.overlap"), lit(0.0)).alias("overlap"),
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed in 35-word repeats, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span.kind == kind)).cast("long")

    docs = read_corpus_table(spark, data_dir, "documents")
    strict_spans = F.filter("spans", lambda span: span.strict)
    return detect_pii(docs, fit_span_model_from_corpus(docs)).select(
        "doc_id",
        *(
            count_strict_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as canonical JSON. No tools are declared, so every call is flagged."""
    return build_transcripts(read_corpus_table(spark, data_dir, "conversations"), {})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality classifier score, with 25% of the labels held out."""
    held_out = _in_fold(2, 4)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model, keep=["doc_id", "held_out"])
