"""Entry points that run the corpus operators with production settings, given a SparkSession and an input folder.

The folder contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, quality) and
``benchmark.parquet`` (item_id, text). Each query processes every document; large outputs are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.llm.collocations import mine_collocations
from wardloom.llm.cross_entropy import cross_entropy_difference
from wardloom.llm.decontamination import find_contamination
from wardloom.llm.mixing import plan_mix
from wardloom.llm.pii.detector import find_pii, fit_detector
from wardloom.llm.pii.examples import generate_synthetic_examples
from wardloom.llm.quality_rules import evaluate_quality
from wardloom.llm.repeated_phrases import remove_repeated_phrases
from wardloom.llm.rows import broadcast_if_small
from wardloom.llm.simhash import near_duplicate_groups
from wardloom.llm.token_files import read_token_files, write_token_files
from wardloom.sources.scratch import create_temporary_folder

NEAR_DUPLICATE_OPTIONS = {"shingle_words": 3, "max_distance": 2}
TRAINING_MIX_OPTIONS = {"weights": (5, 2, 1), "share": 1.5, "max_epochs": 2}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by bigram cross-entropy difference; lower means more similar to those labelled good."""
    good_ids = (
        read_table(spark, folder, "labels")
        .filter("quality > 0")
        .select("doc_id", F.lit(True).alias("is_good"))
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        docs.join(broadcast_if_small(good_ids.distinct()), "doc_id", "left"),
        F.col("is_good"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics, anomaly scores and ``kept`` flag."""
    scored = evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return scored.select(
        *leading_cols, *(name for name in scored.columns if name not in leading_cols)
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash ``fingerprint`` as 16 hex digits and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), **NEAR_DUPLICATE_OPTIONS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_phrase_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word sequences and return each document's word counts and the SHA-256 of its remaining text."""
    deduplicated = remove_repeated_phrases(
        read_table(spark, folder, "documents"), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words ``taken`` per document for a mix of 150% of the corpus, with source weights 5, 2, 1 in turn."""
    plan = plan_mix(read_table(spark, folder, "documents"), **TRAINING_MIX_OPTIONS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 25% of its words edited, and identify the item."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-kind counts and a SHA-256 of each document's base spans, plus all ``spans`` as ``kind:start:end``."""
    docs = read_table(spark, folder, "documents")
    detections = find_pii(docs, fit_detector(generate_synthetic_examples(docs)))
    kinds = ("email", "ip", "card", "phone")
    return detections.withColumn(
        "base", F.expr("filter(spans, it -> it.is_base)")
    ).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(base, it -> it.kind = '{kind}'))) AS n_{kind}")
            for kind in kinds
        ),
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, by association strength."""
    return mine_collocations(
        read_table(spark, folder, "documents"),
        min_count=10,
        absorbing_percent=50,
        top=2000,
    )


def token_file_index(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and the CRC-32 of its token ids.

    The files are kept in ``target`` if provided. The default tokenizer is the byte-level BPE in ``$TOKENIZER_DIR``.
    """
    target = target or create_temporary_folder(spark)
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    write_token_files(
        read_table(spark, folder, "documents"), target, tokenizer_file, end_id=2
    )
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _listed(spans_col: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
