"""Queries that run the corpus operators on a folder of Parquet tables, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from hexgrowth.llm.bpe import encode_documents
from hexgrowth.llm.decontamination import find_contamination
from hexgrowth.llm.html_extraction import extract_main_text
from hexgrowth.llm.language_model import score_documents, train_model
from hexgrowth.llm.near_duplicates import near_duplicate_groups
from hexgrowth.llm.quality import evaluate_quality
from hexgrowth.llm.secret_scan import BASE_RULES, RULES, find_secrets
from hexgrowth.llm.token_files import read_token_files, write_token_files
from hexgrowth.workspace import new_checkpoint_path

END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_secrets = F.filter("secrets", lambda secret: secret["rule"] < len(BASE_RULES))
    rules = [rule._replace(whole_match=rule in BASE_RULES) for rule in RULES]
    return find_secrets(read_table(spark, folder, "documents"), rules).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in BASE_RULES),
        sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, and a digest of the matching item ids."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        to_json("matches").alias("matches"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).drop("n_rows")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the signals that are outliers for its group."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    return extract_main_text(read_table(spark, folder, "pages"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model with 20% of the documents held out, and score every document with it."""
    documents = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    output_path = new_checkpoint_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), output_path, END_OF_DOCUMENT
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encode_with_digests(read_table(spark, folder, "documents")).drop("ids")


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's packed token ``ids``, their count and digest, and the digest of the decoded text."""
    return encode_documents(documents, packed=True, decode=True).select(
        "doc_id",
        expr("length(ids) DIV 4 AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )
