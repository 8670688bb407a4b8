"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, redaction and BPE tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Its output is checkpointed as Parquet in the session's shared directory, so executor loss never recomputes an
earlier stage. All stages accept empty input, and all but the last pass extra columns through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexgrowth.llm.decontamination import drop_contaminated
from hexgrowth.llm.near_duplicates import drop_near_duplicates
from hexgrowth.llm.quality import drop_low_quality
from hexgrowth.llm.queries import encode_with_digests, read_table
from hexgrowth.llm.secret_scan import redact_secrets
from hexgrowth.workspace import new_checkpoint_path, temporary_results

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or outliers for their source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster and all null-id rows."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` for redacted rows. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids with digests of the ids and decoded text. Null or empty text yields no tokens."""
    _set_default_arrow_batch_size(spark)
    return encode_with_digests(docs)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, as executors retain their largest batch's buffers across stages."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4000k")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, cleaning up temporary tables after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        checkpoint_path = new_checkpoint_path(spark, stage_name)
        with temporary_results(spark):
            stage(spark, docs, sf_dir).write.parquet(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs
