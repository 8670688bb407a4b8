"""Test end to end that the pipeline output reflects every stage. The credential in this file is fake."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.made_up import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_df


def run_pipeline(spark, input_dir, documents_df):
    with_conflicting_columns(documents_df).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    make_df(
        spark, "item_id bigint, text string", [(1, generate_text(999, 20))]
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(input_dir))


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, tokenizer, monkeypatch, joins
):
    if joins == "shuffled":
        spark = spark.newSession()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr("hexgrowth.llm.frames.BROADCAST_BYTES", -1)
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(10, 80)}
    dirty_texts = {
        1: None,
        2: generate_text(2, 100).replace(" ", "### "),
        # Near duplicate of document 10. Its lower ID would win deduplication, but it is filtered out before that stage.
        3: f"{clean_texts[10]} {clean_texts[10]}",
        90: clean_texts[11],
        91: f"{clean_texts[12]} and more",
        92: f"{generate_text(92, 90)} {generate_text(999, 10)}",
        93: f"{generate_text(93, 100)} password = made-up-value",
    }
    rows = [
        *(clean_texts | dirty_texts).items(),
        (13, clean_texts[13]),
        (None, generate_text(94, 30_000)),
    ]
    result_df = run_pipeline(
        spark,
        tmp_path,
        make_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        ),
    )
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(token_ids, "<u4").tolist())
        for doc_id, token_ids in collect_by_id(result_df, "ids").items()
    }
    assert decoded_texts == clean_texts | {
        93: f"{generate_text(93, 100)} password = [REDACTED]",
        None: generate_text(94, 30_000),
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, make_documents_df(spark, [])).collect() == []
