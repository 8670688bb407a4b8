from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hexgrowth.llm.pieces import read_tokenizer


@pytest.fixture(scope="session")
def sample_folder(releases) -> str:
    return releases["sample"]


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
