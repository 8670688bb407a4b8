"""Test secret scanning against a Python regex reference. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hexgrowth.llm.queries import secret_spans
from hexgrowth.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from hexgrowth.llm.trigrams import (
    AllOf,
    AnyOf,
    search_index,
    build_trigram_index,
    trigram_query,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    collect_sorted,
    with_conflicting_columns,
)
from tests.test_plans import get_query_plan

HEX = "0123456789abcdef01234567"
REFERENCE_RULES = (
    BASE_RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
    *RULES[3:],
)
REGEX_ATOMS = (
    r"a B cd (ab|c) (abc|de+f) [ab] [^a] . e? f* (gh)+ (ab){2} é \d x{0,2}".split()
)
TEXT_FRAGMENTS = [
    *"token TOKEN Passwd apiKey api_key ſecret toKen = : \" ' 😀 é abc abcdef AKIA ﻿".split(),
    *(
        " ",
        "  ",
        "\n",
        "token: ",
        "secret=",
        HEX,
        HEX[1:],
        "AKIA" + "Z" * 15,
        "Bearer ",
        "https://me:pw@host ",
    ),
    *(
        "ghp_" + "a1" * 18,
        "xoxb-0000000000",
        "sk_live_" + "X" * 16,
        " eyJaaaaaaaa.eyJbbbbbbbb.cccccccc",
    ),
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
]


def scanned(text: str | None, whole: tuple[str, ...] = ()) -> list[tuple]:
    return sorted(
        (
            match.start(0 if rule.kind in whole else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(REFERENCE_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def redacted(text: str | None) -> str | None:
    parts, last_end = [], 0
    for start, _, end, _ in scanned(text):
        parts += [text[last_end:start], "[REDACTED]"] if start >= last_end else []
        last_end = max(last_end, end)
    return text and "".join(parts) + text[last_end:]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(600)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefgh",
        f"é{HEX} " * 20_000,
        *random_texts,
    ]


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query("abcd.*(XYZ|uvw)") == AllOf(
        (AllOf(("abc", "bcd")), AnyOf(("uvw", "xyz")))
    )
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) is None] == [
        "hex"
    ]
    assert all(
        trigram_query(pattern) is None
        for pattern in ("abc|d", "(abc)?", r"\p{L}abc", "[a[bc]]de", "[^a]bc")
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(REGEX_ATOMS)), st.data())
def test_trigram_query_has_no_false_negatives(atoms, data):
    pattern = "".join(atoms)
    query = trigram_query(pattern)
    assert query is None or matches_query(
        query, data.draw(st.from_regex(pattern, fullmatch=True)).lower()
    )


def test_search_index_returns_only_documents_with_all_trigrams(spark):
    index = build_trigram_index(
        make_documents_df(
            spark, ["a TOKEN", "toke", "ken oke tok", None, "token"], [0, 1, 2, 3, -1]
        )
    )
    assert sorted(search_index(index, [trigram_query("token")]).collect()) == [
        (-1, [-(2**63)]),
        (0, [0b101]),
    ]


@pytest.mark.parametrize("is_stored", [False, True])
def test_spans_match_full_scan(spark, texts, is_stored):
    df = make_documents_df(spark, texts)
    result_df = find_secrets(df, index=build_trigram_index(df) if is_stored else None)
    assert collect_by_id(result_df, "secrets") == dict(enumerate(map(scanned, texts)))
    assert {secret[3] for text in texts for secret in scanned(text)} == {
        rule.kind for rule in RULES
    }
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))


def test_redacts_secrets_without_broadcast_join(spark, texts, monkeypatch):
    monkeypatch.setattr("hexgrowth.llm.frames.BROADCAST_BYTES", -1)
    actual = collect_by_id(
        redact_secrets(make_documents_df(spark, texts), length_column="n_chars"),
        "text",
        "n_chars",
    )
    assert actual == {
        doc_id: (redacted(text), len(redacted(text) or ""))
        for doc_id, text in enumerate(texts)
    }


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    texts = ["token=abcdef", "token=abcdef", "clean", "secret:abcdef", None]
    ids = [1, 1, 1, None, None]
    input_df, expected_df = (
        with_conflicting_columns(make_documents_df(spark, doc_texts, ids))
        for doc_texts in (texts, map(redacted, texts))
    )
    assert collect_sorted(
        redact_secrets(input_df, length_column="n_chars")
    ) == collect_sorted(expected_df)
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    expected = {
        "😀 Token: 'abcdef'": "assign:2:16",
        f"api_key={HEX}": "assign:0:32,hex:8:32",
        "password=abcde": "",
    }
    make_documents_df(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(secret_spans(spark, str(tmp_path)), "spans", "base_sha256")
    assert actual == dict(
        enumerate(
            (spans, hashlib.sha256(spans.encode()).hexdigest())
            for spans in expected.values()
        )
    )


def test_secret_spans_match_reference_on_sample_data(
    spark, sample_folder, sample_texts
):
    def compute_expected_summary(text: str) -> tuple:
        matches = scanned(text, whole=("assign",))
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, rule_index, end, kind in matches
            if rule_index < 3
        )
        return (
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
        )

    actual = collect_by_id(
        secret_spans(spark, sample_folder),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == {
        doc_id: compute_expected_summary(text) for doc_id, text in sample_texts.items()
    }
