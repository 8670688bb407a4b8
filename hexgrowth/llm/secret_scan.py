"""Credential detection and redaction with a trigram index, using only DataFrame functions.

Each rule's regex is compiled to a trigram query, the index returns the candidate documents, and the regex runs
only on those. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from hexgrowth.llm.frames import let, materialise_lookup_table, prefix_scan
from hexgrowth.llm.trigrams import (
    doc_bit_mask,
    doc_block_id,
    search_index,
    build_trigram_index,
    trigram_query,
    collect_trigrams,
)
from hexgrowth.operators.relational import alias_columns
from hexgrowth.workspace import repartition_if_small


class Rule(NamedTuple):
    """A kind of secret and the Java regex that detects it. The regex must not match the empty string.

    The secret is the capture ``group``, which must end where the match ends. Matches are leftmost and do not
    overlap; those whose secret is shorter than ``min_length`` are then dropped. The reported span covers the
    secret, or with ``whole_match`` the entire match, including any prefix such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY"

# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the publicly documented formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}-----[A-Za-z0-9+/=\s]+-----END {_KEY_LABEL}-----",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)bearer ([A-Za-z0-9+/_.~=-]{24,})", 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and its ``secrets``, sorted by start offset and then by rule.

    Each secret has ``start``, ``rule`` (its index in ``rules``), ``end`` and ``kind``. Offsets are zero-based code
    points, and the end is exclusive. Secrets of different kinds may overlap. ``index`` may be the stored output of
    ``build_trigram_index`` for the same documents; otherwise the postings that the rules need are built first.

    Texts are scanned in full, and null or empty texts have no secrets. Rows with null or duplicate ids are scanned
    independently. Other columns are ignored, and empty input produces empty output.
    """
    return _scan_documents(documents.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "secrets"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or each run of overlapping secrets, with ``marker``, preserving all rows and columns.

    If given, ``length_column`` is updated to the length of the redacted text. Rows without secrets are unchanged.
    """
    row, secrets = col("row"), col("secrets")
    redacted = when(
        size(secrets) > 0, _redact_text(row["text"], secrets, marker)
    ).alias("redacted")
    updates = {"text": col("redacted"), length_column: length("redacted")}
    columns = (
        coalesce(updates[name], row[name]) if name in updates else row[name]
        for name in documents.columns
    )
    return (
        _scan_documents(documents, rules, index)
        .select(row, redacted)
        .select(*columns)
        .toDF(*documents.columns)
    )


def _scan_documents(
    documents: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each document's ``secrets``, with its columns nested in a ``row`` struct to avoid name collisions."""
    rows = repartition_if_small(documents).select(struct("*").alias("row"))
    doc_id = col("row.doc_id")
    text = col("row.text")
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := trigram_query(rule.pattern))
    }
    if queries:
        index = (
            build_trigram_index(documents, collect_trigrams(queries.values()))
            if index is None
            else index
        )
        candidates = materialise_lookup_table(
            search_index(index, list(queries.values())), 48 + 8 * len(queries)
        )
        rows = rows.withColumn("block", doc_block_id(doc_id)).join(
            candidates, "block", "left"
        )
    is_candidate = {
        rule_id: col("candidates")[i].bitwiseAND(doc_bit_mask(doc_id)) != 0
        for i, rule_id in enumerate(queries)
    }
    spans_per_rule = (
        when(
            is_candidate.get(rule_id, lit(True)) & text.rlike(rule.pattern),
            _find_spans(text, rule, rule_id),
        )
        for rule_id, rule in enumerate(rules)
    )
    return rows.select(
        "row",
        sort_array(flatten(array_compact(array(*spans_per_rule)))).alias("secrets"),
    )


def _find_spans(text: Column, rule: Rule, rule_id: int) -> Column:
    """Locate a rule's matches with a prefix sum of gap and match lengths, since Spark does not report their offsets."""
    matches, secrets = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, rule.group)
    )
    segment_lengths = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )

    def to_span(record: Column) -> Column:
        start = record["end"] - length(
            record["match" if rule.whole_match else "secret"]
        )
        return struct(
            *alias_columns(
                {
                    "start": start,
                    "rule": lit(rule_id),
                    "end": record["end"],
                    "kind": lit(rule.kind),
                }
            )
        )

    end_offsets = prefix_scan(segment_lengths, lambda a, b: a + b)
    match_records = arrays_zip(
        end_offsets.alias("end"), matches.alias("match"), secrets.alias("secret")
    )
    return transform(
        F.filter(
            match_records, lambda record: length(record["secret"]) >= rule.min_length
        ),
        to_span,
    )


def _redact_text(text: Column, secrets: Column, marker: str) -> Column:
    """Replace secret spans with ``marker``, slicing in fixed-width UTF-32 to avoid scanning up to each offset."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return decode(
            concat(
                lit(b"\0\0\xfe\xff"), substring(utf32, 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def redact_segment(secret: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                secret["start"] >= previous_end,
                concat(slice_text(utf32, previous_end, secret["start"]), lit(marker)),
            )

        suffix = slice_text(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(secrets, redact_segment), ""), suffix)

    running_max_ends = prefix_scan(secrets["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends, lambda max_ends: build_redacted_text(utf32, max_ends)
        ),
    )
