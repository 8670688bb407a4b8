"""Tokenize HTML into tags and text in linear time, even when the markup is malformed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# HTML elements that start a new line (block) and elements that have no end tag (void).
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>])({_ATTRIBUTES})>?
            (.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def scan_tags(html: str) -> Iterator[tuple[str, str, str | None, str]]:
    """Yield each tag's lowercase name, raw attributes, raw content and the decoded text that follows it.

    End tag names start with a slash. Only raw text elements (script, style, title, etc.) have raw content, and
    their end tags are not yielded. The start of the document, comments and declarations have an empty name.
    """
    parts = _MARKUP.split(html)
    yield "", "", None, decode_references(parts[0])
    for start in range(1, len(parts), 6):
        raw_name, raw_attributes, content, name, attributes, text = parts[
            start : start + 6
        ]
        yield (
            name or raw_name or ""
        ).lower(), attributes or raw_attributes or "", content, decode_references(text)


def decode_references(text: str) -> str:
    """Decode HTML character references.

    Python refuses to parse very long integers, so numeric references are first truncated to eight significant
    digits. An out-of-range code point is still out of range after truncation.
    """
    return unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Return decoded attribute values keyed by lowercase name. For duplicate names, the first value is kept."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): _unescape_value(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _unescape_value(value: str) -> str:
    """Decode only semicolon-terminated references, so that query strings like ``?a=1&copy=2`` are preserved."""
    return (
        re.sub(r"&#?\w+;", lambda match: decode_references(match[0]), value)
        if "&" in value
        else value
    )
