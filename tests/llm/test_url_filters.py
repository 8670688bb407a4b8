"""Tests for URL filter decisions on synthetic captures, checked by replaying the filter change log per capture."""

from __future__ import annotations

import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from hexgrowth.llm.url_filters import ACTIONS, apply_url_filters, validity_intervals
from tests.llm.made_up import collect_sorted, with_conflicting_columns
from tests.made_up import make_df
from tests.test_plans import get_query_plan

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
FILTER_ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"


def day(offset: float | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def make_filter_entry(
    pattern: str | None,
    action: str | None,
    start: float | None,
    end: float | None = None,
    name="list",
) -> tuple:
    return name, pattern, action, day(start), day(end)


def compute_expected_decision(
    entries: list[tuple], url: str, fetched_at: datetime
) -> tuple:
    latest_actions = {}
    for name, pattern, action, start, end in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or day(9999))
    ):
        if start <= fetched_at:
            latest_actions[name, pattern] = (
                action if end is None or fetched_at < end else "remove"
            )
    host, *path = url.split("/")
    candidates = [(0, 0, False, None, None)]
    for (name, pattern), action in latest_actions.items():
        domain, *prefix = pattern.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path[: len(prefix)] == prefix
        ):
            candidates.append(
                (domain.count(".") + 1, len(prefix), action == "block", name, pattern)
            )
    return max(candidates)[2:]


@pytest.mark.parametrize("period_days", [1, 30])
def test_decisions_match_change_log_replay(spark, period_days):
    rng = random.Random(period_days)
    hosts = ["org", "a.org", "x.a.org", "aa.org", "y.x.a.org", "b.net"]
    urls = [host + path for host in hosts for path in ("", "/p", "/p/q", "/pq")]
    expiry_days = [None] * 120 + list(range(120))
    entries = [
        make_filter_entry(
            rng.choice(urls),
            rng.choice(ACTIONS),
            5 * rng.randrange(20),
            rng.choice(expiry_days),
            name,
        )
        for name in "AB" * 80
    ]
    captures = [
        (n, rng.choice(urls) + rng.choice(["", "/r"]), day(rng.randrange(-5, 130)))
        for n in range(1500)
    ]
    decisions_df = apply_url_filters(
        make_df(spark, CAPTURES_SCHEMA, captures),
        make_df(spark, FILTER_ENTRIES_SCHEMA, entries + entries[:9]),
        period_days,
    )
    assert sorted(
        decisions_df.select("page_id", "blocked", "list_name", "pattern").collect()
    ) == [
        (page_id, *compute_expected_decision(entries, url, fetched_at))
        for page_id, url, fetched_at in captures
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(decisions_df)
    )


def test_validity_interval_ends_on_removal_replacement_or_expiry(spark):
    entries = [
        make_filter_entry("a.org", "block", 0),
        make_filter_entry("A.org/", "remove", 100),
        make_filter_entry("a.org", "allow", 200, 201),
    ]
    entries += [
        make_filter_entry("a.org", "block", 300),
        make_filter_entry("a.org", "remove", 300),
        make_filter_entry("a.org", "unheard of", 301),
    ]
    entries += [
        make_filter_entry(None, "block", 0),
        make_filter_entry("/path", "block", 0),
        make_filter_entry("b.org", None, 0),
        make_filter_entry("b.org", "block", None),
    ]
    intervals_df = validity_intervals(
        make_df(spark, FILTER_ENTRIES_SCHEMA, entries)
    ).select("action", "valid_from", "valid_to")
    assert sorted(
        tuple(row.values()) for row in intervals_df.toArrow().to_pylist()
    ) == [
        ("allow", day(200), day(201)),
        ("block", day(0), day(100)),
        ("block", day(300), None),
    ]


def test_urls_are_normalized_before_matching(spark):
    blocked_urls = [
        "HTTPS://user:pw@WWW.Bad.ORG.:8080/Ads/x?y#z",
        " //bad.org//%61ds ",
        "bad.org/good/./../ads",
        "http://bad.org\\ads",
        "http://10.0.0.1/",
        "http://[::1]:80/",
        "http://" + "sub." * 5000 + "bad.org/ads" + "/deep" * 20_000,
    ]
    allowed_urls = [
        "http://bad.org/adsl",
        "http://notbad.org/ads",
        "http://bad.org@good.org/ads",
        "http://bad.org?/ads",
    ]
    allowed_urls += [
        "http://bad.org/ads/..",
        "http://9.9.0.1/",
        "http://good.org/%zz",
        "",
        "/ads",
        None,
    ]
    entries = [
        make_filter_entry(pattern, "block", 0, name=None)
        for pattern in ("bad.org/ads", "10.0.0.1", "0.1", "[::1]")
    ]
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(None, url, day(1)) for url in blocked_urls + allowed_urls],
    )
    decisions = dict(
        apply_url_filters(captures_df, make_df(spark, FILTER_ENTRIES_SCHEMA, entries))
        .select("url", "blocked")
        .collect()
    )
    assert decisions == dict.fromkeys(blocked_urls, True) | dict.fromkeys(
        allowed_urls, False
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_inputs(spark):
    rows = [(1, "a.org", day(1)), (1, "a.org", day(1)), (2, "a.org", None)]
    captures_df = with_conflicting_columns(
        make_df(spark, CAPTURES_SCHEMA, rows).selectExpr(
            "*", "1 AS pattern", "2 AS blocked"
        )
    )
    entries_df = with_conflicting_columns(
        make_df(spark, FILTER_ENTRIES_SCHEMA, [make_filter_entry("a.org", "block", 0)])
    )
    decisions_df = apply_url_filters(captures_df, entries_df).select(
        "page_id", "visit", "blocked", "pattern"
    )
    assert collect_sorted(decisions_df) == [(1, "visit", True, "a.org")] * 2 + [
        (2, "visit", False, None)
    ]
    assert [
        row.blocked
        for row in apply_url_filters(captures_df, entries_df.limit(0)).collect()
    ] == [False] * 3
    assert apply_url_filters(captures_df.limit(0), entries_df).collect() == []
