"""Point-in-time matching of captures against URL blocklists and allowlists, using only DataFrame functions.

A list is a change log of ``entries``: ``list_name``, ``pattern``, ``action``, ``listed_at`` and ``expires_at``. A
pattern is a host, which also matches its subdomains, with an optional path, which also matches its subpaths. The
actions are ``block``, ``allow`` and ``remove``. The log is converted to validity intervals and equi-joined to the
captures on pattern and time bucket, so neither the lists nor a single host's captures need to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    rtrim,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_url_decode,
    unix_seconds,
    when,
)

from hexgrowth.llm.frames import let
from hexgrowth.operators.relational import skew_join
from hexgrowth.workspace import materialize, materialize_with_metrics

# In ascending precedence, which breaks ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#]*)"
_ENTRY_KEY = ["list_name", "pattern"]


def apply_url_filters(
    captures: DataFrame, entries: DataFrame, period_days: int = 30
) -> DataFrame:
    """Flag each row of ``captures`` by matching its ``url`` against the entries valid at ``fetched_at``.

    Adds ``blocked`` and the winning entry's ``list_name``, ``pattern``, ``action``, ``valid_from`` and
    ``valid_to``, replacing any columns with those names. The longest host takes precedence, then the longest path;
    ties go to a block, then to the list name that sorts last. Matching ignores case, scheme, port, user, query and
    fragment, and normalizes percent-encoding and dot segments. ``period_days`` affects only performance.

    Captures with a null or hostless URL or a null timestamp are not blocked, and empty lists block nothing.
    URLs may be of any length, duplicate rows get the same result, and empty input produces empty output.
    """
    intervals, max_depths = materialize_with_metrics(
        validity_intervals(entries, period_days),
        labels=F.max("n_labels"),
        segments=F.max("n_segments"),
    )
    parsed_url = _parse_url(
        col("url"), max_depths["labels"] or 0, max_depths["segments"] or 0
    )
    capture_key = struct(
        parsed_url.alias("place"), col("fetched_at").cast("timestamp").alias("at")
    )
    distinct_keys = captures.select(capture_key.alias("visit")).distinct()
    period = _period_index(col("visit.at"), period_days).alias("period")
    lookups = materialize(
        distinct_keys.select(
            "visit", period, explode(_covering_patterns("visit.place")).alias("pattern")
        )
    )

    # Replicate each interval only for the periods in which a capture looks up its pattern.
    first_period, last_period = (
        _period_index(col(name), period_days) for name in ("valid_from", "valid_to")
    )
    period_intervals = skew_join(
        lookups.select("pattern", "period").distinct(), intervals, ["pattern"]
    )
    period_intervals = period_intervals.filter(
        col("period").between(first_period, coalesce(last_period, "period"))
    )
    active_matches = skew_join(lookups, period_intervals, ["pattern", "period"]).filter(
        "valid_from <= visit.at AND (valid_to IS NULL OR visit.at < valid_to)"
    )
    entry_columns = ["list_name", "pattern", "action", "valid_from", "valid_to"]
    precedence = struct("n_labels", "n_segments", col("action") == "block", "list_name")
    best_matches = active_matches.groupBy("visit").agg(
        max_by(struct(*entry_columns), precedence).alias("entry")
    )

    passthrough_df = captures.drop("blocked", *entry_columns)
    keyed_df = passthrough_df.select(
        struct("*").alias("row"), capture_key.alias("visit")
    )
    joined_df = skew_join(keyed_df, best_matches, ["visit"], "left")
    return joined_df.select(
        "row.*", col("entry.action").eqNullSafe("block").alias("blocked"), "entry.*"
    )


def validity_intervals(entries: DataFrame, period_days: int = 30) -> DataFrame:
    """Return each block or allow entry's interval [``valid_from``, ``valid_to``), where a null end means open-ended.

    An entry ends when it expires or is superseded by the next entry for its list and pattern. Entries without a
    host, a timestamp or a known action are ignored, and a null list name is treated as empty. The next entry is
    found within each period and then across periods, so no task sorts the full history of a hot key.
    """
    parsed_url = _parse_url(col("pattern"))
    valid_entries = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        let(
            parsed_url,
            lambda parts: _format_pattern(parts["labels"], parts["segments"]),
        ).alias("pattern"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("rank"),
        col("expires_at").cast("timestamp").alias("expires_at"),
    ).filter("valid_from IS NOT NULL AND rank > 0 AND pattern RLIKE '^[^/]'")
    top_ranked_entry = F.max(struct("rank", isnull("expires_at"), "expires_at")).alias(
        "entry"
    )
    changes = valid_entries.groupBy(*_ENTRY_KEY, "valid_from").agg(top_ranked_entry)
    changes = changes.withColumn(
        "period", _period_index(col("valid_from"), period_days)
    )

    periods = changes.groupBy(*_ENTRY_KEY, "period").agg(
        F.min("valid_from").alias("opening")
    )
    next_period_first_change = lead("opening").over(
        Window.partitionBy(*_ENTRY_KEY).orderBy("period")
    )
    changes = skew_join(
        changes,
        periods.withColumn("opening", next_period_first_change),
        [*_ENTRY_KEY, "period"],
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEY, "period").orderBy("valid_from")
    )
    return changes.select(
        *_ENTRY_KEY,
        element_at(lit(list(ACTIONS)), col("entry.rank").cast("int")).alias("action"),
        "valid_from",
        least(next_valid_from, "opening", "entry.expires_at").alias("valid_to"),
        size(_host_labels(substring_index("pattern", "/", 1))).alias("n_labels"),
        regexp_count("pattern", lit("/")).alias("n_segments"),
    ).filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")


def _parse_url(
    url: Column, max_labels: int | None = None, max_segments: int | None = None
) -> Column:
    """Parse a URL into host ``labels`` (right to left) and path ``segments``, optionally truncating both."""
    labels = reverse(
        _host_labels(_normalise_url_part(regexp_extract(url, _URL_PATTERN, 1)))
    )
    segments = _resolve_dot_segments(
        regexp_extract_all(
            _normalise_url_part(rtrim(regexp_extract(url, _URL_PATTERN, 2))),
            lit(r"[^/\\]+"),
            0,
        )
    )
    if max_labels is not None:
        labels = F.slice(labels, 1, max_labels)
        segments = F.slice(segments, 1, max_segments)
    return struct(labels.alias("labels"), segments.alias("segments"))


def _normalise_url_part(part: Column) -> Column:
    return let(
        part,
        lambda raw: lower(
            coalesce(try_url_decode(replace(raw, lit("+"), lit("%2B"))), raw)
        ),
    )


def _host_labels(host: Column) -> Column:
    """Split a host into labels. An IP address is kept as a single label because it has no parent domain."""
    return regexp_extract_all(host, lit(r"^\d+(?:\.\d+){3}(?=\.?$)|^\[.*|[^./]+"), 0)


def _resolve_dot_segments(segments: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(concat(path, array(segment)))

    def resolve_parent_segments(parts: Column) -> Column:
        return when(
            array_contains(parts, ".."),
            aggregate(parts, F.slice(parts, 1, 0), apply_segment),
        ).otherwise(parts)

    return let(array_remove(segments, "."), resolve_parent_segments)


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", reverse(labels)), segments)


def _covering_patterns(parsed_url_column: str) -> Column:
    """Return every pattern that matches a parsed URL: each host suffix combined with each path prefix."""
    labels = col(parsed_url_column)["labels"]
    segments = col(parsed_url_column)["segments"]

    def build_domain_patterns(_: Column, i: Column) -> Column:
        depths = sequence(lit(0), size(segments))
        return transform(
            depths,
            lambda depth: _format_pattern(
                F.slice(labels, 1, i + 1), F.slice(segments, 1, depth)
            ),
        )

    return flatten(transform(labels, build_domain_patterns))


def _period_index(timestamp: Column, period_days: int) -> Column:
    return floor(unix_seconds(timestamp) / (period_days * 86_400))
