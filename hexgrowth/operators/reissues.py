"""Detect reissued addresses that inflate the growth figures.

The register gives an edited address a new id and creation date, so it looks like a new dwelling. Renaming a
locality reissues all of its addresses. These operators match such addresses to their retired versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    min_by,
    sequence,
    struct,
    trim,
    unix_date,
    when,
    year,
)

from hexgrowth.functions.measures import count_addresses, growth_percent, is_new
from hexgrowth.functions.text import deletion_keys, normalise_text
from hexgrowth.grid import BASELINE_YEAR, STANDARD, Level
from hexgrowth.operators.chains import resolve_chains
from hexgrowth.operators.growth import (
    exceeds_growth_threshold,
    stock_counts,
    with_growth,
)
from hexgrowth.operators.projection import (
    POSITION_COLUMNS,
    has_valid_coordinates,
    project,
    squared_distance,
)
from hexgrowth.operators.relational import (
    semi_join,
    weighted_mode,
    skew_join,
    top_n_per_group,
    with_columns_evaluated_once,
)
from hexgrowth.operators.tagging import CELL_KEY, tag_levels_or_drop
from hexgrowth.workspace import (
    keeps_only_its_result,
    materialize,
    materialize_with_metrics,
    get_target_task_count,
)

_AXES = ("easting", "northing")
_BUCKET_KEY = ("column", "row", "period")
_ADDRESS_KEY = ("gid", "gnaf_pid", "date_created")

# Side lengths in metres of the nested squares used to search retired addresses with the same text in a hot bucket.
_SQUARE_SIDES = (16, 4, 1, 1 / 4, 1 / 16, 1 / 64, 1 / 256)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a retired address as an earlier version of an address.

    ``crowd`` is the hot-bucket threshold and affects only the join strategy, not the result. When a space-time
    bucket holds more than ``crowd`` retired addresses and more than a tenth as many current ones, as in a renamed
    apartment tower, they are joined on their text instead of compared pairwise.
    """

    max_distance_m: float = 20
    max_days: int = 31
    max_edits: int = 2
    crowd: int = 1000


@keeps_only_its_result
def match_reissues(
    addresses: DataFrame, history: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Match addresses to the retired ones they replace, returning ``retired_pid``, ``earlier_date`` and ``edits``.

    A candidate has a different id, was created before the address's ``date_created`` and was retired at most
    ``max_days`` before it. Candidates are ranked by edit distance, with ties broken by the smallest id.
    """
    return _find_best_matches(
        _prepare_for_matching(addresses), _prepare_for_matching(history), rule
    )


@keeps_only_its_result
def trace_lineage(
    addresses: DataFrame, history: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Follow ``match_reissues`` transitively to each address's first version: ``origin_pid`` and ``origin_date``."""
    retired = _prepare_for_matching(history)
    current_and_retired = _prepare_for_matching(addresses).unionByName(
        retired.distinct(), allowMissingColumns=True
    )
    matches = materialize(_find_best_matches(current_and_retired, retired, rule))
    previous_version = struct(
        col("retired_pid").alias("pid"), col("earlier_date").alias("date")
    )
    version = struct(col("gnaf_pid").alias("pid"), col("date_created").alias("date"))
    chains = resolve_chains(
        matches.filter("gid IS NULL").select(
            version.alias("node"), previous_version.alias("target")
        )
    )
    current_matches = matches.filter("gid IS NOT NULL").select(
        "gid", previous_version.alias("node")
    )
    return skew_join(current_matches, chains, ["node"], "left").selectExpr(
        "gid",
        "coalesce(end, node).pid AS origin_pid",
        "coalesce(end, node).date AS origin_date",
        "int(1 + coalesce(steps, 0)) AS versions",
    )


def compute_corrected_growth(
    addresses: DataFrame,
    lineage: DataFrame,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Return the growth cells with corrected figures that count ``reissued`` baseline addresses in the baseline."""
    baseline_gids = lineage.filter(year("origin_date") <= baseline_year).select(
        "gid", lit(True).alias("was_there")
    )
    counts = (
        tag_levels_or_drop(skew_join(addresses, baseline_gids, ["gid"], "left"), levels)
        .groupBy(*CELL_KEY)
        .agg(
            *stock_counts(baseline_year),
            count_addresses(is_new(baseline_year) & col("was_there")).alias("reissued"),
        )
    )
    corrections = {
        "corrected_difference": col("difference") - col("reissued"),
        "corrected_percent": growth_percent(
            col("count_baseline") + col("reissued"), col("count_current")
        ),
    }
    corrected = (
        with_growth(counts)
        .filter(exceeds_growth_threshold(levels))
        .withColumns(corrections)
    )
    return corrected.withColumn(
        "still_growth", exceeds_growth_threshold(levels, "corrected_difference")
    )


def find_renamed_localities(
    addresses: DataFrame,
    history: DataFrame,
    min_addresses: int = 20,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Find localities where most addresses were created on a single day after the baseline year.

    ``addresses`` must have day-level dates. ``former_name`` is the most frequent locality name among the addresses
    that were retired on that day at exactly the same positions.
    """
    is_recent = col("year_added") > baseline_year
    site_day_key = ["date_created", *POSITION_COLUMNS]
    creations = materialize(
        addresses.filter(col("locality_pid").isNotNull())
        .groupBy(
            "locality_pid",
            *(when(is_recent, col(name)).alias(name) for name in site_day_key),
        )
        .agg(count_addresses().alias("created"))
    )
    candidates = materialize(
        creations.groupBy("locality_pid", "date_created")
        .agg(F.sum("created").alias("created"))
        .groupBy("locality_pid")
        .agg(
            F.sum("created").alias("addresses"),
            weighted_mode("date_created", "created").alias("peak_date"),
            F.max(when(col("date_created").isNotNull(), col("created"))).alias(
                "peak_addresses"
            ),
        )
        .filter(
            (col("addresses") >= min_addresses)
            & (2 * col("peak_addresses") > col("addresses"))
        )
    )
    peak_dates = candidates.select(
        "locality_pid", col("peak_date").alias("date_created")
    )
    retirements = history.groupBy(
        col("date_retired").alias("date_created"), *POSITION_COLUMNS, "locality_name"
    ).agg(count_distinct("gnaf_pid").alias("retired"))
    former_names = (
        skew_join(
            skew_join(creations, peak_dates, peak_dates.columns),
            retirements,
            site_day_key,
        )
        .groupBy("locality_pid", "locality_name")
        .agg(F.sum("retired").alias("retired"))
        .groupBy("locality_pid")
        .agg(weighted_mode("locality_name", "retired").alias("former_name"))
    )
    return candidates.join(former_names, "locality_pid", "left")


def _prepare_for_matching(addresses: DataFrame) -> DataFrame:
    """Filter out addresses that cannot be matched and select the columns used for comparison."""
    valid_addresses = addresses.filter(
        has_valid_coordinates()
        & col("date_created").isNotNull()
        & (trim("address") != "")
    )
    optional_columns = [
        name for name in ("gid", "date_retired") if name in addresses.columns
    ]
    text = normalise_text("address").alias("text")
    return project(valid_addresses).select(
        "gnaf_pid", text, "easting", "northing", "date_created", *optional_columns
    )


def _find_best_matches(
    addresses: DataFrame, history: DataFrame, rule: MatchRule
) -> DataFrame:
    """Find the best match for each address among the retired addresses in its space-time bucket.

    Pairwise comparison is quadratic in a bucket that is hot on both sides. Such buckets are first joined on text,
    at edit distance 0, then 1, and so on, until few enough unmatched addresses remain to compare pairwise.
    Retired addresses with identical text are accepted or pruned a whole grid square at a time.
    """
    bucket_columns = _bucket_columns(
        col("easting"), col("northing"), unix_date("date_created"), rule
    )
    unmatched = addresses.drop("date_retired").withColumns(
        dict(zip(_BUCKET_KEY, bucket_columns))
    )
    retired = _explode_to_candidate_buckets(
        materialize(_deduplicate_history(history)), rule
    )
    hot_buckets = _find_hot_buckets(retired, rule.crowd)
    matches = []
    num_partitions = get_target_task_count(addresses.sparkSession)
    for edit_distance in range(rule.max_edits + 1):
        if hot_buckets is not None:
            unmatched = materialize(unmatched)
            hot_buckets = _find_hot_buckets(
                semi_join(unmatched, hot_buckets, _BUCKET_KEY), rule.crowd // 10
            )
        if hot_buckets is None:
            matches.append(_match_by_bucket(unmatched, retired, rule))
            break
        matches.append(
            _match_by_bucket(
                skew_join(unmatched, hot_buckets, _BUCKET_KEY, "left_anti"),
                retired,
                rule,
            )
        )
        unmatched, retired = (
            semi_join(df, hot_buckets, _BUCKET_KEY).repartition(num_partitions)
            for df in (unmatched, retired)
        )
        matches.append(
            materialize(
                _match_by_text(
                    unmatched, retired, replace(rule, max_edits=edit_distance)
                )
            )
        )
        unmatched = _exclude_matched(unmatched, matches[-1])
    return reduce(DataFrame.unionByName, matches)


def _find_hot_buckets(addresses: DataFrame, threshold: int) -> DataFrame | None:
    buckets, metrics = materialize_with_metrics(
        addresses.groupBy(*_BUCKET_KEY).count().filter(col("count") > threshold)
    )
    return buckets if metrics["rows"] else None


def _exclude_matched(addresses: DataFrame, matched: DataFrame) -> DataFrame:
    """Drop matched addresses. The struct key makes the anti join null-safe, as retired ones have a null ``gid``."""
    join_key = struct(*_ADDRESS_KEY).alias("identity")
    unmatched = skew_join(
        addresses.select("*", join_key),
        matched.select(join_key),
        ["identity"],
        "left_anti",
    )
    return unmatched.drop("identity")


def _deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep the two smallest ids among retired addresses that match the same successors.

    Only the smallest id can be the best match, unless the successor has that same id, which requires the second.
    """
    last_day_too_early = greatest("date_created", date_sub("date_retired", 1)).alias(
        "last_day_too_early"
    )
    versions = (
        history.filter(col("date_retired").isNotNull())
        .distinct()
        .select("*", last_day_too_early)
    )
    dedup_key = ["text", "easting", "northing", "date_retired", "last_day_too_early"]
    return top_n_per_group(versions, dedup_key, ["gnaf_pid"], 2, "rank").select(
        struct(*versions.columns).alias("old")
    )


def _bucket_columns(
    easting: Column, northing: Column, day: Column, rule: MatchRule
) -> tuple[Column, Column, Column]:
    bucket_size_m = max(3 * rule.max_distance_m, 1)
    return (
        floor(easting / bucket_size_m),
        floor(northing / bucket_size_m),
        floor(day / (rule.max_days + 1)),
    )


def _explode_to_candidate_buckets(retired: DataFrame, rule: MatchRule) -> DataFrame:
    """Replicate each retired address to the space-time buckets (at most eight) that can contain a successor."""
    easting = col("old.easting")
    northing = col("old.northing")
    day = unix_date("old.date_retired")
    radius_m = rule.max_distance_m + 0.001
    lower_bounds = _bucket_columns(easting - radius_m, northing - radius_m, day, rule)
    upper_bounds = _bucket_columns(
        easting + radius_m, northing + radius_m, day + rule.max_days, rule
    )
    for axis, lower, upper in zip(_BUCKET_KEY, lower_bounds, upper_bounds):
        retired = retired.withColumn(axis, explode(sequence(lower, upper)))
    return retired


def _match_by_bucket(
    addresses: DataFrame, retired: DataFrame, rule: MatchRule
) -> DataFrame:
    edit_distance = levenshtein("text", "old.text", rule.max_edits)
    pairs = skew_join(addresses, retired, _BUCKET_KEY).filter(
        _dates_match(rule) & _is_nearby_with_different_pid(rule) & (edit_distance >= 0)
    )
    return _select_best_candidate(
        pairs.withColumn("best", _candidate_struct(edit_distance))
    )


def _match_by_text(
    addresses: DataFrame, retired: DataFrame, rule: MatchRule
) -> DataFrame:
    """Match addresses to retired ones with similar text, using branch and bound over successively smaller squares.

    Each square groups retired addresses with the same pair of dates and is represented by its smallest id. If the
    representative matches an address, no other candidate in the square can outrank it. A square is subdivided only
    if its representative does not match, it is within the address's search radius, and no better match is known.
    """
    group_key = [*_BUCKET_KEY, "old_text"]
    retired = materialize(retired.withColumn("old_text", col("old.text")))
    frontier = skew_join(
        addresses,
        _find_similar_texts(addresses, retired, rule.max_edits),
        [*_BUCKET_KEY, "text"],
    )
    frontier = frontier.withColumns({"parent": lit(0), "best": lit(None)})
    state_columns = [*_ADDRESS_KEY, *group_key, "easting", "northing", "edits", "best"]
    candidate = _candidate_struct(col("edits"))
    parent_key = lit(0)
    matches = []
    axis_distances = [
        expr(f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)") for axis in _AXES
    ]
    is_within_radius = (
        axis_distances[0] * axis_distances[0] + axis_distances[1] * axis_distances[1]
        <= rule.max_distance_m**2
    )
    for side_m in (*_SQUARE_SIDES, None):
        grid_indexes = (floor(col("old")[axis] / side_m).alias(axis) for axis in _AXES)
        square_key = (
            struct("old.date_retired", "old.last_day_too_early", *grid_indexes)
            if side_m
            else col("old")
        )
        squares = retired.groupBy(
            *group_key, parent_key.alias("parent"), square_key.alias("square")
        ).agg(
            min_by("old", struct("old.gnaf_pid", "old.date_created")).alias("old"),
            *(
                agg_fn(col("old")[axis]).alias(f"{agg_fn.__name__}_{axis}")
                for axis in _AXES
                for agg_fn in (F.min, F.max)
            ),
        )
        pairs = skew_join(frontier, squares, [*group_key, "parent"]).filter(
            _dates_match(rule) & is_within_radius
        )
        iteration_best = F.min(
            when(_is_nearby_with_different_pid(rule), candidate)
        ).over(Window.partitionBy(*_ADDRESS_KEY))
        pairs = pairs.withColumn("best", least("best", iteration_best)).filter(
            isnull("best") | (candidate <= col("best"))
        )
        pairs = pairs.select(
            *state_columns,
            col("square").alias("parent"),
            (~_is_nearby_with_different_pid(rule)).alias("is_open"),
        )
        pairs, metrics = materialize_with_metrics(pairs, open=count_if("is_open"))
        matches.append(pairs.filter("NOT is_open").select(*_ADDRESS_KEY, "best"))
        if not metrics["open"]:
            break
        frontier = pairs.filter("is_open")
        parent_key = square_key
    return _select_best_candidate(reduce(DataFrame.union, matches))


def _find_similar_texts(
    addresses: DataFrame, retired: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct similar (``text``, ``old_text``) pairs per bucket, computing ``edits`` once for each pair."""

    def explode_deletion_keys(df: DataFrame, text_column: str) -> DataFrame:
        texts = (
            df.select(*_BUCKET_KEY, text_column)
            .distinct()
            .repartition(get_target_task_count(df.sparkSession))
        )
        # A row can explode into hundreds of keys. Spark's size estimate misses that, so prevent a broadcast join.
        return texts.withColumn(
            "key", explode(deletion_keys(col(text_column), max_edits))
        ).hint("merge")

    current_keys = explode_deletion_keys(addresses, "text")
    retired_keys = explode_deletion_keys(retired, "old_text")
    pairs = (
        skew_join(current_keys, retired_keys, [*_BUCKET_KEY, "key"])
        .drop("key")
        .distinct()
    )
    return with_columns_evaluated_once(
        pairs, {"edits": levenshtein("text", "old_text", max_edits)}
    ).filter("edits >= 0")


def _dates_match(rule: MatchRule) -> Column:
    is_older = col("old.date_created") < col("date_created")
    return is_older & datediff("date_created", "old.date_retired").between(
        0, rule.max_days
    )


def _is_nearby_with_different_pid(rule: MatchRule) -> Column:
    is_near = (
        squared_distance(col("old.easting"), col("old.northing"))
        <= rule.max_distance_m**2
    )
    return is_near & (col("old.gnaf_pid") != col("gnaf_pid"))


def _candidate_struct(edit_distance: Column) -> Column:
    retired_pid = col("old.gnaf_pid")
    earlier_date = col("old.date_created")
    return struct(
        edit_distance.alias("edits"),
        retired_pid.alias("retired_pid"),
        earlier_date.alias("earlier_date"),
    )


def _select_best_candidate(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy(*_ADDRESS_KEY)
        .agg(F.min("best").alias("best"))
        .select(*_ADDRESS_KEY, "best.*")
    )
