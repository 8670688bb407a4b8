"""Parse raw map requests into views: a normalised bounding box, a zoom, and the matching level and precision."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from hexgrowth.functions.boxes import BOX_COLUMNS, is_finite, normalise_box
from hexgrowth.functions.levels import level_attribute
from hexgrowth.functions.zoom import clamp_zoom, decimals_for_zoom, level_for_zoom
from hexgrowth.grid import STANDARD, Ladder
from hexgrowth.operators.relational import with_columns_evaluated_once

# The endpoint that the map fetches cells from, and the query parameter for each view column.
DATA_PATH = "/get-data"
QUERY_PARAMETERS = {
    "west": "ml",
    "south": "mb",
    "east": "mr",
    "north": "mt",
    "zoom": "z",
}

_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"


def viewport_rejection_reason() -> Column:
    """Return the reason a viewport is invalid, or null if it is valid."""
    has_valid_bounds = coalesce(reduce(and_, map(is_finite, BOX_COLUMNS)), lit(False))
    return when(~has_valid_bounds, "bad_bounds").when(col("zoom").isNull(), "no_zoom")


def with_zoom_settings(
    requests: DataFrame, levels: Ladder = STANDARD, clamp: bool = True
) -> DataFrame:
    """Add the ``level``, ``width_m`` and ``decimals`` for each ``zoom``, optionally clamping it to the map's range."""
    zoom = clamp_zoom(col("zoom")) if clamp else col("zoom")
    settings = {
        "zoom": zoom,
        "level": level_for_zoom(zoom, len(levels)),
        "decimals": decimals_for_zoom(zoom),
    }
    return requests.withColumns(settings).withColumn(
        "width_m", level_attribute(levels, "width_m")
    )


def get_valid_views(
    viewports: DataFrame, levels: Ladder = STANDARD, clamp: bool = True
) -> DataFrame:
    """Filter out invalid viewports and convert the rest to views."""
    normalised = viewports.filter(viewport_rejection_reason().isNull()).withColumns(
        normalise_box(*BOX_COLUMNS)
    )
    return with_zoom_settings(normalised, levels, clamp)


def parse_requests(access_log: DataFrame, levels: Ladder = STANDARD) -> DataFrame:
    """Parse each ``request_url`` into view columns. Malformed URLs never fail the job. Supports streaming input.

    ``status`` is ``ok``, ``invalid`` if a parameter is missing or not a plain number, or ``other`` for any other
    path. The view columns are null unless the status is ``ok``. A repeated parameter takes its first value.
    """
    query_string = f"IF(startswith(request_url, '{DATA_PATH}?'), '&' || substr(request_url, {len(DATA_PATH) + 2}), NULL)"
    raw_params = {
        f"_{name}": f"try_url_decode(regexp_extract(_query, '&{key}=([^&]*)'))"
        for name, key in QUERY_PARAMETERS.items()
    }
    numeric_params = {
        name: f"IF(_{name} RLIKE r'{_DECIMAL_PATTERN}', double(_{name}), NULL)"
        for name in BOX_COLUMNS
    }
    numeric_params["zoom"] = f"IF(_zoom RLIKE r'{_INTEGER_PATTERN}', int(_zoom), NULL)"
    parsed = with_columns_evaluated_once(
        access_log, {"_query": query_string}, raw_params, numeric_params
    )

    is_valid = col("_is_ok")
    is_data_request = substring_index("request_url", "?", 1) == DATA_PATH
    status = when(is_valid, "ok").when(is_data_request, "invalid").otherwise("other")
    view_columns = {
        name: when(is_valid, value)
        for name, value in (normalise_box(*BOX_COLUMNS) | {"zoom": col("zoom")}).items()
    }
    validated = with_columns_evaluated_once(
        parsed,
        {"_is_ok": viewport_rejection_reason().isNull()},
        {"status": status} | view_columns,
    )
    return with_zoom_settings(validated, levels)


def extract_logged_views(access_log: DataFrame, levels: Ladder = STANDARD) -> DataFrame:
    """Return the valid views in an access log with their visitor and request time, deduplicated by ``log_id``."""
    parsed = parse_requests(access_log, levels).filter(col("status") == "ok")
    return parsed.select(
        "log_id", "visitor_id", "requested_at", "zoom", "level", *BOX_COLUMNS
    ).dropDuplicates(["log_id"])
