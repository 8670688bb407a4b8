"""Builders for small test address registers. All addresses, requests and invalid values are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hexgrowth.sources.register import SCHEMAS

START_TIME = datetime(2018, 3, 1, tzinfo=UTC)
OLD, NEW = date(2010, 6, 1), date(2015, 6, 1)

# A position inside the 0.3 km cell 1146004-4191794, and one a few cells away from it.
HOME_COORDS = {"longitude": 144.9592, "latitude": -37.811}
AWAY_COORDS = {"longitude": 144.99, "latitude": -37.83}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,8)": pa.decimal128(10, 8),
    "decimal(11,8)": pa.decimal128(11, 8),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    """Build an Arrow table from row dicts, filling missing columns with null."""

    def coerce_value(value, kind: str):
        return (
            Decimal(f"{value:.8f}")
            if value is not None and kind.startswith("decimal")
            else value
        )

    arrays = (
        pa.array(
            [coerce_value(row.get(name), kind) for row in rows], _ARROW_TYPES[kind]
        )
        for name, kind in columns.items()
    )
    return pa.table(dict(zip(columns, arrays)))


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string such as ``"x int, y int"``."""
    columns = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(
        make_arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    )


def make_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(SCHEMAS[table], rows))


def write_release(output_dir: Path, **tables: list[dict]) -> str:
    """Write every table of a release as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_address_tables(addresses: list[dict]) -> dict[str, list[dict]]:
    """Build the principal and detail tables from addresses with coordinates and ``date_created``. IDs are A0, A1, ..."""
    principals = [
        {"gid": n, "gnaf_pid": f"A{n}", "alias_principal": "P", **row}
        for n, row in enumerate(addresses)
    ]
    return {
        "address_principals": principals,
        "address_detail": [
            {**row, "address_detail_pid": row["gnaf_pid"]} for row in principals
        ],
    }


def make_change_event(
    change_id: int, kind: str | None, pid: str | None, minute: int | None, **attributes
) -> dict:
    changed_at = None if minute is None else START_TIME + timedelta(minutes=minute)
    received_at = START_TIME + timedelta(hours=change_id)
    return {
        "change_id": change_id,
        "change_type": kind,
        "gnaf_pid": pid,
        "changed_at": changed_at,
        "received_at": received_at,
        **attributes,
    }


def make_request(
    log_id: int,
    minute: float | None,
    visitor: int | None = 1,
    zoom: int = 13,
    delay: float = 0,
    **overrides,
) -> dict:
    """Build a request log row for the area around ``HOME_COORDS``, sent at ``minute`` and received ``delay`` minutes later."""
    return {
        "log_id": log_id,
        "visitor_id": visitor,
        "requested_at": (
            None if minute is None else START_TIME + timedelta(minutes=minute)
        ),
        "received_at": START_TIME + timedelta(minutes=(minute or 0) + delay),
        "request_url": f"/get-data?ml=144.95&mb=-37.82&mr=144.97&mt=-37.80&z={zoom}",
        **overrides,
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build the tables for a town of a few hundred addresses, covering every kind of edge case the schemas allow."""
    rng = random.Random(7)
    tables = make_address_tables(
        _make_town_addresses(rng) + _make_edge_case_addresses()
    )
    principals = tables["address_principals"]
    details = tables["address_detail"]
    principals += [
        {**principals[0], **AWAY_COORDS, "gid": 5000},
        {**principals[1], "gid": 5001},
        {**principals[2], "gid": -3, "gnaf_pid": "NO DATE ROW"},
    ]
    details += [
        details[1],
        details[1],
        {**details[3], "date_created": date(1900, 1, 1)},
        {**details[4], "date_created": None},
    ]
    details += [
        {"address_detail_pid": pid, "date_created": NEW}
        for pid in ("a5", "A6 ", "NO POINT")
    ]
    return tables | {
        "address_aliases": _make_aliases(),
        "address_history": _make_history(principals),
        "address_changes": _make_change_events(rng, principals),
        "address_lookups": _make_lookups(),
        "address_reviews": _make_reviews(rng),
        "viewports": _make_viewports(rng),
        "request_log": _make_request_log(rng),
        "watched_cells": _make_watched_cells(),
        "survey_points": _make_survey_points(),
        "places": [
            {"place_id": 2, "place_name": "Twin", **HOME_COORDS},
            {"place_id": 1, "place_name": "Home", **HOME_COORDS},
            {"place_id": 3, "place_name": "Away", **AWAY_COORDS},
            {"place_id": 4, "place_name": "Nowhere", "longitude": 500, "latitude": 0},
        ],
    }


def _make_town_addresses(rng: random.Random) -> list[dict]:
    houses = [
        {
            "address": f"{n} ELM STREET",
            "street_locality_pid": f"S{n % 17}",
            "locality_pid": rng.choice(["L1", "L1", "L2", None]),
            "locality_name": (
                "WYNDARROW"
                if n % 3 == 0
                else rng.choice(["Wyndarrow", "ÉTANG", "ZED", None])
            ),
            "state_code": rng.choice(["AAA", "BBB", None]),
            "longitude": rng.gauss(HOME_COORDS["longitude"], 0.006),
            "latitude": rng.gauss(HOME_COORDS["latitude"], 0.005),
            "date_created": date(rng.randint(2007, 2018), rng.randint(1, 12), 1),
        }
        for n in range(400)
    ]
    apartment_building = {
        **AWAY_COORDS,
        "locality_pid": "RENAMED",
        "locality_name": "NEWNAME",
        "date_created": NEW,
    }
    return houses + [
        {**apartment_building, "address": f"UNIT {n}, 1 HIGH ROAD"} for n in range(30)
    ]


def _make_edge_case_addresses() -> list[dict]:
    defaults = {
        **HOME_COORDS,
        "locality_pid": "L1",
        "locality_name": "WYNDARROW",
        "date_created": NEW,
    }
    positions = [
        (None, None),
        (144.9, None),
        (None, 95),
        (181, -37),
        (144, -90.5),
        (0, 0),
        (144.96, 37.81),
        (-60, 10),
        (150.4, -32.64),
    ]
    edge_cases = [
        {"longitude": lon, "latitude": lat}
        for lon, lat in positions * 2 + [(180, 90), (-180, -90)]
    ]
    texts = (
        None,
        "",
        "  ",
        "7 Große  straße ",
        "7 GROSSE STRASSE",
        '"A"|B\\\n\tC',
        "😀 1",
        "￮ 1",
    )
    edge_cases += [{"address": text} for text in texts]
    edge_cases += [
        {"date_created": day}
        for day in (None, date(2012, 12, 31), date(2013, 1, 1), date(2099, 12, 31))
    ]
    edge_cases += [{"gnaf_pid": "AN ID THAT IS FAR TOO LONG"}, {"alias_principal": ""}]
    return [defaults | overrides for overrides in edge_cases]


def _make_aliases() -> list[dict]:
    edges = [(f"B{n}", f"B{n + 1}") for n in range(20)] + [
        ("B20", "A0"),
        ("B20", "A9"),
        ("B20", None),
        ("A0", "C1"),
    ]
    edges += [
        ("C1", "C2"),
        ("C2", "C1"),
        ("C3", "C1"),
        ("SELF", "SELF"),
        ("D1", None),
        ("D2", "D1"),
        ("D3", "a0"),
        ("E", "A430"),
    ]
    return [
        {
            "gnaf_pid": pid,
            "principal_pid": target,
            "alias_principal": "A",
            **HOME_COORDS,
        }
        for pid, target in edges + edges[:2]
    ]


def _make_rows_with_ids(table: str, rows: list[tuple]) -> list[dict]:
    """Convert tuples to row dicts for ``table``, prepending a sequential ID as the first column."""
    return [dict(zip(SCHEMAS[table], (n, *row))) for n, row in enumerate(rows)]


def _make_lookups() -> list[dict]:
    by_id = [
        ("A0",),
        ("A0",),
        ("a0",),
        ("B1", "X", "Y"),
        ("?", "3 ELM STREET", "WYNDARROW"),
    ]
    by_text = [
        (None, text, "WYNDARROW") for text in ("3 ELM STREET", "3 elm street", "")
    ]
    return _make_rows_with_ids(
        "address_lookups", [*by_id, *by_text, (None, "3 ELM STREET"), ()]
    )


def _make_reviews(rng: random.Random) -> list[dict]:
    review_dates = [date(2018, 4, 30), date(2018, 5, 1), None]
    outcomes = [True, True, False, None]
    return _make_rows_with_ids(
        "address_reviews",
        [
            (f"A{n % 70}", rng.choice(review_dates), rng.choice(outcomes))
            for n in range(120)
        ],
    )


def _make_watched_cells() -> list[dict]:
    cell_ids = [
        "01146004-04191794",
        " 1146004-4191794",
        "1146004-4191794\n",
        "+1146004-4191794",
        "1146005-4191794",
    ]
    cell_ids += [None, "", "123456", "１-２", "2147483648-1", "1-2147483649"]
    cell_ids += ["-3906146-5549514", "2147483554-5549514", "-2147483648-2147483648"]
    level_cases = [(level, "1146004-4191794") for level in (0, 0, 1, 10, -1, None)] + [
        (9, "1047454-4152783")
    ]
    return _make_rows_with_ids(
        "watched_cells", level_cases + [(0, cell_id) for cell_id in cell_ids]
    )


def _make_survey_points() -> list[dict]:
    points = [
        (-3906146 + 37.5 * dx, -5549514 + 65.0 * dy)
        for dx in range(-7, 8)
        for dy in range(-4, 5)
    ]
    points += [
        (value, -3e6)
        for value in (None, float("nan"), float("inf"), -1e300, 1e9, 1e9 + 1, 0.0)
    ]
    points += [
        (0.0, value)
        for value in (None, float("nan"), float("-inf"), -1e9, -15452159.0, -2.5e7)
    ]
    return _make_rows_with_ids("survey_points", points)


def _make_history(principals: list[dict]) -> list[dict]:
    rows = []
    for n, principal in enumerate(principals[:40]):
        successor = principal
        for version in range(n % 7):
            date_retired = successor["date_created"] - timedelta(
                days=(0, 31, 5, 32, -1)[n % 5]
            )
            successor = {
                **successor,
                "gnaf_pid": f"H{n}.{version}",
                "address": successor["address"].lower() + "é" * (n % 4),
                "latitude": successor["latitude"] + (0, 0.00017, 0.00019)[n % 3],
                "date_retired": date_retired,
                "date_created": date_retired - timedelta(days=400),
            }
            rows.append(successor)
    old_locality = {
        "locality_name": "OLDNAME",
        "date_created": OLD,
        "date_retired": NEW,
    }
    rows += [
        {**principal, **old_locality, "gnaf_pid": f"T{n}"}
        for n, principal in enumerate(principals[400:425])
    ]
    rows += [
        {**principals[429], **old_locality},
        {**rows[0], "gnaf_pid": "G1", "date_retired": None},
        {"gnaf_pid": "G2"},
    ]
    return rows + rows[::9]


def _make_change_events(rng: random.Random, principals: list[dict]) -> list[dict]:
    rows = []
    for n in range(240):
        attributes = {
            "date_created": rng.choice(principals)["date_created"]
        } | rng.choice([HOME_COORDS, AWAY_COORDS, {}, rng.choice(principals)])
        pid = rng.choice(
            [
                f"A{rng.randrange(440)}",
                f"A{rng.randrange(4)}",
                f"N{rng.randrange(40)}",
                None if n % 9 == 0 else "N0",
            ]
        )
        change_type = rng.choice(["I", "I", "I", "U", "D", "D", "i", None])
        rows.append(
            attributes
            | make_change_event(
                n, change_type, pid, None if n % 31 == 0 else 20 * rng.randrange(12)
            )
        )
    return rows + rows[::7]


def _make_viewports(rng: random.Random) -> list[dict]:
    bboxes = []
    for _ in range(60):
        lon = rng.gauss(HOME_COORDS["longitude"], 0.005)
        lat = rng.gauss(HOME_COORDS["latitude"], 0.005)
        bboxes.append(
            (
                lon,
                lat,
                lon + rng.choice([0, 1e-4, 0.004, -0.02]),
                lat + rng.choice([0, 1e-4, -0.004, 0.02]),
            )
        )
    bboxes += [
        (-1e308, -1e308, 1e308, 1e308),
        (-900.0, -85.0, 900.0, 85.0),
        (-0.001, -0.0, 0.0, 0.001),
        (144.99, -37.83) * 2,
    ] * 3
    bboxes += [
        (value, -38.0, 145.0, -37.0) for value in (None, float("nan"), float("-inf"))
    ] + [(200.0, 0.0, 300.0, 1.0)]
    zooms = (13, 15, 12, 13, 11, 40, 10, -3, 13, None, 14)
    themes = ("percent", "difference", "Difference", None)
    return [
        {
            "request_id": n,
            **dict(zip(("west", "south", "east", "north"), bbox)),
            "zoom": zooms[n % 11],
            "theme": themes[n % 4],
        }
        for n, bbox in enumerate(bboxes)
    ]


def _make_request_log(rng: random.Random) -> list[dict]:
    rows = [
        make_request(
            n,
            10 * rng.randrange(150),
            rng.choice([1, 1, 2, None]),
            rng.randint(9, 17),
            rng.choice([0, 0, 200, 1440, 1441, -9000]),
        )
        for n in range(150)
    ]
    common_params = "mb=-37.82&mr=144.97&mt=-37.8&z=13"
    urls = [
        None,
        "",
        "/get-data",
        "/get-data?",
        f"/get-data/?ml=1&{common_params}",
        f"/get-data?html=1&{common_params}",
        f"/get-data?x=?&ml=1&{common_params}",
    ]
    urls += [
        f"/get-data?ml={value}&{common_params}"
        for value in (
            "%31%344.9",
            "1e2",
            "1.",
            ".5",
            "+1",
            "1%0A",
            "%ZZ",
            "9" * 400,
            "&ml=1",
            "-0",
        )
    ]
    urls += [
        f"/get-data?z={value}&ml=145&{common_params}"
        for value in ("-999999999", "1234567890", "1.0", "1);DROP TABLE x;--")
    ]
    rows += [
        make_request(200 + n, n, request_url=url) for n, url in enumerate(urls)
    ] + [make_request(300, None)]
    return rows + rows[::6]
