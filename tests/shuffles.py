"""Test helpers for measuring an operator's shuffle volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexgrowth import STANDARD
from hexgrowth.operators.cells import generate_lattice, with_polygon
from hexgrowth.workspace import materialize


def create_non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Create a session with AQE and automatic broadcast joins disabled, so plans are static and mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def measure_shuffle(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute ``df`` and sum ``metric`` over its shuffle exchanges. Requires a ``create_non_adaptive_session`` session."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        nodes += (node.children().apply(n) for n in range(node.children().size()))
    return total


def make_city_cells_df(spark: SparkSession) -> DataFrame:
    """Return every 0.3 km cell of an area spanning several blocks, with synthetic growth values."""
    cells_df = generate_lattice(
        spark, STANDARD[0], (1_140_000, 1_152_000), (-4_197_000, -4_186_000)
    )
    return materialize(
        with_polygon(
            cells_df.selectExpr("0 AS level", "*", "2L AS difference", "50L AS percent")
        )
    )
