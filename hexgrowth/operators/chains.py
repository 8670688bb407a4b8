"""Resolve chains of links to their terminal nodes by pointer jumping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from hexgrowth.operators.relational import skew_join
from hexgrowth.workspace import materialize, materialize_with_metrics

_JUMPS_PER_PASS = 3


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``links``, which map each ``node`` to one ``target``, to a terminal node with no outgoing link.

    Returns each ``node`` with its terminal node as ``end`` and the path length as ``steps``; both are null if
    the chain leads into a cycle. Pointer jumping makes the number of passes logarithmic in the length of the
    longest chain. Only unresolved nodes are materialized again in each pass.
    """
    pending = materialize(
        links.selectExpr("node", "target", "1L AS steps", "false AS arrived")
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        all_pointers = reduce(DataFrame.unionByName, resolved_dfs, pending)
        for _ in range(_JUMPS_PER_PASS):
            pending = _jump_pointers(pending, all_pointers)
        pass_result, metrics = materialize_with_metrics(
            pending, arrived=count_if("arrived")
        )
        resolved_dfs.append(pass_result.filter("arrived"))
        pending = pass_result.filter("NOT arrived")
        # Any acyclic chain has a suffix short enough to resolve in this pass, so if none resolved, only cycles remain.
        if metrics["arrived"] in (0, metrics["rows"]):
            break
    return reduce(DataFrame.unionByName, resolved_dfs[:-1], pass_result).selectExpr(
        "node", "IF(arrived, target, NULL) AS end", "IF(arrived, steps, NULL) AS steps"
    )


def _jump_pointers(pending: DataFrame, all_pointers: DataFrame) -> DataFrame:
    next_hops = all_pointers.selectExpr(
        "node AS target",
        "target AS beyond",
        "steps AS further",
        "arrived AS ends_there",
    )
    return skew_join(pending, next_hops, ["target"], "left").selectExpr(
        "node",
        "coalesce(beyond, target) AS target",
        "steps + coalesce(further, 0) AS steps",
        "coalesce(ends_there, true) AS arrived",
    )
