"""Resolve address aliases to their principal addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, when

from hexgrowth.grid import STANDARD, Level
from hexgrowth.operators.chains import resolve_chains
from hexgrowth.operators.projection import POSITION_COLUMNS
from hexgrowth.operators.relational import semi_join, skew_join
from hexgrowth.operators.tagging import with_hex_pid
from hexgrowth.workspace import keeps_only_its_result, materialize


@keeps_only_its_result
def resolve_aliases(
    aliases: DataFrame, principals: DataFrame, level: Level = STANDARD[0]
) -> DataFrame:
    """Resolve each alias id transitively to a principal address.

    ``status`` is ``resolved``, ``broken`` (a null or dangling reference) or ``cycle``. Resolved aliases include
    the final ``principal_pid``, the number of ``hops`` and the ``hex_pid`` of the principal's row with the lowest
    ``gid``. If an alias references several ids, the smallest is used.
    """
    links = materialize(
        aliases.groupBy("gnaf_pid").agg(F.min("principal_pid").alias("principal_pid"))
    )
    targets = principals.withColumnRenamed("gnaf_pid", "principal_pid")
    principal_positions = (
        semi_join(targets, links, ["principal_pid"])
        .groupBy("principal_pid")
        .agg(*(min_by(axis, "gid").alias(axis) for axis in POSITION_COLUMNS))
    )
    principal_cells = materialize(
        with_hex_pid(principal_positions, level).select("principal_pid", "hex_pid")
    )

    direct_links = skew_join(
        links, principal_cells, ["principal_pid"]
    ).withColumnRenamed("gnaf_pid", "last_alias")
    indirect_links = skew_join(
        links.filter("principal_pid IS NOT NULL"),
        principal_cells,
        ["principal_pid"],
        "left_anti",
    )
    chains = resolve_chains(
        indirect_links.selectExpr("gnaf_pid AS node", "principal_pid AS target")
    )
    chain_ends = skew_join(
        links, chains.withColumn("gnaf_pid", col("node")), ["gnaf_pid"], "left"
    ).selectExpr(
        "gnaf_pid",
        "IF(node IS NULL, gnaf_pid, end) AS last_alias",
        "coalesce(steps, 0) AS steps",
    )
    is_resolved = col("principal_pid").isNotNull()
    return skew_join(chain_ends, direct_links, ["last_alias"], "left").select(
        "gnaf_pid",
        when(is_resolved, "resolved")
        .when(isnull("last_alias"), "cycle")
        .otherwise("broken")
        .alias("status"),
        "principal_pid",
        when(is_resolved, col("steps") + 1).cast("int").alias("hops"),
        "hex_pid",
    )
