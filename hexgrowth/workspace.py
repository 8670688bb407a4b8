"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hexgrowth.sources.files import ScratchFolder

_scope: ContextVar[str | None] = ContextVar("intermediates", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hexgrowth-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return ScratchFolder(
        spark, _scope.get() or get_checkpoint_dir(spark), label
    ).location


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. DataFrames backed by them must not be used afterwards."""
    scratch_folder = ScratchFolder(spark, get_checkpoint_dir(spark), "run")
    token = _scope.set(scratch_folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_folder.remove()


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_checkpoint_path(df.sparkSession, "result")
        with temporary_results(df.sparkSession):
            result_df = operator(df, *args, **kwargs)
            result_df.write.parquet(path)
        return df.sparkSession.read.schema(result_df.schema).parquet(path)

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to Parquet and read it back.

    This truncates the lineage, lets several steps reuse the result, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and also return the observed aggregates, including the row count as ``rows``."""
    observation = Observation()
    metric_exprs = [
        aggregate.alias(name)
        for name, aggregate in {"rows": count("*"), **aggregates}.items()
    ]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def get_target_task_count(spark: SparkSession) -> int:
    """Return the task count for work that is far more expensive than its input size suggests."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a source that is too small to be split across all cores. Larger sources are not shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    is_small = (
        leaf_nodes.size() == 1
        and 2 * leaf_nodes.head().stats().sizeInBytes() <= num_cores * min_split_bytes
    )
    return df.repartition(num_cores) if is_small else df
