"""Spark session setup, library configuration and materialization of intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from curbstone.errors import ConfigurationError

BROADCAST_BYTES_KEY = "spark.curbstone.broadcastBytes"
GROUP_ROWS_KEY = "spark.curbstone.groupRows"
REPLAY_ROWS_KEY = "spark.curbstone.replayRows"


def session_builder(app_name: str = "curbstone") -> SparkSession.Builder:
    """Return a session builder with recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Iterative and streaming jobs plan many short queries. These three reduce per-query overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which joins and windows split a skewed key across tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))


def get_max_replay_rows(spark: SparkSession) -> int:
    """Return the maximum number of requests per record that a task replays in a single step."""
    return int(spark.conf.get(REPLAY_ROWS_KEY, "1000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, in bytes, or -1 if auto-broadcast is disabled.

    Spark's own threshold is much lower because it applies to estimates based on compressed files.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder on shared storage"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="curbstone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/curbstone-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to reliable storage, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint`, but also compute the aggregates in `metrics` in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return checkpoint(observed_df), observation.get


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like `checkpoint`, but write to Parquet and read it back, which allows column pruning.

    Iterative self-joins require this. A checkpoint inherits the planner's size estimate, and each
    self-join squares that estimate until computing it stalls the planner.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute the aggregates in `metrics` in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregates to `rows`, to be computed by the first action on the result."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aliased_metrics), observation
