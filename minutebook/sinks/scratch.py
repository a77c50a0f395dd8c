"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import os
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "MINUTEBOOK_LOCAL_SCRATCH"
# Snappy, the default codec, cannot compress the random IDs that make up most of a run or step.
ZSTD_OPTIONS = {"compression": "zstd"}


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory, grouped by application for cleanup.

    The directory must be configured on a cluster. Local mode falls back to the
    ``MINUTEBOOK_LOCAL_SCRATCH`` environment variable, then to the Spark warehouse directory.
    """
    context = spark.sparkContext
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if not scratch_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        scratch_dir = os.getenv(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{scratch_dir.rstrip('/')}/minutebook-{context.applicationId}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to scratch storage with the given Parquet ``options`` and read them back.

    This truncates lineage like ``checkpoint()``. It also enables column pruning for downstream
    reads and gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_cols)), observation.get
