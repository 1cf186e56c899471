"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerflow.storage.folders import TemporaryFolder, escape_glob_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="ledgerflow-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create an empty folder that is deleted when its `with` block or the application exits."""
    return TemporaryFolder(
        spark, f"{get_shared_folder(spark)}/ledgerflow/{prefix}-{uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Return the checkpointed DataFrame and the value of `aggregate` computed over it."""
    # An `Observation` would save this pass, but in Spark 4.1 using one makes the session
    # unserializable, which breaks every MLlib model that has a training summary.
    rows = checkpoint(rows)
    return rows, rows.agg(aggregate).collect()[0][0]


def stage(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize like `checkpoint`, but as Parquet, for large tables that benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{scratch or create_scratch_folder(spark, 'stage').location}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))
