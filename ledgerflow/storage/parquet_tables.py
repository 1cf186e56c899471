"""Plain Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.storage.folders import escape_glob_path


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads the written data."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))
