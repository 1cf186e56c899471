"""CSV outputs that round-trip through any standard CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.storage.folders import escape_glob_path


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the table at `path`. Row order is preserved across part files sorted by name.

    Every part file has a header, and an empty table produces one header-only file. Whitespace is
    preserved and quotes are doubled, whereas Spark's defaults trim whitespace and backslash-escape quotes.
    """
    rows.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by `write_csv`, as strings if no schema is given. Empty strings become null."""
    reader = spark.read.options(header=True, escape='"', lineSep="\n", multiLine=True)
    return reader.csv(escape_glob_path(path), schema)
