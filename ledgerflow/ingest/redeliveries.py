"""Detect near-duplicate files that were redelivered under a different name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerflow.functions.csv_fields import is_blank
from ledgerflow.operators.joins import Lookup
from ledgerflow.operators.minhash import find_similar_sets


def near_duplicate_files(lines: DataFrame, min_similarity: float = 0.52) -> DataFrame:
    """Return pairs of files that share most of their data lines, ignoring file names and headers.

    `similarity` estimates the Jaccard similarity of the two sets of lines. The default threshold is
    several standard errors from both 0.6 (a redelivery) and 0.4 (not a redelivery).
    """
    lines = lines.where(~is_blank(col("line")))
    headers = lines.groupBy("file_path").agg(F.min("line_no").alias("header_line_no"))
    lines = Lookup.of(headers, "file_path").join(lines)
    content = lines.where(col("line_no") > col("header_line_no")).select(
        "file_path", "line"
    )
    return find_similar_sets(content, min_similarity).toDF(
        "file_a", "file_b", "similarity"
    )
