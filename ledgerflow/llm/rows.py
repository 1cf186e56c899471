"""Corpus row selection: bounded sampling for model training, and removal of rejected rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    log2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerflow.llm.texts import text_hash
from ledgerflow.operators.joins import Lookup

ROW_KEY = ("doc_id", "text_hash")
_LEVELS_PER_DOUBLING = 16


def bounded_sample(
    df: DataFrame, class_col: str, limit: int, sample_key: Column
) -> DataFrame:
    """Sample at most `limit` rows per non-null value of `class_col`, taking the lowest `sample_key` hashes.

    Smaller classes are kept in full. For a larger class, a histogram of the hashes gives the highest
    cutoff within the limit, so the sample falls a few percent short of it. Input rows are not shuffled.
    `class_size` is the size of the class before sampling.
    """
    hash_value = shiftrightunsigned(xxhash64(sample_key), 1) + 1.0
    df = df.withColumn("_level", floor(log2(hash_value) * _LEVELS_PER_DOUBLING))
    running_count = F.sum("count").over(Window.partitionBy(class_col).orderBy("_level"))
    bins = (
        df.groupBy(class_col, "_level")
        .count()
        .withColumn("_cut", when(running_count <= limit, col("_level")))
    )
    cutoffs = bins.groupBy(class_col).agg(
        F.sum("count").alias("class_size"), F.max("_cut").alias("_cut")
    )
    return (
        Lookup.of(cutoffs, class_col)
        .join(df)
        .where(col("_level") <= col("_cut"))
        .drop("_level", "_cut")
    )


def population_weights(sample: pa.Table, class_col: str) -> np.ndarray:
    """Return weights with mean 1 that restore the population class proportions of a `bounded_sample`."""
    _, class_indices, counts = np.unique(
        sample[class_col].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = sample["class_size"].to_numpy() / counts[class_indices]
    return weights * len(weights) / max(weights.sum(), 1)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and nest the original columns in the struct `row` to avoid name collisions."""
    return docs.select("doc_id", text_hash(), struct("*").alias("row"))


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected` on `ROW_KEY`, preserving all columns of `docs`."""
    rejected_keys = Lookup.of(rejected.select(*ROW_KEY), *ROW_KEY)
    return rejected_keys.join(with_row_key(docs), "anti", null_safe=True).select(
        "row.*"
    )
