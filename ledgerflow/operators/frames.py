"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, explode, inline, isnull, lit, xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def reindex_by_values(df: DataFrame, key: str, values: Column) -> DataFrame:
    """Return one row per element of the constant array `values`: its match in `df`, or nulls if unmatched."""
    return (
        df.sparkSession.range(1)
        .select(explode(values).alias(key))
        .join(df, key, "left")
    )


def fingerprint(*columns: str) -> Column:
    """Return an aggregate for an order-independent fingerprint: two sums of 64-bit row hashes."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [part for column in columns for part in (isnull(column), column)]
    sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    )
    return concat_ws("/", *(total.cast("string") for total in sums))


def fingerprint_tables(*dfs: DataFrame) -> str:
    """Return a short fingerprint that changes whenever the rows of any input DataFrame change."""
    fingerprints = (
        df.agg(lit(index), fingerprint(*df.columns)) for index, df in enumerate(dfs)
    )
    return ";".join(
        digest
        for _, digest in sorted(reduce(lambda a, b: a.union(b), fingerprints).collect())
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, ahead of expensive parsing.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
