"""Skew-tolerant joins for data in which a single key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerflow.session import get_shuffle_partitions
from ledgerflow.storage.scratch import checkpoint, checkpoint_and_aggregate

BROADCAST_SETTING = "spark.ledgerflow.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
_SKEW_SAMPLE_FRACTION = 0.02
# Split hot keys into shares smaller than a partition, so that hash collisions cause little imbalance.
_SHARES_PER_PARTITION = 16
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_ROW_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that chooses its join strategy by size.

    It is broadcast if its size is within `spark.ledgerflow.broadcastBytes`, which avoids shuffling
    the fact table. Larger tables fall back to `salted_join`.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Lookup:
        return cls.of_stored(checkpoint(df), *keys)

    @classmethod
    def of_stored(cls, df: DataFrame, *keys: str) -> Lookup:
        """Create a lookup from a DataFrame read directly from storage, which needs no checkpoint."""
        row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
        total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
        return cls(df, keys, total_bytes <= _get_broadcast_threshold(df))

    def where(self, condition: Column) -> Lookup:
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> Lookup:
        """Select the join keys and `columns`, which must be existing columns or values of similar size.

        A table that was too large to broadcast is measured again, as it may now fit.
        """
        df = self.rows.select(*self.keys, *columns)
        return (
            replace(self, rows=df)
            if self.fits_broadcast
            else Lookup.of_stored(df, *self.keys)
        )

    def join(
        self, facts: DataFrame, how: str = "inner", null_safe: bool = False
    ) -> DataFrame:
        """Join `facts` to this table; `how` is inner, left, semi or anti."""
        if self.fits_broadcast:
            return join_on(facts, broadcast(self.rows), self.keys, how, null_safe)
        return salted_join(facts, self.rows, self.keys, how, null_safe)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this table's keys with a null-safe semi join. Skew handling is left to Spark.

        If the keys are too large to broadcast, a Bloom filter drops most unmatched rows before the shuffle.
        """
        keys_df = self.rows.select(*self.keys)
        if self.fits_broadcast:
            return join_on(df, broadcast(keys_df), self.keys, "semi", True)
        # The Bloom filter needs matching key types: equal values of different types hash differently.
        if df.select(*self.keys).dtypes == keys_df.dtypes:
            n_words, bloom_df = self._bloom_filter
            word_index, mask = _bloom_word_and_mask(self.keys, n_words)
            may_match = (word_index == col("_word")) & (
                mask.bitwiseAND(col("_bits")) == mask
            )
            df = df.join(broadcast(bloom_df), may_match, "semi")
        return join_on(df, keys_df, self.keys, "semi", True)

    @cached_property
    def _bloom_filter(self) -> tuple[int, DataFrame]:
        """The filter's size in 64-bit words, capped by the broadcast threshold, and one row per nonzero word."""
        max_words = _get_broadcast_threshold(self.rows) // _BLOOM_ROW_BYTES
        n_words = max(1, min(self.rows.count() // _BLOOM_KEYS_PER_WORD, max_words))
        word_index, mask = _bloom_word_and_mask(self.keys, n_words)
        return n_words, self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on `keys`, preserving the left side's column order, with optional null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    equal = (
        equal_null if null_safe else lambda key, right_key: col(key) == col(right_key)
    )
    conditions = [equal(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key to spread its fact rows across several tasks.

    Only the hot keys' rows in `lookup_df` are replicated, once per salt value. A fact row's salt is
    derived from a hash of the whole row, which keeps it deterministic across retries; `facts` should
    therefore include a column that distinguishes its rows.
    """
    facts, lookup_df = _add_salt_columns(
        facts, lookup_df, keys, _estimate_hot_keys(facts, keys)
    )
    return join_on(facts, lookup_df, [*keys, "_salt"], how, null_safe).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join, salting each key in proportion to its output row count.

    A key can have few rows on both sides and still produce most of the output, which neither sampling
    nor Spark's skew handling would detect. Both inputs are scanned twice.
    """

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        row_count = count("*").cast("double").alias(count_col)
        return df.groupBy(xxhash64(key).alias("_key_hash")).agg(row_count)

    key_counts = count_by_key(left, "n_left").join(
        count_by_key(right, "n_right"), "_key_hash"
    )
    pair_counts = key_counts.select(
        "_key_hash", (col("n_left") * col("n_right")).alias("count")
    )
    n_partitions = get_shuffle_partitions(left.sparkSession)
    salted_sides = _add_salt_columns(left, right, [key], _select_hot_keys(pair_counts))
    # The inputs are small, so Spark would otherwise coalesce the partitions or broadcast one side.
    left, right = (
        side.repartition(n_partitions, key, "_salt") for side in salted_sides
    )
    return join_on(left, right.hint("merge"), [key, "_salt"], "inner").drop("_salt")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _bloom_word_and_mask(keys: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of the three bits it sets."""
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(*keys, lit(seed)), 64)
        )
        for seed in range(3)
    )
    return pmod(xxhash64(*keys), n_words), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )


def _add_salt_columns(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign one `_salt` to each fact row, and replicate each lookup row for every salt of its key."""

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), xxhash64(*keys) == col("_key_hash"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_tasks")

    row_salt = when(isnotnull("_tasks"), pmod(_row_hash(facts), "_tasks"))
    all_salts = explode(sequence(lit(0), coalesce("_tasks", lit(1)) - 1))
    return add_salt(facts, row_salt.otherwise(0)), add_salt(lookup_df, all_salts)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so columns containing them are cast to string."""
    unhashable_cols = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    return xxhash64(
        *(
            col(name).cast("string") if name in unhashable_cols else name
            for name in df.columns
        )
    )


def _estimate_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run `_select_hot_keys` on a sample. Sampling affects only partitioning, never the join result."""
    sample = facts.select(xxhash64(*keys).alias("_key_hash")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    return _select_hot_keys(sample.groupBy("_key_hash").count())


def _select_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the keys whose `count` exceeds one share of the total, with the number of tasks each needs.

    There are fewer hot keys than shares, which bounds the broadcast size.
    """
    n_shares = get_shuffle_partitions(counts.sparkSession) * _SHARES_PER_PARTITION
    counts, total = checkpoint_and_aggregate(counts, F.sum("count"))
    n_tasks = ceil(col("count") * n_shares / (total or 1))
    return counts.select("_key_hash", n_tasks.alias("_tasks")).where(col("_tasks") > 1)
