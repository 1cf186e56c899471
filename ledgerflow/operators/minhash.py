"""Find pairs of similar sets with MinHash and LSH banding.

A map-side aggregate reduces a set of any size to a fixed-length signature. Sets are deduplicated by
signature before the search, so a large group of duplicates adds no cost until its pairs are expanded.
Candidates are pairs of ids, and signatures are joined back only after the pairs are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup, tiled_join
from ledgerflow.storage.scratch import checkpoint

# The estimate's standard error is at most 0.026. Two sets collide in at least one band with a
# probability of 99.8% at similarity 0.6, and 0.08% at similarity 0.1.
_NUM_BANDS = 76
_BAND_SIZE = 5
_NUM_HASHES = _NUM_BANDS * _BAND_SIZE
_CHUNK_SIZE = 20

# Buckets larger than _POPULAR count as popular; those larger than _FULL are too large to pair exhaustively.
_POPULAR, _FULL = 8, 32
# If widely shared boilerplate makes two sets 60% similar, it accounts for at least 75% of one of them.
# That set has 18 popular bands on average, compared with 2.4 for a set that is half boilerplate.
_TYPICAL_BANDS = 10


def find_similar_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return the pairs of sets `a` < `b` whose estimated Jaccard `similarity` is at least `min_similarity`.

    `members` has two columns: a set's name and one of its elements. Duplicate rows have no effect.
    """
    sets = checkpoint(compute_signatures(members.toDF("name", "element")))
    signatures = sets.groupBy("content").agg(
        first("signature").alias("signature"), count("*").alias("n")
    )
    duplicate_pairs = signatures.where(col("n") > 1).select(
        "content", "content", lit(1.0)
    )
    pairs = Lookup.of(
        _find_similar_signatures(signatures, min_similarity).union(duplicate_pairs),
        "content_a",
    )

    names = sets.select("content", "name")
    pairs_with_a = pairs.join(names.toDF("content_a", "a"))
    named_pairs = tiled_join(pairs_with_a, names.toDF("content_b", "b"), "content_b")
    return named_pairs.where(
        (col("content_a") != col("content_b")) | (col("a") < col("b"))
    ).select(least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity")


def compute_signatures(members: DataFrame) -> DataFrame:
    """Compute each set's MinHash `signature` (31 bits per value) and the signature's hash, `content`.

    The minima are computed in chunks because Spark skips code generation for hundreds of aggregates.
    """
    chunks = explode(sequence(lit(1), lit(_NUM_HASHES // _CHUNK_SIZE))).alias("chunk")
    hashed = members.withColumn("element", xxhash64("element")).select("*", chunks)
    hashed = hashed.withColumn("element", xxhash64("element", "chunk"))
    min_hashes = (
        F.min(xxhash64("element", lit(seed))).bitwiseAND(2**31 - 1)
        for seed in range(_CHUNK_SIZE)
    )
    signature_chunks = hashed.groupBy("name", "chunk").agg(
        array(*min_hashes).cast("array<int>").alias("minima")
    )
    signature = flatten(sort_array(collect_list(struct("chunk", "minima"))).minima)
    sets = signature_chunks.groupBy("name").agg(signature.alias("signature"))
    return sets.withColumn("content", xxhash64("signature"))


def _find_similar_signatures(signatures: DataFrame, min_similarity: float) -> DataFrame:
    """Return the pairs of distinct signatures whose similarity is at least `min_similarity`."""
    signatures = checkpoint(signatures.select("content", "signature"))
    pairs = find_lsh_candidates(signatures).distinct()
    for side in "ab":
        pairs = pairs.join(signatures.toDF(f"content_{side}", side), f"content_{side}")
    # Each signature position has its own hash function, so values can be compared regardless of position.
    similarity = 1 - size(array_except("a", "b")) / _NUM_HASHES
    pairs = pairs.select("content_a", "content_b", similarity.alias("similarity"))
    return pairs.where(col("similarity") >= min_similarity)


def find_lsh_candidates(signatures: DataFrame) -> DataFrame:
    """Return candidate pairs of `content` hashes, with one row per shared LSH bucket.

    Shared boilerplate fills buckets with dissimilar sets. An oversized bucket is split by hashing one
    additional band at a time until it is small enough, which keeps together the sets that share more
    than the boilerplate. A set that is mostly boilerplate may be similar to any set containing it, so
    it is paired with every member of its original, unsplit buckets.
    """
    bands = explode(sequence(lit(0), lit(_NUM_BANDS - 1))).alias("band")
    bucketed = _drop_singleton_buckets(
        signatures.select("*", bands).withColumn("bucket", _band_hash(0))
    )
    oversized = bucketed.where(col("size") > _FULL)
    pairs = [_pair_within_small_buckets(bucketed)]
    if oversized.isEmpty():
        return pairs[0]

    n_popular = count_if(col("size") > _POPULAR).over(Window.partitionBy("content"))
    boilerplate_sets = checkpoint(
        bucketed.withColumn("is_typical", n_popular >= _TYPICAL_BANDS).where(
            "is_typical"
        )
    )
    bucket_members = oversized.select("bucket", col("content").alias("other"))
    pairs.append(
        _normalize_pairs(
            tiled_join(
                bucket_members, boilerplate_sets.select("bucket", "content"), "bucket"
            )
        )
    )

    oversized = oversized.join(boilerplate_sets.select("content"), "content", "anti")
    for band_offset in range(1, _NUM_BANDS):
        sub_bucket = xxhash64("bucket", _band_hash(band_offset))
        bucketed = _drop_singleton_buckets(
            oversized.join(signatures, "content").withColumn("bucket", sub_bucket)
        )
        pairs.append(_pair_within_small_buckets(bucketed))
        if (oversized := bucketed.where(col("size") > _FULL)).isEmpty():
            break
    return union_all(pairs)


def _band_hash(band_offset: int) -> Column:
    start = (col("band") + band_offset) % _NUM_BANDS * _BAND_SIZE + 1
    return xxhash64("band", F.slice("signature", start, _BAND_SIZE))


def _drop_singleton_buckets(bucketed: DataFrame) -> DataFrame:
    bucketed = bucketed.select("content", "band", "bucket")
    bucket_sizes = (
        bucketed.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    return checkpoint(Lookup.of(bucket_sizes, "bucket").join(bucketed))


def _pair_within_small_buckets(bucketed: DataFrame) -> DataFrame:
    small_bucket_rows = bucketed.where(col("size") <= _FULL)
    buckets = small_bucket_rows.groupBy("bucket").agg(
        collect_list("content").alias("all")
    )
    pairs = buckets.withColumn("content", explode("all")).withColumn(
        "other", explode("all")
    )
    return _normalize_pairs(pairs.where(col("content") < col("other")))


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    ordered_cols = least("content", "other").alias("content_a"), greatest(
        "content", "other"
    ).alias("content_b")
    return pairs.where(col("content") != col("other")).select(*ordered_cols)
