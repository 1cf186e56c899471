"""Exact edit-distance join that avoids comparing all pairs.

Each text gets hashed signatures such that any two texts within the maximum distance share at least
one. Only texts that share a signature are compared.

- Short texts use deletion signatures: every result of deleting up to `max_distance` characters. Only
  a bounded number of distinct texts can share one, so a common word does not create a large bucket.
- Long texts would have too many deletion signatures. They are split into segments, of which the edits
  can affect only a few, and get one signature for each way of omitting that many segments.
- Long texts that share most of their segments create oversized buckets. Their omitted segments must
  also be within the distance, so this much shorter remainder gets signatures recursively. A prefix
  or suffix common to the whole bucket does not affect distances and is stripped first.
"""

from __future__ import annotations

from itertools import accumulate, combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    substr,
    xxhash64,
    zip_with,
)

from ledgerflow.functions.columns import typed_literal
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.session import get_shuffle_partitions
from ledgerflow.storage.scratch import checkpoint

SHORT_LENGTH = 48
_NUM_SEGMENTS = 8
_LARGE_BUCKET_THRESHOLD = 16


def find_similar_texts(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    short_length: int = SHORT_LENGTH,
) -> DataFrame:
    """Return every (`probe`, `target`) pair within `max_distance` edits, with its `distance`.

    Each input must have a single column of distinct texts and is scanned several times.
    """
    distance = levenshtein("probe", "target", max_distance).alias("distance")
    candidates = find_candidate_pairs(
        probes, targets, max_distance, max(short_length, _NUM_SEGMENTS)
    )
    return candidates.select("probe", "target", distance).where(col("distance") >= 0)


def find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int, short_length: int
) -> DataFrame:
    """Return the (`probe`, `target`) pairs that share a signature.

    Signatures carry only a hash of their text. A hash collision only adds extra candidates.
    """
    pairs = _join_on_signatures(probes, targets, max_edits, short_length).distinct()
    for name, texts in (("probe", probes), ("target", targets)):
        pairs = pairs.join(
            texts.toDF(name).hint("merge"), col(f"{name}_id") == xxhash64(name)
        )
    return pairs.select("probe", "target")


def _join_on_signatures(
    probes: DataFrame, targets: DataFrame, max_edits: int, short_length: int
) -> DataFrame:
    """Return the text hashes `probe_id` and `target_id`, with one row per shared signature."""
    # The inputs are much smaller than their signatures, so Spark would use too few partitions.
    n_partitions = get_shuffle_partitions(probes.sparkSession)
    # `rest` is the part of a text that is still to be matched, and `context` is a hash of the other parts.
    initial_cols = (
        xxhash64("rest").alias("id"),
        "rest",
        lit(0).cast("long").alias("context"),
    )
    probes, targets = (
        side.toDF("rest").select(*initial_cols) for side in (probes, targets)
    )
    length = F.length("rest")
    probe_signatures = []
    target_signatures = []
    while True:
        probes, targets = probes.repartition(n_partitions), targets.repartition(
            n_partitions
        )
        # The target's length determines the signature type, so a probe near the threshold needs both.
        probe_signatures.append(
            _generate_deletion_signatures(
                probes.where(length <= short_length + max_edits), max_edits
            )
        )
        target_signatures.append(
            _generate_deletion_signatures(
                targets.where(length <= short_length), max_edits
            )
        )
        probes = _generate_segment_signatures(
            probes.where(length > short_length - max_edits), max_edits, (-1, 0, 1)
        )
        targets = _generate_segment_signatures(
            targets.where(length > short_length), max_edits, (0,)
        )

        large_buckets = (
            targets.groupBy("context")
            .count()
            .where(col("count") > _LARGE_BUCKET_THRESHOLD)
            .select("context")
        )
        if large_buckets.isEmpty():
            break
        large_buckets = Lookup.of(large_buckets, "context")
        probe_signatures.append(large_buckets.join(probes, "anti"))
        target_signatures.append(large_buckets.join(targets, "anti"))
        probes, targets = (
            checkpoint(large_buckets.join(side, "semi").distinct())
            for side in (probes, targets)
        )
        probes, targets = _strip_common_affixes(probes, targets)

    probes = union_all([*probe_signatures, probes]).select(
        col("id").alias("probe_id"), "context"
    )
    targets = union_all([*target_signatures, targets]).select(
        col("id").alias("target_id"), "context"
    )
    # Force a sort-merge join: the planner underestimates the signature count and might broadcast a side.
    return probes.join(targets.hint("merge"), "context").drop("context")


def _strip_common_affixes(*sides: DataFrame) -> list[DataFrame]:
    """Strip from `rest` the prefix and suffix common to all rows with the same `context`, across all sides."""
    rest = col("rest")
    min_length = F.min(F.length("rest"))
    prefix_length = least(_common_prefix_length(rest), min_length)
    suffix_length = least(
        _common_prefix_length(reverse(rest)), min_length - prefix_length
    )
    affix_lengths = (
        union_all(sides)
        .groupBy("context")
        .agg(prefix_length.alias("head"), suffix_length.alias("tail"))
    )
    affix_lengths = Lookup.of(affix_lengths, "context")
    stripped = substr(rest, col("head") + 1, F.length(rest) - col("head") - col("tail"))
    return [
        affix_lengths.join(side).select("id", stripped.alias("rest"), "context")
        for side in sides
    ]


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's common prefix length, found by comparing its min and max text."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _generate_deletion_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Hash into `context` each distinct result of deleting up to `max_edits` characters from `rest`.

    To avoid duplicates, deletions go from right to left and remove only the last character in a run
    of equal characters. A `place` of 0 means no deletion.
    """
    df = df.withColumn("place", F.length("rest") + 1)
    position, rest = col("place"), col("rest")
    is_run_end = substr(rest, position, lit(1)) != substr(rest, position + 1, lit(1))
    for _ in range(max_edits):
        df = df.withColumn(
            "place", explode(sequence(lit(0), greatest(position - 1, lit(0))))
        )
        df = df.where((position == 0) | is_run_end)
        df = df.withColumn(
            "rest", concat(left(rest, position - 1), substr(rest, position + 1))
        )
    return df.select("id", xxhash64("context", "rest").alias("context"))


def _generate_segment_signatures(
    df: DataFrame, max_edits: int, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Hash all but `max_edits` segments into `context`; the omitted segments become the new `rest`.

    Each omitted segment is resized by one of `length_deltas`. Segment boundaries follow the target,
    whose length is this text's length minus the sum of the deltas.
    """
    schema = "array<struct<edited: array<int>, shifts: array<int>>>"
    df = df.withColumn("length", F.length("rest"))
    df = df.select(
        "*",
        inline(
            typed_literal(_enumerate_segment_cases(max_edits, length_deltas), schema)
        ),
    )
    edited, shifts = col("edited"), col("shifts")
    df = df.withColumn("target_length", col("length") - shifts[max_edits])

    def segment_offset(index: Column) -> Column:
        return (col("target_length") * index / _NUM_SEGMENTS).cast("int")

    # Splitting at both ends of every edited segment yields alternating unedited and edited pieces.
    endpoints = product(range(max_edits), (0, 1))
    split_points = {
        f"cut_{n}_{end}": segment_offset(edited[n] + end) + shifts[n + end]
        for n, end in endpoints
    }
    offsets = [lit(0), *map(col, split_points), col("length")]
    pieces = [
        substr("rest", start + 1, end - start) for start, end in pairwise(offsets)
    ]
    context = xxhash64("context", "target_length", edited, *pieces[::2]).alias(
        "context"
    )
    return df.withColumns(split_points).select(
        "id", concat(*pieces[1::2]).alias("rest"), context
    )


def _enumerate_segment_cases(
    max_edits: int, length_deltas: tuple[int, ...]
) -> list[dict]:
    """List the combinations of edited segments and length deltas, with the shift before and after each segment."""
    cases = {}
    for edited in combinations(range(_NUM_SEGMENTS), max_edits):
        for deltas in product(length_deltas, repeat=max_edits):
            shifts = [0, *accumulate(deltas)]
            # Deduplicate cases that differ only in the boundary between two adjacent edited segments.
            unedited_shifts = tuple(
                shift
                for index, shift in zip(edited, shifts[1:])
                if index + 1 not in edited
            )
            cases[edited, unedited_shifts] = {"edited": edited, "shifts": shifts}
    return list(cases.values())
