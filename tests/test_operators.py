from itertools import combinations, pairwise
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    greatest,
    last,
    levenshtein,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
)

from ledgerflow.operators.components import connected_components
from ledgerflow.operators.edit_distance import find_candidate_pairs, find_similar_texts
from ledgerflow.operators.joins import Lookup, join_on, salted_join, tiled_join
from ledgerflow.operators.merge import (
    keep_first_row,
    merge_records,
    merge_with_origins,
    add_origin_columns,
)
from ledgerflow.operators.minhash import (
    find_lsh_candidates,
    compute_signatures,
    find_similar_sets,
)
from ledgerflow.operators.ordered import (
    GroupSum,
    PreviousNonNull,
    RunningSum,
    position,
    add_window_measures,
)
from tests.helpers import get_query_plan, collect_sorted_rows, table


@pytest.fixture
def skewed(spark):
    """Build a DataFrame with a hot key in about half the rows, some null keys and long runs of null values."""
    rng = Random(2)
    keys = ["hot"] * 10 + [None] * 3 + list("abcdefg")
    rows = [
        (n, rng.choice(keys), None if n % 400 < 250 else rng.randint(-9, 9))
        for n in range(1200)
    ]
    rng.shuffle(rows)
    return table(spark, "id long, key string, value long", rows)


def get_largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_merge_takes_first_non_null_value_per_field(spark):
    rows = [
        (3, "k", "late", "gold"),
        (1, "k", None, None),
        (2, "k", "", None),
        (5, None, "x", None),
    ]
    records = table(
        spark,
        "id long, key string, status string, tier string",
        [*rows, (4, None, "w", None)],
    )
    merged_df = merge_records(records.repartition(3), "key", ["status", "tier"], "id")
    assert collect_sorted_rows(merged_df) == [("k", "", "gold"), (None, "w", None)]
    assert collect_sorted_rows(keep_first_row(records, "key", "id")) == [
        ("k", 1, None, None),
        (None, 4, "w", None),
    ]


def test_incremental_merge_matches_full_merge(skewed):
    with_origins_df = add_origin_columns(skewed, ["value"], "id")
    batches = [
        merge_with_origins(
            with_origins_df.where(col("id") % 2 == parity), "key", ["value"]
        )
        for parity in (0, 1)
    ]
    merged_df = merge_with_origins(
        batches[1].union(batches[0]).union(batches[1]), "key", ["value"]
    )
    assert collect_sorted_rows(merged_df.select("key", "value")) == collect_sorted_rows(
        merge_records(skewed, "key", ["value"], "id")
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures_match_native_window_functions(skewed, as_if_large, by):
    measures = {
        "position": position(),
        "so_far": RunningSum("value"),
        "whole": GroupSum("value"),
        "previous": PreviousNonNull("value"),
    }
    window = Window.partitionBy(*by).orderBy(desc("id"))
    expected = skewed.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum("value").over(window)),
        F.sum("value").over(Window.partitionBy(*by)),
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert collect_sorted_rows(
        add_window_measures(skewed, by, [-col("id")], **measures)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "how, null_safe",
    [("inner", True), ("left", False), ("semi", True), ("anti", False)],
)
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how, null_safe):
    right_df = table(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
    )
    expected = join_on(skewed, right_df, ["key"], how, null_safe)
    assert collect_sorted_rows(
        salted_join(skewed, right_df, ["key"], how, null_safe)
    ) == collect_sorted_rows(expected)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "24"})
    facts = spark.range(30_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    assert (
        get_largest_partition_share(
            salted_join(facts, spark.range(30_000).toDF("key"), ["key"], "inner")
        )
        < 0.2
    )


@pytest.mark.parametrize("payload", ["struct(map('id', id))", "parse_json(string(id))"])
def test_salted_join_distributes_rows_differing_only_in_map_or_variant(
    spark, as_if_large, payload
):
    facts = spark.range(5_000).selectExpr("0L AS key", f"{payload} AS payload")
    joined_df = salted_join(facts, spark.range(3).toDF("key"), ["key"], "inner")
    assert joined_df.count() == 5_000 and get_largest_partition_share(joined_df) < 0.4


def test_tiled_join_distributes_high_fanout_key_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "24"})
    df = spark.range(5_000).withColumn("key", greatest("id", lit(299)))
    pairs = tiled_join(df, df.withColumnRenamed("id", "other"), "key")
    assert pairs.distinct().count() == pairs.count() == 300 * 300 + 4_700
    assert get_largest_partition_share(pairs) < 0.25


def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, as_if_large, configure, capsys
):
    labels = table(spark, "key string, label string", [("hot", "x" * 500)])
    configure({"spark.ledgerflow.broadcastBytes": "1000"})
    assert "hashpartitioning" not in get_query_plan(
        Lookup.of(labels, "key").join(skewed), capsys
    )
    configure({"spark.ledgerflow.broadcastBytes": "400"})
    assert "_salt" in get_query_plan(Lookup.of(labels, "key").join(skewed), capsys)


@pytest.mark.parametrize(
    "max_distance, short_length", [(1, 48), (2, 48), (2, 9), (1, 0)]
)
def test_find_similar_texts_matches_brute_force(spark, max_distance, short_length):
    rng, texts = Random(3), set()
    for length in (1, 2, 3, 7, 8, 9, 10, 11, 17, 47, 48, 49, 50, 300):
        base = "".join(rng.choices("abc", k=length))
        for _ in range(12):
            text = base
            for _ in range(rng.randint(0, 3)):
                edit_index = rng.choice([0, len(text), rng.randint(0, len(text))])
                text = (
                    text[:edit_index]
                    + rng.choice(["", "a", "z"])
                    + text[edit_index + rng.randint(0, 1) :]
                )
            texts.add(text or "a")
    texts = table(spark, "text string", [(text,) for text in texts])
    pairs = texts.toDF("a").join(
        texts.toDF("b"), levenshtein("a", "b", max_distance) >= 0
    )
    expected = pairs.select("a", "b", levenshtein("a", "b"))
    assert collect_sorted_rows(
        find_similar_texts(texts, texts, max_distance, short_length)
    ) == collect_sorted_rows(expected)


def test_shared_prefix_yields_few_candidates_and_no_false_negatives(spark):
    rng = Random(5)
    prefix, *suffixes = (
        "".join(rng.choices(ascii_lowercase, k=size)) for size in [53, *[12] * 400]
    )
    names = table(spark, "text string", [(prefix + suffix,) for suffix in suffixes])
    assert find_candidate_pairs(names, names, 2, 48).where(
        "probe <> target"
    ).count() < len(suffixes)

    typos = [
        prefix + suffixes[0][2:],
        prefix + f"x{suffixes[1]}x",
        prefix[1:] + suffixes[2][:-1],
    ]
    typos.append(prefix + suffixes[3][3:])
    matches_df = find_similar_texts(
        table(spark, "text string", [(typo,) for typo in typos]), names, 2
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (typo, prefix + suffix, 2) for typo, suffix in zip(typos[:3], suffixes)
    )


def test_find_similar_texts_matches_brute_force_with_shared_prefix_and_suffix(spark):
    rng = Random(6)
    infixes = {"".join(rng.choices("aé😀", k=rng.randint(0, 6))) for _ in range(250)}
    names = ["xé😀a" * 8 + infix + "aé😀y" * 6 for infix in sorted(infixes)]
    targets = table(spark, "b string", [(name,) for name in names])
    probes = table(
        spark,
        "a string",
        [(name,) for name in {*names[::2], names[9][1:], names[40][:-1]}],
    )
    pairs = probes.join(targets, levenshtein("a", "b") <= 2)
    expected = pairs.select("a", "b", levenshtein("a", "b"))
    assert collect_sorted_rows(
        find_similar_texts(probes, targets, 2)
    ) == collect_sorted_rows(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(200), 200)
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = table(
        spark, "a int, b int", [*pairwise(chain), *star, *cycle, (3000, 3000)]
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in components.collect()) == [
        list(range(200)),
        list(range(1000, 1100)),
        [2000, 2001, 2002],
    ]


def test_find_similar_sets_approximates_exact_jaccard_similarity(spark):
    sets = {f"window{n:02}": set(range(n * 10, n * 10 + 200)) for n in range(25)}
    sets |= {f"copy{n}": {-1} for n in range(5)} | {
        "pair": {-5, -6},
        "triple": {-5, -6, -7},
    }
    sets["twin"] = sets["window03"]
    members = [
        (name, element) for name, elements in sets.items() for element in elements
    ]
    rows = find_similar_sets(
        table(spark, "name string, element int", members + members[:50]), 0.52
    ).collect()
    estimated = {(a, b): similarity for a, b, similarity in rows}
    assert len(estimated) == len(rows)
    for a, b in combinations(sorted(sets), 2):
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if exact >= 0.6 or (a, b) in estimated:
            assert exact >= 0.4
            assert estimated.pop((a, b)) == pytest.approx(exact, abs=0.1)
    assert not estimated


def make_sets_with_boilerplate(spark, n_sets):
    """Build 40-element sets with 20 elements common to all, so each pair has Jaccard similarity 1/3."""
    members = spark.range(n_sets * 40)
    return members.selectExpr(
        "id DIV 40 AS name", "if(id % 40 < 20, id % 40, id) AS element"
    )


def test_lsh_candidates_grow_roughly_linearly_for_sets_with_shared_boilerplate(spark):
    small_df, large_df = (
        find_lsh_candidates(
            compute_signatures(make_sets_with_boilerplate(spark, n)).cache()
        )
        for n in (500, 2_000)
    )
    assert large_df.count() < 6 * small_df.count()


def test_oversized_lsh_buckets_preserve_recall_for_similar_pairs_and_large_clusters(
    spark,
):
    base_df = make_sets_with_boilerplate(spark, 600)
    near_duplicates_df = base_df.where("name < 20 AND element % 40 < 34").selectExpr(
        "name + 1000", "element"
    )
    cluster_df = (
        make_sets_with_boilerplate(spark, 150)
        .where("element % 40 < 26")
        .selectExpr("name + 2000", "-1 - element")
    )
    similar_pairs = {
        (a, b)
        for a, b, _ in find_similar_sets(
            base_df.union(near_duplicates_df).union(cluster_df), 0.52
        ).collect()
    }
    assert {pair for pair in similar_pairs if pair[0] < 1000} == {
        (n, n + 1000) for n in range(20)
    }
    assert (
        len({pair for pair in similar_pairs if pair[0] >= 2000}) > 0.99 * 150 * 149 / 2
    )
