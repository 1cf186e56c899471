import random
from itertools import combinations

import pyarrow as pa
import pytest

from ledgerflow.llm import crowds
from ledgerflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ledgerflow.llm.shingles import MinHashConfig
from ledgerflow.llm.stars import find_connected_components
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_prose,
    tokenize_words,
)


def shingles(text):
    words = tokenize_words(text)
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted([roots[src], roots[dst]])
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def compute_expected_clusters(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_component_roots(range(len(shingle_sets)), edges)
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in roots.items()]


def found(spark, texts, **options):
    clusters_df = find_near_duplicates(documents(spark, texts), **options)
    return collect_sorted_rows(
        clusters_df.select("doc_id", "n_shingles", "component_id", "kept")
    )


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    at_threshold = [make_numbered_words(0, 79), make_numbered_words(0, 104)]
    below_threshold = [make_numbered_words(200, 278), make_numbered_words(200, 303)]
    chain = [
        make_numbered_words(1_000 + 10 * step, 1_100 + 10 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        "",
        "",
        None,
    ]
    result = found(spark, texts)
    assert result == compute_expected_clusters(texts)
    assert [root for _, _, root, _ in result] == [
        0,
        0,
        2,
        3,
        *[4] * 6,
        10,
        10,
        12,
        13,
        14,
        15,
        16,
        17,
    ]


def test_finds_all_near_duplicates_in_oversized_buckets(spark):
    """Cluster variants of one text, including near-duplicate pairs that are not similar to any bucket hub."""
    variants = [
        edited(generate_prose("base", 150), seed, edits=3 + seed % 3)
        for seed in range(120)
    ]
    texts = variants + [
        edited(text, 1_000 + n, edits=4) for n, text in enumerate(variants[:30])
    ]
    texts += [generate_prose("copied")] * 80
    expected = compute_expected_clusters(texts)
    assert 10 < len({root for _, _, root, _ in expected}) < 120
    assert found(spark, texts, small_bucket=1, tile_shingles=30_000) == expected


def test_shared_boilerplate_and_large_cluster_skip_tiled_comparison(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(crowds, "_tile_links", None)
    texts = [
        f"{generate_prose('boilerplate', 90)} {generate_prose(n, 20)}"
        for n in range(150)
    ]
    texts += [
        edited(generate_prose("family", 150), seed, edits=seed % 4)
        for seed in range(150)
    ]
    assert found(spark, texts) == compute_expected_clusters(texts)


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        make_numbered_words(1_000 * n, 1_000 * n + size)
        for n in range(200)
        for size in (79, 104)
    ]
    signatures = MinHashConfig().sketch(pa.array(texts))[2].to_pylist()
    match_counts = [
        sum(a == b for a, b in zip(*pair))
        for pair in zip(signatures[::2], signatures[1::2])
    ]
    assert sum(match_counts) / 200 / MinHashConfig().hashes == pytest.approx(
        0.75, abs=0.01
    )
    assert min(match_counts) > MinHashConfig().least_agreement


def test_finds_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(
            find_connected_components(table(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_drops_only_exact_duplicate_from_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.distinct()
    )


def test_deduplication_prefers_non_null_doc_id(spark):
    docs = documents(spark, [(None, "a b"), (7, "A B"), (None, "c"), (None, "c")])
    assert collect_sorted_rows(drop_near_duplicates(docs).select("doc_id", "text")) == [
        (7, "A B"),
        (None, "c"),
    ]


def test_empty_table(spark):
    assert found(spark, []) == []
