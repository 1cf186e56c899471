import numpy as np
import pytest

from ledgerflow.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_quantisation_error_bound_holds_and_is_tight_enough_to_prune(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_t(4, size=(200, width)) * 10.0 ** rng.integers(
        -20, 20, (200, 1)
    )
    block = QuantisedVectors(np.arange(200), vectors)
    estimates, error_bounds = block.estimate(block)
    assert block.codes.dtype == np.int8
    assert (np.abs(estimates - vectors @ vectors.T) <= error_bounds).all()
    assert np.median(error_bounds / np.outer(block.norms, block.norms)) < 0.05


def test_neighbours_match_brute_force_across_blocks_and_stripes(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(9_000, 8)) * rng.uniform(0.5, 2, (9_000, 1))).astype(
        np.float32
    )
    vectors[::3] = 3 * vectors[0]
    vectors_df = table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, count=5, block_numbers=4_000
    )

    expected = []
    for query_id in range(0, 9_000, 50):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert collect_sorted_rows(neighbours_df) == expected


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, 0]),
        (2, [2, 0]),
        (4, [-1, 0]),
        (5, [9, 9, 9]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows + list(enumerate(invalid_vectors, 10)))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 1 OR vec_id >= 5"), vectors_df, count=20
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_tables(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert find_nearest_neighbours(empty_df, single_row_df, 3).collect() == []
    assert find_nearest_neighbours(single_row_df, empty_df, 3).collect() == []
