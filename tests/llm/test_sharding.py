import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_distinct, size, split

from ledgerflow.llm.sharding import assign_shards, place, stored_size, write_shards
from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_documents


def assert_contiguous_slots(df):
    for _, slots in df.groupBy("shard").agg(collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))


def test_dot_product_placement_pairs_groups_with_complementary_loads():
    loads = np.array(
        [[0.7, 0.2, 0.5], [0.6, 0.4, 0.5], [0.4, 0.6, 0.5], [0.3, 0.8, 0.5]]
    )
    remaining_capacity = np.ones((2, 3))
    assert place(loads, remaining_capacity).tolist() == [0, 1, 1, 0]
    assert remaining_capacity == pytest.approx(0)


def test_balances_all_shard_loads_despite_hot_key(spark, as_if_large):
    rng = random.Random(0)
    words = rng.choices(["a ", "abcdefgh "], k=3_000)
    texts = [
        f"{n} " + word * int(rng.expovariate(0.05)) for n, word in enumerate(words)
    ]
    texts += texts[:400] * 2 + ["fits a shard"] * 200 + ["hot text " * 9] * 2_000
    sharded_df = assign_shards(documents(spark, texts), shards=8).cache()
    loads = sharded_df.groupBy("shard").agg(
        F.sum(stored_size()), F.sum(size(split("text", " "))), count("*")
    )
    loads = np.array(collect_sorted_rows(loads))[:, 1:]
    assert loads.shape == (8, 3) and loads[:, 2].sum() == len(texts)
    assert (
        np.abs(loads / loads.mean(axis=0) - 1).max(axis=0) < [0.01, 0.03, 0.1]
    ).all()
    multi_shard_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("shards"))
        .where("shards > 1")
    )
    assert [row.text for row in multi_shard_df.collect()] == ["hot text " * 9]
    assert_contiguous_slots(sharded_df)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    written_df = write_shards(docs, f"{tmp_path}/shards", shards=3)
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_contiguous_slots(written_df)


def test_assignment_is_independent_of_row_order_and_shuffles_texts_once(spark, capsys):
    docs = documents(spark, [str(n % 40) for n in range(100)])
    baseline_df, repartitioned_df = (
        assign_shards(df, shards=6) for df in (docs, docs.repartition(7))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)
    assert (
        "hashpartitioning(lane"
        not in get_query_plan(baseline_df, capsys).partition("Union")[0]
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), f"{tmp_path}/shards", shards=3).collect()
        == []
    )
