import random

import pytest

from ledgerflow.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import get_query_plan, collect_sorted_rows, table
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    tokenize_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def compute_expected_contamination(text, items, window):
    words, hit_positions, matched_ids = tokenize_words(text, WORD_PATTERN), set(), set()
    for item_id, item in items:
        item = tokenize_words(item, WORD_PATTERN)
        size = min(window, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions |= set(range(pos, pos + size))
                matched_ids |= {item_id} - {None}
    n_spans = sum(pos - 1 not in hit_positions for pos in hit_positions)
    return len(words), len(hit_positions), sorted(map(str, matched_ids)), n_spans


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 40])
def test_single_and_multi_pass_hits_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_text(max_words):
        return "".join(
            rng.choice("aAbcé") + rng.choice(" ,-")
            for _ in range(rng.randint(0, max_words))
        )

    items = [(item_id, generate_text(7) + " b c") for item_id in range(7, 13)]
    items += [(7, "é é"), (None, "c c c"), (1, None)]
    texts = [generate_text(30) for _ in range(150)]
    options = {"window": 3, "automaton_bytes": automaton_bytes}
    results = collect_by_doc_id(
        find_contamination(
            documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items), **options
        )
    )
    for doc_id, row in results.items():
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            len(row.spans),
        ) == compute_expected_contamination(texts[doc_id], items, 3)
    assert (
        len(results) == 150
        and 20 < sum(row.n_hit > 0 for row in results.values()) < 150
    )
    clean_df = drop_contaminated(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items), **options
    )
    assert collect_by_doc_id(clean_df).keys() == {
        doc_id for doc_id, row in results.items() if row.n_hit == 0
    }


def test_span_offsets_refer_to_original_text(spark):
    text = "Été 😀: WHAT is\n2+2?  Surely… it's four, Zoë."
    schema = "item_id string, question string, answer string"
    items = table(spark, schema, [("q", "What is 2 + 2", "four zoë")])
    docs = documents(spark, ["né first", text]).coalesce(1)
    row = collect_by_doc_id(
        find_contamination(docs, items, fields=["question", "answer"])
    )[1]
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is\n2+2",
        "four, Zoë",
    ]


def test_ngrams_do_not_match_across_documents_or_partial_words(spark):
    docs = documents(
        spark, ["one two", "three", "done two three", "one two threes"]
    ).coalesce(1)
    assert (
        drop_contaminated(
            docs, table(spark, BENCHMARK_SCHEMA, [(1, "one two three")])
        ).count()
        == 4
    )


def test_edge_case_rows_keep_columns_and_trailing_contamination_is_detected(spark):
    leaked_items = [
        (1, " ".join(generate_prose("long", 60_000).split()[-10:])),
        (2, generate_prose("one")),
        (3, generate_prose("no id")),
    ]
    docs = make_edge_case_documents(spark)
    clean_df = drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, leaked_items))
    contaminated_texts = {
        generate_prose("long", 60_000),
        generate_prose("one"),
        generate_prose("no id"),
    }
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs) if row[1] not in contaminated_texts
    ]


def test_drop_contaminated_avoids_joins_and_shuffles(spark, as_if_large, capsys):
    docs = spark.range(90).selectExpr(
        "id AS doc_id", "concat('word ', id % 3) AS text", "map(1, id) AS tags"
    )
    clean_df = drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [(1, "Word: 2")]))
    plan = get_query_plan(clean_df, capsys)
    assert "Join" not in plan and "Exchange" not in plan
    assert [row.tags for row in clean_df.collect()] == [
        {1: n} for n in range(90) if n % 3 != 2
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_edge_case_documents(spark), table(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(make_edge_case_rows())
    assert (
        find_contamination(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    result_df = find_contamination(
        make_edge_case_documents(spark), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert [row.n_hit for row in result_df.collect()] == [0] * len(
        make_edge_case_rows()
    )
