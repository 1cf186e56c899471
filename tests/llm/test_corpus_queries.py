"""Test the built-in corpus queries and the corpus pipeline on sample data."""

import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerflow.llm import queries, queries_sql
from tests.helpers import make_arrow_table, assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_input_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "nearest_embeddings", "near_duplicate_documents"],
)
def test_queries_match_reference_sql(spark, folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries_sql, name.upper()),
        folder,
    )


def test_detects_toxic_documents_in_held_out_set(spark, folder):
    pdf = to_pandas(queries.score_document_toxicity(spark, folder)).merge(
        read_input_table(folder, "labels")
    )
    assert pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in pdf.doc_id
    ]
    positive_rates = pdf[pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.75


def test_detected_language_matches_url_path(spark, folder):
    pdf = to_pandas(queries.identify_page_languages(spark, folder)).merge(
        read_input_table(folder, "pages"), how="right"
    )
    url_language = pdf.url.str.extract(r"\w/([a-z]{2})/")[0]
    assert (pdf.language == url_language).all() and (
        pdf.text_language == url_language
    ).mean() > 0.95


def test_trigram_model_outperforms_unigram_baseline_on_held_out_set(spark, folder):
    pdf = to_pandas(queries.score_with_language_model(spark, folder))
    assert set(pdf.train_tokens) == {pdf[~pdf.held_out].n_tokens.sum()}
    assert 0 > pdf[pdf.held_out].score.sum() > 0.9 * pdf[pdf.held_out].base_score.sum()


def test_shards_contain_all_documents_and_are_balanced_by_size(spark, folder):
    pdf = to_pandas(queries.write_balanced_shards(spark, folder)).merge(
        read_input_table(folder, "documents"), how="right"
    )
    assert pdf.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in pdf.text]
    sizes = pdf.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(40)) and sizes.max() < 1.05 * sizes.min()


def test_quality_predictions_match_labels(spark, folder):
    pdf = to_pandas(queries.score_document_quality(spark, folder)).merge(
        read_input_table(folder, "labels")
    )
    assert (pdf.accepted == (pdf.quality == 1)).mean() > 0.99


def test_packing_fills_sequences_and_preserves_token_counts(spark, folder):
    pdf = to_pandas(queries.pack_corpus(spark, folder))
    assert set(pdf.groupby("sequence_id").length.sum()[:-1]) == {2048}
    totals = pdf.groupby(["doc_id", "doc_tokens"], as_index=False).length.sum()
    assert (
        len(totals) == len(read_input_table(folder, "documents"))
        and (totals.length == totals.doc_tokens).all()
    )


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    # The low-quality, near-duplicate and benchmark-contaminated documents are synthetic.
    texts = [generate_prose(n, 50 + 2 * n) for n in range(60)]
    texts += [text.upper().replace(" ", "!! ") for text in texts[::3]]
    texts += [
        "12 34 56",
        texts[0] + " er",
        f"{generate_prose('host', 120)} {generate_prose('item', 12)}",
    ]
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, [(n, int(n < 60), 0) for n in range(75)]),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, [(1, generate_prose("item", 12))]),
        tmp_path / "benchmark.parquet",
    )
    docs = documents(spark, texts).unionByName(
        make_edge_case_documents(spark), allowMissingColumns=True
    )

    removed_ids = []
    for _, stage_fn in corpus_pipeline.PIPELINE_STAGES[:-1]:
        filtered_docs = spark.createDataFrame(
            stage_fn(spark, docs, str(tmp_path)).toArrow()
        )
        assert filtered_docs.columns == docs.columns
        removed_docs = docs.exceptAll(filtered_docs).where(
            "doc_id < 903 OR doc_id = 904"
        )
        removed_ids.append([row[0] for row in collect_sorted_rows(removed_docs)])
        docs = filtered_docs
    assert removed_ids == [[80, 900, 901, 902], list(range(60, 80)), [81, 904], [82]]
    segments = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, str(tmp_path))
    assert collect_sorted_rows(
        segments.where("start = 0").select("doc_id")
    ) == collect_sorted_rows(docs.select("doc_id"))


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
