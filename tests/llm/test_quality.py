import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerflow.llm.content_features import extract_content_features
from ledgerflow.llm.logistic import LogisticModel, sigmoid
from ledgerflow.llm.quality import CoTrainingConfig, drop_low_quality, score_quality
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_prose,
)

# Synthetic text generators: clean prose and two low-quality variants.
TEXT_GENERATORS = {
    "good": lambda seed: generate_prose(seed),
    "shouting": lambda seed: generate_prose(seed).upper().replace(" ", "!! "),
    "numbers": lambda seed: generate_prose(seed).replace("e", "3").replace("n", "7"),
}


def make_corpus(spark, *groups):
    """Build document and label DataFrames from (kind, source, size, is_labelled) groups."""
    entries = [group for group in groups for _ in range(group[2])]
    docs = [
        (n, TEXT_GENERATORS[kind](n), "en", source, 300)
        for n, (kind, source, _, _) in enumerate(entries)
    ]
    labels = [
        (n, int(kind == "good"), 0)
        for n, (kind, *_, is_labelled) in enumerate(entries)
        if is_labelled
    ]
    return table(spark, DOCUMENTS_SCHEMA, docs), table(spark, LABELS_SCHEMA, labels)


def test_co_training_improves_both_views_on_unlabelled_patterns(spark):
    docs, labels = make_corpus(
        spark,
        ("numbers", "unseen", 1, False),
        ("shouting", "second farm", 150, False),
        ("numbers", "farm", 150, False),
        ("good", "paper", 300, False),
        ("shouting", "farm", 100, True),
        ("good", "paper", 100, True),
    )
    baseline, co_trained = (
        collect_by_doc_id(
            score_quality(
                docs, labels, [col("source")], CoTrainingConfig(rounds=rounds)
            )
        )
        for rounds in (0, 3)
    )
    assert baseline[0].content_score > 0.5 > co_trained[0].content_score
    assert baseline[1].metadata_score > 0.3 and co_trained[1].metadata_score < 0.1


def test_classifies_unlabelled_documents_with_uninformative_metadata(spark):
    groups = [
        (kind, "web", 40, is_labelled)
        for is_labelled in (False, True)
        for kind in TEXT_GENERATORS
    ]
    docs, labels = make_corpus(spark, *groups)
    labels = labels.union(
        table(
            spark, LABELS_SCHEMA, [(None, 0, 0), (0, None, 0), (900, 1, 0), (239, 1, 0)]
        )
    )
    docs = docs.unionByName(make_edge_case_documents(spark), allowMissingColumns=True)
    scores_df = score_quality(
        docs, labels, settings=CoTrainingConfig(sample_per_class=35)
    )
    results = collect_by_doc_id(scores_df)
    assert scores_df.count() == docs.count() and all(
        0 <= row.score <= 1 for row in results.values()
    )
    assert [results[n].accepted for n in range(120)] == [True] * 40 + [False] * 80
    assert results[0].metadata_score == pytest.approx(1 / 3, abs=0.05)
    assert [results[n].score for n in (900, 901, 902)] == [0, 0, 0] and results[
        905
    ].accepted


def test_drops_only_rows_without_words_when_labels_have_one_class(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs, table(spark, LABELS_SCHEMA, [(904, 0, 0)]))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.where("length(text) > 5")
    )


def test_content_features_are_independent_of_other_texts_in_batch():
    texts = ["a a b a b", "b c", None, "", "É! 12"]
    batch_features = extract_content_features(pa.array(texts))[1]
    per_text_features = [
        extract_content_features(pa.array([text], pa.string()))[1] for text in texts
    ]
    assert batch_features == pytest.approx(np.vstack(per_text_features))
    assert batch_features[0, -5:-2] ** 2 == pytest.approx([1 / 5, 3 / 5, 1 / 5])


def test_logistic_regression_recovers_true_coefficients():
    features = np.random.default_rng(0).normal(size=(500, 2))
    model = LogisticModel.fit(features, sigmoid(features @ [2, -1] + 0.5), ridge=1e-6)
    assert [*model.slopes, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.01)


def test_empty_table(spark):
    assert (
        score_quality(documents(spark, []), table(spark, LABELS_SCHEMA, [])).collect()
        == []
    )
