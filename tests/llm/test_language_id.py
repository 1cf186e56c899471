"""Language identification tests. All hosts and pages are synthetic."""

import pytest

from ledgerflow.llm.language_id import (
    drop_unidentified,
    extract_language_signals,
    train_language_model,
)
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)

EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, host string"
# A word that is equally frequent in both languages.
AMBIGUOUS_TEXT = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    languages = ["en", "de"] * 60
    rows = [
        (n, f"{generate_prose(n, lang=lang)} {AMBIGUOUS_TEXT}", lang, None, 0)
        for n, lang in enumerate(languages)
    ]
    return train_language_model(
        table(spark, DOCUMENTS_SCHEMA, rows), sample_per_language=50
    )


def predict_case_languages(spark, model, cases, background_rows=()):
    signals_df = table(
        spark,
        EVIDENCE_SCHEMA,
        [(n, *case) for n, case in enumerate([*cases, *background_rows])],
    )
    predictions = collect_by_doc_id(
        model.identify(with_conflicting_columns(signals_df))
    )
    return [predictions[n] for n in range(len(cases))]


def test_identifies_unseen_texts_regardless_of_declared_language(spark, model):
    languages = ["en", "de"] * 20
    cases = [
        (generate_prose(f"new {n}", 12, lang), "en-US", "a.example.de")
        for n, lang in enumerate(languages)
    ]
    assert [
        (row.language, row.accepted)
        for row in predict_case_languages(spark, model, cases)
    ] == [(lang, True) for lang in languages]


@pytest.mark.parametrize("is_large", [False, True])
def test_ambiguous_text_uses_most_specific_available_prior(
    spark, model, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    sites = [
        ("de.shop.com", "de", 60),
        ("shop.com", "en", 200),
        ("a.bier.com", "de", 60),
        ("x.at", "de", 60),
    ]
    background_rows = [
        (generate_prose(n, 20, lang), None, host)
        for host, lang, n_pages in sites
        for n in range(n_pages)
    ]
    expected = {
        (None, "de.shop.com"): "de",
        (None, "new.shop.com"): "en",
        (None, "new.bier.com"): "de",
        (None, "new.com"): "en",
        (None, "new.at"): "de",
        ("DE-ch", "new.com"): "de",
        ("en", None): "en",
    }
    predictions = predict_case_languages(
        spark, model, [(AMBIGUOUS_TEXT, *case) for case in expected], background_rows
    )
    assert [row.language for row in predictions] == list(expected.values())


def test_overrides_unreliable_declared_language(spark, model):
    background_rows = [(generate_prose(n, 20, "de"), "en", None) for n in range(100)]
    background_rows += [(generate_prose(n, 20, "en"), None, None) for n in range(100)]
    assert (
        predict_case_languages(
            spark, model, [(AMBIGUOUS_TEXT, "en", None)], background_rows
        )[0].language
        == "de"
    )


def test_unknown_language_and_non_alphabetic_texts_are_undetermined(spark, model):
    texts = ["Совсем другой язык", "12 34 !!", "", None]
    predictions = predict_case_languages(
        spark, model, [(text, "en", "example.com") for text in texts]
    )
    assert {(row.language, row.text_language, row.accepted) for row in predictions} == {
        ("und", "und", False)
    }


def test_extracts_language_signals_from_html_and_url(spark):
    html = "<HTML class=x LANG='de-AT'><script>a('</p>')</script><!-- no --><p>eins&nbsp;zwei<nav>no"
    pages = [(1, "https://me@Blog.Example.co.uk:80/a?b", html), (2, None, None)]
    first, second = collect_sorted_rows(
        extract_language_signals(
            table(spark, "page_id bigint, url string, html string", pages)
        )
    )
    assert (first[1].split(), *first[2:]) == (
        ["eins", "zwei"],
        "de",
        "Blog.Example.co.uk",
    )
    assert second == (2, None, None, None)


def test_drops_edge_case_rows_without_letters(spark):
    docs = make_edge_case_documents(spark)
    identified_rows = collect_sorted_rows(drop_unidentified(docs))
    assert [row for row in identified_rows if row[0] != 903] == collect_sorted_rows(
        docs.where("length(text) > 100")
    )


def test_unknown_languages_are_not_rejected_without_language_labels(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "some words", None, None, None), (2, "12", None, None, None)],
    )
    assert collect_sorted_rows(drop_unidentified(docs).select("doc_id")) == [(1,)]


def test_empty_table(spark):
    assert drop_unidentified(documents(spark, [])).collect() == []
