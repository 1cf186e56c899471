"""Check that each query with a SQL equivalent returns the same rows as its reference SQL."""

from importlib import import_module

import pytest

from ledgerflow.queries import models
from ledgerflow.queries.catalog import QUERIES
from tests.awkward_data import write_edge_case_data, write_tables
from tests.helpers import assert_matches_sql


def get_query_sql(name):
    """Return the query's uppercase SQL constant from its sibling `_sql` module, or None if it has none."""
    module = QUERIES[name].__module__
    return (
        None
        if module == models.__name__
        else getattr(import_module(f"{module}_sql"), name.upper(), None)
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_query_sql(name)]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return data_dir


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir)
    return data_dir


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), get_query_sql(name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward, name):
    assert_query_matches_sql(spark, name, awkward)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_data(spark, awkward, name):
    rows = QUERIES[name](spark, str(awkward)).collect()
    assert len(set(rows)) == len(rows)
    assert rows or name == "near_duplicate_files"


@pytest.mark.parametrize(
    "name",
    [
        "standardize_invoices",
        "billing_model",
        "client_history",
        "discounted_ranking",
        "revenue_concentration",
        "price_scenarios",
        "client_statements",
        "source_contribution",
        "double_billed_invoices",
        "invoice_outliers",
        "resolve_invoices_by_name",
    ],
)
def test_query_matches_sql_on_large_table_code_paths(spark, awkward, as_if_large, name):
    assert_query_matches_sql(spark, name, awkward)


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    assert_query_matches_sql(spark, name, data_root / "sf0.001")


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty)
    else:
        assert QUERIES[name](spark, str(empty)).collect() == []
