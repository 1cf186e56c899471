from pyspark.sql.functions import create_map, lit

from ledgerflow.llm.rows import with_row_key, drop_rejected_rows
from tests.llm.corpora import make_edge_case_documents, make_edge_case_rows


def test_preserves_map_column_when_rejected_rows_exceed_broadcast_threshold(
    spark, as_if_large
):
    docs = make_edge_case_documents(spark).withColumn(
        "tags", create_map(lit("kind"), lit("page"))
    )
    retained_rows = drop_rejected_rows(
        docs, with_row_key(docs).where("doc_id IS NULL OR doc_id = 904")
    ).collect()
    assert sorted(row.doc_id for row in retained_rows) == [
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id not in (None, 904)
    ]
    assert all(row.tags == {"kind": "page"} for row in retained_rows)
