"""Every named query on empty tables, and on odd rows with clashing columns."""

import pytest

from staymart.execution import run_concurrently
from staymart.llm import queries
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

QUERIES = [
    queries.token_counts,
    queries.language_id,
    queries.stratified_shards,
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.page_texts,
    queries.source_mix,
    queries.benchmark_contamination,
]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_each_query_gives_a_row_per_input_row(spark, tmp_path, rows):
    frame = make_documents_df(spark, rows)
    tables = {
        "documents": frame,
        "labels": frame.selectExpr("doc_id", "int(doc_id % 2) AS quality"),
        "benchmark": frame.selectExpr("doc_id AS item_id", "left(text, 120) AS text"),
        "pages": frame.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
    }
    for name, table in tables.items():
        clashing = with_conflicting_columns(
            table, "held_out", "score", "n_chars", "n_tokens", "law"
        )
        clashing.write.parquet(f"{tmp_path}/{name}.parquet")

    def run(query):
        return lambda: query(spark, str(tmp_path)).toArrow()

    for query, result in zip(
        QUERIES, run_concurrently(spark, map(run, QUERIES), at_once=4)
    ):
        assert len(result) == len(rows), query.__name__
        assert len(set(result.schema.names)) == len(result.schema.names), query.__name__
