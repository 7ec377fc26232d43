from collections import Counter

import corpus_pipeline
from staymart.llm import queries
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LEAKED_BENCHMARK_TEXT = generate_text("benchmark", 30)


def write_input_folder(spark, folder, rows) -> str:
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, LEAKED_BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Sources get weights 3, 1 and 2 in name order, so only "books" is sampled less than twice.
    clean_rows = [
        (n, generate_text(n, 100), "en", "books" if n < 130 else "archive")
        for n in range(100, 160)
    ]
    rows_to_drop = [
        (200, clean_rows[0][1], "en", "web"),
        (201, f"{clean_rows[1][1]} and so on", "en", "web"),
        (202, f"{generate_text(202, 100)} {LEAKED_BENCHMARK_TEXT}", "en", "web"),
    ]
    folder = write_input_folder(
        spark, tmp_path, [*clean_rows, *rows_to_drop, *make_edge_case_rows()[:-1]]
    )
    rows = corpus_pipeline.run(spark, folder).collect()

    copies = Counter((row.doc_id, row.text) for row in rows)
    assert {doc_id for doc_id, _ in copies} <= {*range(100, 160), 1, 2, None}
    assert all(
        copies[row[:2]] == 2 for row in [*clean_rows[30:], *make_edge_case_rows()[:3]]
    )
    assert sum(copies[row[:2]] == 1 for row in clean_rows[:30]) >= 28
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(queries.NUM_SHARDS))
    assert_conflicting_columns_preserved(rows)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).collect()
        == []
    )
