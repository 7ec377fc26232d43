import re
from random import Random

import duckdb
import pytest

from staymart.llm import duckdb_sql, queries
from staymart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination_report(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    report = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_positions),
                sorted(matched_ids),
                contaminated,
            )
        )
    return to_sorted_rows(report)


@pytest.mark.parametrize("block_bytes", [2**26, 3000])
def test_overlapping_ngrams_of_every_length_match_brute_force(spark, block_bytes):
    rng = Random(0)

    def make_random_text(num_words: int) -> str:
        vocabulary = ["a", "A", "b", "é", "É", "7"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(" ,\n_'") for _ in range(num_words)
        )

    items = [
        (n, make_random_text(num_words))
        for n, num_words in enumerate([0, 2, 3, 4, 5, 6, 9, 30, 30, 30, 30, 30])
    ]
    items += [(12, "rare"), (100, items[8][1])]
    rows = [(n, make_random_text(n % 40)) for n in range(200)] + [
        (200, "Rare"),
        (201, f"{make_random_text(30)}rare"),
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    report_df = find_contamination(
        make_documents_df(spark, rows), benchmark, window=5, block_bytes=block_bytes
    )
    assert to_sorted_rows(report_df.drop("digest")) == brute_force_contamination_report(
        rows, items, window=5
    )


def test_sample_corpus_matches_duckdb_reference(spark, sample_market):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_market}/{name}.parquet").create_view(name)
        expected = connection.sql(duckdb_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_market), expected)


def test_contamination_threshold_is_five_percent_of_words(spark, either_plan):
    item = " ".join(f"q{n}" for n in range(13))
    rows = [
        (1, item + " x" * 247),
        (2, item + " x" * 248),
        (3, item.removesuffix(" q12")),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), spark.createDataFrame([(1, item)], ITEM_SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text_suffix = make_edge_case_rows()[-1][1][-200:]
    items = [
        (9, generate_text(1, 20)),
        (9, long_text_suffix),
        (10, long_text_suffix),
        (None, generate_text(4, 15)),
    ]
    items += [(2, None), (3, "?")]
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "contaminated", "item_id", "at"
    )
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, ITEM_SCHEMA), "doc_id"
    )
    report_df = find_contamination(df, benchmark)
    assert to_sorted_rows(report_df.drop("digest")) == brute_force_contamination_report(
        make_edge_case_rows(), items
    )
    assert "Python" not in get_executed_plan(report_df)
    clean_df = drop_contaminated(df, benchmark)
    assert (
        clean_df.columns == df.columns
        and clean_df.count() == len(make_edge_case_rows()) - 3
    )
    assert_conflicting_columns_preserved(clean_df.collect())


def test_handles_empty_tables(spark):
    df = make_documents_df(spark, make_edge_case_rows())
    empty_benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    report_df = find_contamination(df, empty_benchmark)
    assert to_sorted_rows(report_df.drop("digest")) == brute_force_contamination_report(
        make_edge_case_rows(), []
    )
    single_item_benchmark = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert (
        drop_contaminated(make_documents_df(spark, []), single_item_benchmark).collect()
        == []
    )
