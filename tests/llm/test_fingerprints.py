import struct
from hashlib import shake_128

import pytest
from pyspark.sql.functions import lit

from staymart.llm.fingerprints import (
    NUM_LANES,
    combine,
    delete,
    fingerprint,
    insert,
    estimate_similarity,
    to_hex,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

LINES = [f"paragraph {n}" for n in range(400)]


def of(lines: list[str]):
    return fingerprint(lit("\n".join(lines)))


def brute_force_fingerprint(text: str | None) -> list[int]:
    lanes = [0] * NUM_LANES
    for line in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
        vector = struct.unpack(f"<{NUM_LANES}h", shake_128(line).digest(2 * NUM_LANES))
        lanes = [a + b for a, b in zip(lanes, vector)]
    return lanes


def test_fingerprint_ignores_order_and_blank_lines_but_counts_duplicates(spark):
    variants = (LINES, ["", *LINES[::-1], " \r"], LINES + LINES[:1], LINES[1:])
    original, reordered, duplicated, shorter = (
        spark.range(1).select(*map(of, variants)).first()
    )
    assert (
        original == reordered
        and len({str(original), str(duplicated), str(shorter)}) == 3
    )


def test_incremental_update_matches_full_recompute(spark):
    updated = insert(delete(of(LINES), of(LINES[:3])), of(["new"]))
    row = spark.range(1).select(updated, of([*LINES[3:50], "new", *LINES[50:]])).first()
    assert row[0] == row[1]


def test_lanes_wrap_around_on_overflow(spark):
    boundary_lanes = lit([2**31 - 1, -1])
    ones = lit([1, 1])
    df = spark.range(1).select(
        to_hex(insert(boundary_lanes, ones)),
        to_hex(delete(insert(boundary_lanes, ones), ones)),
    )
    assert tuple(df.first()) == ("8000000000000000", "7fffffffffffffff")


def test_similarity_estimates_paragraph_overlap(spark):
    others = [of(LINES[shift : shift + 200]) for shift in (0, 20, 100, 200)]
    row = (
        spark.range(1)
        .select(*(estimate_similarity(of(LINES[:200]), other) for other in others))
        .first()
    )
    assert row[0] == 1 and list(row) == pytest.approx([1, 0.9, 0.5, 0], abs=0.2)
    empty_scores = (
        spark.range(1)
        .select(
            estimate_similarity(of([]), of([])), estimate_similarity(of([]), of(LINES))
        )
        .first()
    )
    assert tuple(empty_scores) == (1, 0)


def test_edge_case_rows_match_brute_force_per_row_and_per_group(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "lane", "value", "key"
    )
    df = df.withColumn("fingerprint", fingerprint("text"))
    expected = [brute_force_fingerprint(row[1]) for row in make_edge_case_rows()]
    assert [row.fingerprint for row in df.collect()] == expected
    assert dict(combine(df, ["source"]).collect()) == {
        source: brute_force_fingerprint(
            "\n".join(row[1] or "" for row in make_edge_case_rows() if row[3] == source)
        )
        for source in ("web", "books", None)
    }
    assert combine(df.limit(0), ["source"]).collect() == []
