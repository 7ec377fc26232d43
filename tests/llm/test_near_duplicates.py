import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from staymart.llm import alignment, near_duplicates
from staymart.llm.alignment import (
    OrderMinHash,
    are_similar,
    banded_distance,
    hash_shingles,
)
from staymart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from staymart.operators.components import connected_components
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import brute_force_components, to_sorted_rows


def edit_distance(first: list, second: list) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        previous_row, row = row, [i]
        for b, diagonal, up in zip(second, previous_row, previous_row[1:]):
            row.append(min(diagonal + (a != b), up + 1, row[-1] + 1))
    return row[-1]


def generate_random_items(rng: Random, count: int) -> list[int]:
    return [rng.randrange(10**9) for _ in range(count)]


def apply_random_edits(
    rng: Random, items: list[int], num_edits: int, alphabet_size: int = 10**9
) -> list[int]:
    items = list(items)
    for _ in range(num_edits):
        pos = rng.randint(0, len(items))
        num_removed, num_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        items[pos : pos + num_removed] = [rng.randrange(alphabet_size)] * num_added
    return items


def spelled(words: list[int]) -> str:
    return " ".join(f"w{word}" for word in words)


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    shingles = [
        [tuple(text[pos : pos + 5]) for pos in range(max(len(text) - 4, 1))]
        for text in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if set(a) & set(b) and 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    return dict(enumerate(range(len(texts)))) | brute_force_components(edges)


@pytest.mark.parametrize("columns_at_once", [1, 7, 512])
def test_banded_alignment_is_exact_within_its_band(monkeypatch, columns_at_once):
    monkeypatch.setattr(alignment, "_COLUMNS_AT_ONCE", columns_at_once)
    rng = Random(columns_at_once)
    for _ in range(300):
        alphabet_size = rng.choice([2, 5, 1000])
        first = [rng.randrange(alphabet_size) for _ in range(rng.randint(0, 70))]
        second = apply_random_edits(rng, first, rng.randint(0, 25), alphabet_size)
        band = rng.randint(0, 25)
        actual = banded_distance(np.array(first), np.array(second), band)
        expected = edit_distance(first, second)
        assert actual == expected if expected <= band else actual > band


def test_similarity_check_is_exact_at_threshold():
    rng = Random(0)
    for _ in range(400):
        first = [rng.randrange(6) for _ in range(rng.randint(1, 60))]
        second = apply_random_edits(rng, first, rng.randint(0, 20), 6)
        expected = 5 * edit_distance(first, second) <= max(len(first), len(second))
        assert (
            are_similar(np.array(first, np.uint64), np.array(second, np.uint64), 0.8)
            == expected
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = Random(0)
    hasher = OrderMinHash(size=400, picks=4)

    def compute_match_rate(*texts: list[int]) -> float:
        first, second = (
            hasher.sketch(hash_shingles(np.array(text, np.uint32), 5)) for text in texts
        )
        return np.mean(first == second)

    passages = [generate_random_items(rng, 300) for _ in range(10)]
    text = sum(passages, [])
    assert compute_match_rate(text, apply_random_edits(rng, text, 10)) > 0.8
    assert compute_match_rate(text, sum(passages[::-1], [])) < 0.05
    assert compute_match_rate(passages[0], passages[0] * 10) < 0.05


def test_clusters_match_brute_force(spark, either_plan):
    rng, texts = Random(1), []
    for length in (3, 30, 60, 90, 120):
        original = generate_random_items(rng, length)
        texts += [
            apply_random_edits(rng, original, num_edits)
            for num_edits in (0, 0, 1, 1, 2, 3, 4, 6, 9)
        ]
    # Add a chain of near duplicates with dissimilar endpoints, and two texts with swapped halves.
    for _ in range(8):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    first = generate_random_items(rng, 50)
    second = generate_random_items(rng, 50)
    texts += [first + second, second + first]
    # Add texts that are mostly shared boilerplate, some with very little unique content.
    boilerplate = generate_random_items(rng, 45)
    texts += [
        boilerplate + generate_random_items(rng, suffix_length)
        for suffix_length in (3, 6, 9, *[16] * 25)
    ]
    strings = [*map(spelled, texts), spelled(texts[-1]).upper().replace(" ", ",\n")]

    clusters_df = find_near_duplicates(make_documents_df(spark, enumerate(strings)))
    expected = brute_force_clusters(strings)
    assert dict(clusters_df.select("doc_id", "class_id").collect()) == expected
    assert 30 < len(set(expected.values())) < len(strings) - 25


def test_edges_are_contracted_per_partition_even_for_small_graphs(spark, monkeypatch):
    roots = set()

    def spy_connected_components(edges_df):
        roots.update(row.component for row in edges_df.collect())
        return connected_components(edges_df)

    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_connected_components
    )
    chain_df = spark.range(0, 400, 1, 4).selectExpr("id AS node", "id + 1 AS other")
    assert dict(near_duplicates._find_components(chain_df).collect()) == dict.fromkeys(
        range(401), 0
    )
    assert roots == {0, 100, 200, 300}


def test_finds_all_duplicate_pairs_in_shared_bucket(spark):
    # A one-entry, one-shingle sketch puts all texts in one bucket, whose representative matches only one other.
    rng = Random(2)
    sketch_options = {"sketch_size": 1, "picks": 1}
    boilerplate = generate_random_items(rng, 600)
    suffixes = [generate_random_items(rng, 1) * 200 for _ in range(3)]
    texts = [
        boilerplate + suffix + generate_random_items(rng, 1)
        for suffix in suffixes
        for _ in range(2)
    ]
    df = make_documents_df(spark, enumerate(map(spelled, texts)))
    clusters_df = find_near_duplicates(df, **sketch_options).select(
        "doc_id", "class_id"
    )
    assert dict(clusters_df.collect()) == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_deduplicates_large_clusters_to_one_document_each(spark, cluster_plans):
    rng = Random(3)
    exact_base = generate_random_items(rng, 40)
    near_base = generate_random_items(rng, 100)
    texts = [exact_base] * 1000 + [
        apply_random_edits(rng, near_base, 1) for _ in range(1000)
    ]
    texts += [generate_random_items(rng, 20) for _ in range(1000)]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, enumerate(map(spelled, texts)))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        1000,
        *range(2000, 3000),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_id, long_text = make_edge_case_rows()[-1][:2]
    rows = [
        *make_edge_case_rows(),
        (7, f"new {long_text[:200_000]} new {long_text[210_000:]}"),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows), "class_id", "id")
    expected = [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 6),
        (7, 7),
        (long_id, 7),
    ]
    clusters_df = find_near_duplicates(df).select("doc_id", "class_id")
    assert to_sorted_rows(clusters_df) == to_sorted_rows(
        [*expected, (None, None), (None, 3)]
    )
    deduplicated_rows = drop_near_duplicates(df).collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == [
        1,
        2,
        2,
        3,
        5,
        6,
        7,
        None,
    ]
    assert_conflicting_columns_preserved(deduplicated_rows)
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
