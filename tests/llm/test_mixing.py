from collections import Counter
from random import Random

import pytest

from staymart.llm.mixing import named_weights, plan_mix, round_robin_weights
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

DOCUMENTS_PER_SOURCE = {"B": 3000, "a": 40, "b": 900, "é": 5, "😀": 300, None: 200}
WEIGHTS = dict(zip(DOCUMENTS_PER_SOURCE, [3, 1, 2, 3, 1, 2]))
ROWS = [
    (n, "w " * Random(n).randint(0, 30), None, source)
    for n, source in enumerate(Counter(DOCUMENTS_PER_SOURCE).elements())
]


def compute_expected_targets(
    sizes: dict, weights: dict, total: float, max_passes: float
) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_passes * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_passes * sizes[source] for source in over_cap}
    return capped


def test_sources_reach_targets_and_smaller_mixes_are_subsets(spark, either_plan):
    df = make_documents_df(spark, ROWS)
    budgets = [0.1, 0.6, 1.5, 3]
    mix = plan_mix(df, round_robin_weights([3, 1, 2]), budgets, max_passes=2)
    sizes = {
        s: sum(len(row[1].split()) for row in ROWS if row[3] == s)
        for s in DOCUMENTS_PER_SOURCE
    }
    previous_copies = Counter()
    for budget in budgets:
        targets = compute_expected_targets(
            sizes, WEIGHTS, budget * sum(sizes.values()), 2
        )
        report = mix.report(budget).collect()
        assert {row.source: row.source_size for row in report} == sizes
        assert {row.source: row.target for row in report} == pytest.approx(targets)
        for source, target in targets.items():
            assert (
                abs(sum(row.taken for row in report if row.source == source) - target)
                <= 15.5
            )
        copies = Counter({row.doc_id: row.copies for row in report})
        assert (
            len(report) == len(ROWS)
            and previous_copies <= copies
            and max(copies.values()) <= 2
        )
        previous_copies = copies
    sampled_copies = Counter(row.doc_id for row in mix.apply(df, 0.6).collect())
    assert sampled_copies == Counter(
        {row.doc_id: row.copies for row in mix.report(0.6).collect()}
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_report(df, seed: int) -> list:
        return to_sorted_rows(
            plan_mix(df, round_robin_weights([1]), [0.5], seed=seed).report(0.5)
        )

    df = make_documents_df(spark, ROWS)
    assert (
        collect_report(df, 0)
        == collect_report(df.repartition(7), 0)
        != collect_report(df, 1)
    )


def test_supports_named_weights_and_precomputed_token_counts(spark):
    df = make_documents_df(spark, ROWS).selectExpr("*", "10 AS n_tokens")
    mix = plan_mix(
        df, named_weights({"B": 1, "b": 3}), [800 / len(ROWS)], size="n_tokens"
    )
    mixed_rows = mix.apply(df, mix.budgets[0]).collect()
    assert Counter(row.source for row in mixed_rows) == {"B": 200, "b": 600}
    with pytest.raises(ValueError, match="budgets"):
        mix.report(0.9)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), (7, None, None, "wordless")]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "copies", "target", "col"
    )
    mix = plan_mix(df, round_robin_weights([3, 1, 2]), [2], max_passes=2)
    word_counts = [(row[0], len((row[1] or "").split())) for row in rows]
    assert to_sorted_rows(
        mix.report(2).select("doc_id", "size", "taken")
    ) == to_sorted_rows((doc_id, size, 2 * size) for doc_id, size in word_counts)
    mixed_df = mix.apply(df, 2)
    assert mixed_df.columns == df.columns and mixed_df.count() == 2 * len(
        make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(mixed_df.collect())
    assert (
        plan_mix(make_documents_df(spark, []), round_robin_weights([1]), [1])
        .report(1)
        .collect()
        == []
    )
