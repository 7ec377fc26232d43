import pickle
import re
from collections import Counter
from math import copysign, log, log10
from random import Random
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm.batches import CHUNK_ROWS, GOLDEN_GAMMA, TextBatch
from staymart.llm.context_mixing import fit_contexts, score_texts, compute_surprisals
from staymart.llm.unigrams import fit_unigrams, score_unigrams
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows

TRAINING_ROWS = [(n, generate_text(n, 400)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_contexts(make_documents_df(spark, TRAINING_ROWS)).frequent


def bits_per_byte(text: str, model) -> float:
    return (
        compute_surprisals(make_texts([text]), model)[0]
        / log(2)
        / (len(text.encode()) + 1)
    )


def test_unseen_in_distribution_text_has_lowest_bits_per_byte(model):
    text = generate_text("unseen", 300)
    assert bits_per_byte(text, model) < 2.4
    assert (
        min(
            bits_per_byte(other, model)
            for other in (text[::-1], generate_text(0, 300, "de"))
        )
        > 3
    )


def test_model_adapts_online_within_a_text(model):
    foreign_text = generate_text(0, 100, "de")
    assert bits_per_byte(foreign_text * 30, model) < 0.6 * bits_per_byte(
        foreign_text, model
    )


def test_short_text_probabilities_sum_to_at_most_one(spark):
    model = fit_contexts(
        make_documents_df(spark, enumerate(["", "a", "b", "ab"] * 200))
    ).frequent
    ascii_chars = [chr(code_point) for code_point in range(128)]
    strings = ["", *ascii_chars, *(a + b for a in "ab" for b in ascii_chars)]
    probabilities = dict(
        zip(strings, np.exp(-compute_surprisals(TextBatch(pa.array(strings)), model)))
    )
    assert 0.95 < sum(probabilities.values()) <= 1
    assert all(abs(probabilities[text] - 0.25) < 0.02 for text in ("", "a", "b", "ab"))


def test_scores_are_independent_of_batching_and_partitioning(spark, model):
    strings = [generate_text(n, 90 + n) for n in range(40)]
    unbatched_scores = [
        compute_surprisals(make_texts([text]), model)[0] for text in strings
    ]
    assert list(compute_surprisals(make_texts(strings), model)) == unbatched_scores
    refit_model = fit_contexts(
        make_documents_df(spark, TRAINING_ROWS).repartition(5)
    ).frequent
    for actual, expected in zip(refit_model, model, strict=True):
        assert np.array_equal(actual.runs, expected.runs) and np.array_equal(
            actual.log_odds, expected.log_odds
        )


def test_unrelated_contexts_do_not_affect_score(spark):
    # The synthetic noise shares no bytes with the scored text and has the same prefix as the control rows.
    noise = [
        "#" + "".join(Random(n).choices(ascii_uppercase, k=5000)) for n in range(40)
    ]
    scores = []
    for extra_texts in (noise, ["#"] * len(noise)):
        model = fit_contexts(
            make_documents_df(spark, [*TRAINING_ROWS[:5], *enumerate(extra_texts)])
        )
        scores.append(
            score_texts(
                make_documents_df(spark, [(1, generate_text("new", 300))]), model
            )
            .first()
            .score
        )
    assert scores[0] == scores[1]


def test_predictions_match_brute_force_bit_counts(spark):
    def iter_bits(text: str, order: int):
        data = b"\xff" * order + text.encode() + b"\xff"
        for pos in range(order, len(data)):
            bit_string = f"{data[pos]:08b}"
            yield from (
                (data[pos - order : pos], bit_string[:n], bit_string[n])
                for n in range(8)
            )

    training_texts = ["", "\0\0a", generate_text(1, 200), generate_text(2, 200, "ru")]
    unseen_text = (
        generate_text(1, 30) + generate_text(3, 50, "de") + generate_text(4, 50, "ru")
    )
    for predictor in fit_contexts(
        make_documents_df(spark, enumerate(training_texts)), orders=(1, 3, 7)
    ).frequent:
        counts = Counter(
            bit for text in training_texts for bit in iter_bits(text, predictor.order)
        )
        bits, expected = list(iter_bits(unseen_text, predictor.order)), []
        for context, prefix, _ in bits:
            zeros, ones = (counts[context, prefix, bit] for bit in "01")
            scaled_log_odds = 12 * log((ones + 0.3) / (zeros + 0.3))
            expected.append(
                copysign(max(round(abs(scaled_log_odds)), 1), scaled_log_odds)
                if zeros + ones
                else 0
            )
        ngrams = [
            int.from_bytes(history, "little") << 8 | int(a + b, 2)
            for history, a, b in bits[7::8]
        ]
        assert (
            predictor.predict(np.array(ngrams, np.uint64)).view(np.int8).tolist()
            == expected
        )


def test_predict_all_matches_per_order_predictions(model):
    data = (
        b"\xff" * 5
        + (
            TRAINING_ROWS[0][1]
            + generate_text("unseen", 200)
            + generate_text(0, 50, "ru")
        ).encode()
    )

    def pack_ngrams(order: int) -> np.ndarray:
        contexts = (
            int.from_bytes(data[pos - order : pos], "little")
            for pos in range(5, len(data))
        )
        return np.array(
            [context << 8 | byte for context, byte in zip(contexts, data[5:])],
            np.uint64,
        )

    expected = [predictor.predict(pack_ngrams(predictor.order)) for predictor in model]
    assert np.array_equal(model[-1].predict_all(pack_ngrams(5)).T, expected)


def test_known_ngrams_rarely_fall_back_to_binary_search(model, monkeypatch):
    highest_order, searched_ngrams = model[-1], []
    original_search = type(highest_order)._search

    def spy_search(predictor, ngrams):
        searched_ngrams.extend(ngrams)
        return original_search(predictor, ngrams)

    monkeypatch.setattr(type(highest_order), "_search", spy_search)
    assert np.array_equal(
        highest_order.predict(highest_order.runs), highest_order.log_odds
    )
    assert len(searched_ngrams) < 0.06 * len(highest_order.runs)


def test_unpickled_model_owns_its_memory_and_scores_identically(model):
    unpickled_model = pickle.loads(pickle.dumps(model, 5))
    texts = make_texts([generate_text("unseen", 300)])
    assert all(predictor.slots.flags.owndata for predictor in unpickled_model)
    assert compute_surprisals(texts, unpickled_model) == compute_surprisals(
        texts, model
    )


def compute_reference_nats(text: str, model, cells: int) -> float:
    """Compute one text's surprisal, applying the mixer and its correction byte by byte in float64."""
    data = b"\xff" * 5 + text.encode() + b"\xff"
    positions = range(5, len(data))

    def pack_context(pos: int, order: int) -> int:
        return int.from_bytes(data[pos - order : pos], "little")

    def predict_log_odds(predictor) -> np.ndarray:
        ngrams = np.array(
            [pack_context(pos, predictor.order) << 8 | data[pos] for pos in positions],
            np.uint64,
        )
        return predictor.predict(ngrams).view(np.int8).reshape(-1, 8) / 12

    priors = np.array([[1, 4, 16, 0], [1, 4, 16, 64], [1, 4, 16, 64]])[
        ..., None
    ].repeat(8, axis=2)
    weights = priors / priors.sum(axis=1, keepdims=True)
    gradients = np.zeros(priors.shape)
    gate_counts, nats = np.full((3, 1, 1), 500), 0
    errors = np.zeros(cells + 256)
    variances = np.full(cells + 256, 6.0)
    for pos, inputs in zip(
        positions,
        np.stack([predict_log_odds(predictor) for predictor in model], axis=1),
    ):
        if pos - 5 in (128, 256, 512, 1024, 2048) or (pos - 5) % 4096 == 0:
            weights += (2 * gradients / gate_counts).clip(-0.2, 0.2)
            gradients[:], corrections = 0, (errors / variances).clip(-4, 4)
        in_word = 127 < data[pos - 1] < 255 or data[pos - 1 : pos].isalnum()
        gate = 2 - in_word if inputs[-1].any() else 0
        nodes, bits = divmod(256 + data[pos] >> np.arange(7, -1, -1), 2)
        cell_indices = (
            nodes + pack_context(pos, 2) * int(GOLDEN_GAMMA) % 2**64 * cells // 2**64
        )
        logits = (weights[gate] * inputs).sum(axis=0).clip(-20, 20)
        nats += np.log1p(
            np.exp((1 - 2 * bits) * (logits + corrections[cell_indices]))
        ).sum()
        probabilities = 1 / (1 + np.exp(-logits))
        gate_counts[gate] += 1
        gradients[gate] += (bits - probabilities) * inputs
        errors[cell_indices] += bits - probabilities
        variances[cell_indices] += probabilities * (1 - probabilities)
    return nats


@pytest.mark.parametrize(
    "sizes, cells",
    [([0, 15, 1], 2**6), (range(2050, 2300, 25), 2**13), ([32_768, 36_000], 2**16)],
)
def test_batched_scores_match_byte_by_byte_reference(model, sizes, cells):
    strings = [
        (generate_text(size, 40).upper() + generate_text(size, size))[:size]
        for size in sizes
    ]
    expected = [compute_reference_nats(text, model, cells) for text in strings]
    assert list(compute_surprisals(make_texts(strings), model)) == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize("broadcast_runs", [0, 2000])
def test_context_scores_are_independent_of_broadcast_limit(
    spark, cluster_plans, broadcast_runs
):
    training_df = make_documents_df(spark, make_edge_case_rows())
    df = with_conflicting_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), (7, generate_text(7, 50, "ru"))]
        ),
        "rare",
    )
    model = fit_contexts(training_df, broadcast_runs=broadcast_runs)
    assert sum(len(predictor.runs) for predictor in model.frequent) <= broadcast_runs
    assert not model.rare.isEmpty()
    assert to_sorted_rows(score_texts(df, model)) == to_sorted_rows(
        score_texts(df, fit_contexts(training_df))
    )


def test_context_mixing_handles_edge_case_rows(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "score", "nats"
    )
    rows = score_texts(df, fit_contexts(df)).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        -np.inf < row.score < 0 for row in rows
    )
    assert rows[0].score == rows[1].score and rows[4].score == rows[5].score
    assert_conflicting_columns_preserved(rows)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_contexts(empty_df)
    scored_df = score_texts(make_documents_df(spark, [(1, "abc")]), model)
    assert scored_df.first().bits_per_byte == pytest.approx(8)
    assert score_texts(empty_df, model).collect() == []


def tokenize(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


@pytest.mark.parametrize("broadcast_words", [0, 200, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, broadcast_words):
    training_rows = [
        *make_edge_case_rows(),
        (7, f"\vEND end É é\x1f\xa0x {'long' * 20} "),
    ]
    scoring_rows = [*training_rows, (8, f"never seen É {'long' * 20}")]
    counts = Counter(token for row in training_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0],
            len(tokens := tokenize(row[1])),
            sum(token in counts for token in tokens),
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for row in scoring_rows
    ]
    model = fit_unigrams(
        make_documents_df(spark, training_rows), broadcast_words=broadcast_words
    )
    assert model.counts.filter(model.is_frequent).count() <= broadcast_words
    scored_df = score_unigrams(
        with_conflicting_columns(make_documents_df(spark, scoring_rows), "number"),
        model,
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert_conflicting_columns_preserved(scored_df.collect())


def test_unigrams_are_exact_across_chunk_boundaries(spark):
    rows = [(n, "a" if n < CHUNK_ROWS else "B c b") for n in range(CHUNK_ROWS + 2)]
    df = make_documents_df(spark, rows).select("doc_id", "text").coalesce(1)
    model = fit_unigrams(df)
    counts = {"a": CHUNK_ROWS, "b": 4, "c": 2, "END": len(rows)}
    assert dict(model.counts.collect()) == counts
    smoothed_total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected_score = sum(
        log10((counts[token] + 0.5) / smoothed_total)
        for token in ("b", "c", "b", "END")
    )
    last_rows = sorted(score_unigrams(df, model).collect())[-2:]
    assert_same_rows(last_rows, [(n, 4, 4, expected_score) for n, _ in rows[-2:]])


def test_unigrams_handle_empty_corpus(spark):
    model = fit_unigrams(make_documents_df(spark, []))
    assert score_unigrams(make_documents_df(spark, [(1, "a b")]), model).first()[
        -3:
    ] == (3, 0, 0)
    assert score_unigrams(make_documents_df(spark, []), model).collect() == []
