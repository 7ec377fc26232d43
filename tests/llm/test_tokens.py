import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymart.llm.tokens import (
    PrefixCounter,
    count_tokens,
    read_vocabulary,
    truncate_to_token_budget,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        "'",
        "'s",
        "'ll",
        "'re",
        "'ve",
        "'d",
        "l",
        "e",
        "S",
        "the",
        "ing",
        "aaaa",
        "é",
        "中",
        "😀",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "\x00",
        "12",
        "½",
        "!",
        "...",
        "====",
        "́",
    ),
    *("<|endoftext|>", "<|", "endoftext", "|>"),
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def counter(vocabulary) -> PrefixCounter:
    return PrefixCounter(*read_vocabulary(vocabulary))


@pytest.fixture(scope="module")
def encoded_length(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=4))
def test_prefix_counts_match_reference_tokenizer(counter, encoded_length, texts):
    counts, offsets = counter.count(make_texts(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert list(counts[start:end]) == [
            encoded_length(text[:n]) for n in range(len(text) + 1)
        ]


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=-", "中"])
def test_token_count_is_exact_for_long_repeated_text(counter, encoded_length, unit):
    counts, _ = counter.count(make_texts([unit * 20_000]))
    assert counts[-1] == encoded_length(unit * 20_000)


def test_truncates_to_longest_prefix_within_token_budget(
    spark, vocabulary, encoded_length
):
    df = make_documents_df(
        spark, [(n, generate_text(n, 5 * n, "de")) for n in range(6)]
    )
    counts_df = count_tokens(df, vocabulary, budgets=[0, 7, 30], keep_prefixes=True)
    for row in counts_df.withColumn(
        "cut", truncate_to_token_budget("text", "prefix_tokens", 7)
    ).collect():
        token_counts = [encoded_length(row.text[:n]) for n in range(len(row.text) + 1)]
        max_chars = [
            max(n for n, count in enumerate(token_counts) if count <= budget)
            for budget in (0, 7, 30)
        ]
        assert (row.prefix_tokens, row.fitting_chars) == (token_counts, max_chars)
        assert row.cut == row.text[: max_chars[1]]


def test_count_tokens_handles_edge_cases_and_conflicting_columns(
    spark, vocabulary, encoded_length
):
    df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "n_tokens", "counted"
    )
    rows = count_tokens(df, vocabulary).collect()
    assert [row.n_tokens for row in rows] == [
        encoded_length(row[1]) for row in make_edge_case_rows()
    ]
    assert_conflicting_columns_preserved(rows)
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
