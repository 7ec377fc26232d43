import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm.batches import iter_chunks, map_texts
from staymart.llm.frames import bounded_sample
from tests.llm.support import make_texts


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB1é😀 .\n", max_size=12), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(strings):
    words = [re.findall(r"[^ .\n]+", text.lower()) for text in strings]
    hashes, offsets = make_texts(strings).word_hashes()
    assert list(offsets[1:] - offsets[:-1]) == list(map(len, words))
    flat_words = sum(words, [])
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_iter_chunks_yields_each_text_once_without_splitting():
    strings = pa.array(["skipped", "aa", "", "b" * 50, "cc", "dd", "ee"])[1:]
    chunks = [texts.strings.to_pylist() for _, texts in iter_chunks(strings, 4)]
    assert chunks == [["aa", ""], ["b" * 50], ["cc", "dd"], ["ee"]]


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    # Synthetic data: the second text is invalid UTF-8.
    df = spark.sql("SELECT * FROM VALUES (NULL), (string(X'61FF62')) AS t(text)")
    identity_expr = map_texts(
        lambda: lambda texts: texts.strings.cast("str"), "string", "text"
    )
    result_df = df.select(identity_expr)
    assert [row[0] for row in result_df.collect()] == ["", "a�b"]


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), 40, 7, "id").collect()
        for n in (1, 6)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == 40
    assert bounded_sample(spark.range(30), 40, 7, "id").count() == 30
