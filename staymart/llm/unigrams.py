"""An exact word unigram model, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most
frequent words are broadcast and scored map-side. Only occurrences of the remaining words are
shuffled to join with their counts, so the frequent words never become hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    octet_length,
    size,
    when,
)

from staymart.llm.batches import (
    TextBatch,
    iter_chunks,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    segment_sums,
    to_struct_array,
)
from staymart.llm.frames import checkpoint_to_parquet, pack_row
from staymart.operators.lookup import join_lookup

# Texts are lowercased, so no word can collide with this token.
END = "END"
PSEUDO_COUNT = 0.5

_CHUNK_BYTES = 2**23
_MAX_BUFFERED_COUNTS = 2**20
_MAX_BROADCAST_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramModel:
    """A fitted model. `counts` has one row per `word`; `is_frequent` selects the bounded broadcast subset."""

    counts: DataFrame
    tokens: int
    distinct: int
    is_frequent: Column


def fit_unigrams(
    documents: DataFrame, *, text: str = "text", broadcast_words: int = 2**19
) -> UnigramModel:
    """Count all tokens, splitting on ASCII whitespace, lowercasing A-Z and adding an end token per text.

    Null is treated as empty text, and duplicate rows are all counted. `broadcast_words` only
    controls which counts are broadcast rather than joined, and never changes a score.
    """
    partial_counts = documents.select(sanitize_text(text)).mapInArrow(
        _count_words, "word string, count long"
    )
    # Each task has pre-aggregated its counts, so skip Spark's partial aggregation before the shuffle.
    grouped = partial_counts.repartition("word").groupBy("word")
    counts = checkpoint_to_parquet(
        grouped.agg(F.sum("count").alias("count")), "unigrams"
    )
    is_short = octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    frequency_bucket = when(is_short, length(F.bin("count"))).otherwise(0)
    histogram = (
        counts.groupBy(frequency_bucket).agg(count("*"), F.sum("count")).collect()
    )

    n_tokens = 0
    n_distinct = 0
    min_broadcast_bucket = 65
    for bucket, n_words, n_occurrences in sorted(histogram, reverse=True):
        n_tokens = n_tokens + n_occurrences
        n_distinct = n_distinct + n_words
        if bucket and n_distinct <= broadcast_words:
            min_broadcast_bucket = bucket
    return UnigramModel(
        counts, n_tokens, n_distinct, frequency_bucket >= min_broadcast_bucket
    )


def score_unigrams(
    documents: DataFrame, model: UnigramModel, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, `n_known` and the log10 probability `base_score`, and drop the text column.

    Additive smoothing gives 0.5 to every known token and to a single out-of-vocabulary class. A
    null or empty text has only the end token. Duplicate rows are preserved, and existing columns
    with the output names are replaced. A model fitted on no rows has no vocabulary and scores 0.
    """
    frequent_counts = model.counts.filter(model.is_frequent).toArrow().combine_chunks()
    counts_broadcast = documents.sparkSession.sparkContext.broadcast(frequent_counts)

    def create_batch_scorer():
        frequent_words = (
            counts_broadcast.value["word"].combine_chunks().cast(pa.large_string())
        )
        gains = np.append(
            np.log10(1 + counts_broadcast.value["count"].to_numpy() / PSEUDO_COUNT), 0
        )

        def score_batch(texts: TextBatch) -> pa.Array:
            words, offsets = _tokens(texts)
            word_ids = (
                pc.index_in(words, value_set=frequent_words)
                .fill_null(len(frequent_words))
                .to_numpy()
            )
            rare_indices = np.flatnonzero(word_ids == len(frequent_words))
            return to_struct_array(
                n_tokens=np.diff(offsets),
                gain=segment_sums(gains.take(word_ids), offsets),
                rare=to_list_array(
                    words.take(rare_indices).cast(pa.string()),
                    np.searchsorted(rare_indices, offsets),
                ),
            )

        return score_batch

    schema = "n_tokens bigint, gain double, rare array<string>"
    partial_scores = documents.select(
        pack_row(documents, text, "n_tokens", "n_known", "base_score"),
        map_texts(create_batch_scorer, schema, text, chunk_bytes=_CHUNK_BYTES).alias(
            "part"
        ),
    )
    # Checkpoint the generated row IDs so that both sides of the join see the same values.
    with_ids = partial_scores.select(
        "row", "part.*", monotonically_increasing_id().alias("number")
    )
    with_ids = checkpoint_to_parquet(with_ids, "scores")

    rare_words = with_ids.select("number", explode("rare").alias("word"))
    rare_counts = join_lookup(
        rare_words, model.counts.filter(~model.is_frequent), ["word"], how="inner"
    )
    rare_scores = rare_counts.groupBy("number").agg(
        count("*").alias("rare_known"),
        F.sum(F.log10(1 + col("count") / PSEUDO_COUNT)).alias("rare_gain"),
    )
    oov_log_prob = log10(
        PSEUDO_COUNT / (model.tokens + PSEUDO_COUNT * (model.distinct + 1))
    )
    scored = with_ids.withColumn("rare", size("rare")).join(
        rare_scores, "number", "left"
    )
    return scored.select(
        "row.*",
        "n_tokens",
        expr("n_tokens - rare + coalesce(rare_known, 0) AS n_known"),
        (expr("gain + coalesce(rare_gain, 0)") + col("n_tokens") * oov_log_prob).alias(
            "base_score"
        ),
    )


def _tokens(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the tokens of all texts, and each text's offset into it."""
    end_token, separator = (pa.scalar(value, pa.large_string()) for value in (END, " "))
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.strings), end_token, separator
    )
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return words.flatten(), lengths_to_offsets(words.value_lengths().to_numpy())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts).group_by(
            "values", use_threads=False
        )
        sums = groups.aggregate([("counts", "sum")])
        words = sums["values"].cast(pa.string())
        return pa.table({"word": words, "count": sums["counts_sum"]}).to_batches()

    buffer = []
    for batch in batches:
        for _, texts in iter_chunks(batch[0], _CHUNK_BYTES):
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
            buffer.append(
                pa.RecordBatch.from_struct_array(pc.value_counts(_tokens(texts)[0]))
            )
    if buffer:
        yield from merge_counts(buffer)
