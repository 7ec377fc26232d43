"""Language identification using multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of labelled texts and Spark sums the counts. The model is a (languages,
hash buckets) matrix of log probabilities, whose size is independent of corpus size. It is
broadcast, and each batch of texts is scored by multiplying a sparse count matrix by it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from staymart.functions.names import as_column
from staymart.llm.batches import (
    TextBatch,
    iter_chunks,
    map_code_points,
    map_texts,
    segment_ids,
    sanitize_text,
    segment_sums,
    to_struct_array,
    count_unique,
)
from staymart.llm.frames import pack_row

UNDETERMINED = "und"
# The model takes half a megabyte per language, so this caps the broadcast size.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    documents: DataFrame,
    *,
    smoothing: float = 0.05,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit the model in a single pass over the full text of every labelled document.

    Rows with a null label, and texts that are null or contain no letters, are ignored. Rows are
    not deduplicated. With no usable training data, the model has no languages.
    """
    language = as_column(label).cast("string").alias("language")
    labelled_df = documents.select(sanitize_text(text).alias("text"), language).dropna(
        subset="language"
    )
    label_rows = (
        labelled_df.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} holds more than {MAX_LANGUAGES} languages."
        )
    languages = sorted(row.language for row in label_rows)
    # Each language has one counter per bucket, plus a final one for its document count.
    row_width = _NUM_BUCKETS + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(len(languages) * row_width, np.int64)
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                row_starts = batch["language"][rows].to_numpy() * row_width
                offsets, buckets, counts = _count_ngrams(texts)
                np.add.at(
                    cell_counts,
                    np.repeat(row_starts, np.diff(offsets)) + buckets,
                    counts,
                )
                np.add.at(
                    cell_counts, row_starts[np.diff(offsets) > 0] + _NUM_BUCKETS, 1
                )
        nonzero_cells = np.flatnonzero(cell_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "count": cell_counts[nonzero_cells]}
        )

    language_id = (
        array_position(lit(languages).cast("array<string>"), col("language")) - 1
    )
    totals = (
        labelled_df.withColumn("language", language_id)
        .mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    count_matrix = np.zeros((len(languages), row_width))
    count_matrix.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    seen_ids = np.flatnonzero(count_matrix[:, -1])
    ngram_counts = count_matrix[seen_ids, :-1] + smoothing
    doc_counts = count_matrix[seen_ids, -1]
    return LanguageModel(
        [languages[index] for index in seen_ids],
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the full text's most likely language as `lang_pred` and its probability as `score`.

    Texts that are null or contain no letters get `und` with score 0, as does every text if the
    model has no languages. Ties go to the language that sorts first. Predictions depend only on
    the text, so duplicates get the same result. Existing `lang_pred` and `score` columns are
    replaced, and all others are preserved.
    """
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors

    def predict_batch(texts: TextBatch) -> pa.Array:
        offsets, buckets, counts = _count_ngrams(texts)
        label_ids = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(log_priors):
            counts, has_letters = counts.astype(np.float32), np.diff(offsets) > 0
            terms_by_language = (
                row.take(buckets) * counts for row in broadcast_log_probs.value
            )
            log_likelihoods = [
                segment_sums(terms, offsets, float) for terms in terms_by_language
            ]
            # Each character appears in n-grams of every length, so rescale to avoid overcounting.
            logits = (
                np.stack(log_likelihoods, axis=1)[has_letters] / _MAX_NGRAM_LENGTH
                + log_priors
            )
            label_ids[has_letters] = logits.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(lang_pred=pa.array(labels).take(label_ids), score=scores)

    prediction = map_texts(
        lambda: predict_batch, "lang_pred string, score double", text
    ).alias("verdict")
    row = pack_row(documents, "lang_pred", "score")
    return documents.select(row, prediction).select("row.*", "verdict.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    *,
    min_score: float = 0.65,
    text: str = "text",
) -> DataFrame:
    """Keep documents predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Rows are returned unchanged.
    """
    packed_df = documents.select(pack_row(documents), as_column(text).alias("text"))
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    scored_df = identify_language(packed_df, model)
    return scored_df.filter(is_allowed & (col("score") >= min_score)).select("row.*")


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _SPACE


def _count_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse (texts, buckets) count matrix in CSR form: row offsets, buckets and counts.

    N-grams do not cross word boundaries, and each word is padded with a space on both sides.
    """
    code_points, offsets = texts.code_points()
    chars = np.insert(
        map_code_points(code_points, _normalize_character, np.uint32), offsets, _SPACE
    )
    # Each text includes its leading space. The text index is packed into the bits above the bucket.
    text_bits = (
        segment_ids(offsets + np.arange(len(offsets)), np.uint32) << _BUCKET_BITS
    )
    is_letter = chars != _SPACE
    ngram_masks = is_letter[:-1], is_letter[:-1] | is_letter[1:], is_letter[1:-1]

    keys, hashes = [], np.zeros(len(chars), np.uint32)
    for shift, mask in enumerate(ngram_masks):
        hashes = hashes[: len(mask)]
        hashes = (
            (hashes ^ (hashes >> 15)) + chars[shift : shift + len(mask)]
        ) * _HASH_MULTIPLIER
        keys.append((text_bits[: len(mask)] | (hashes >> (32 - _BUCKET_BITS)))[mask])
    keys, counts = count_unique(np.concatenate(keys))
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return offsets, (keys & (_NUM_BUCKETS - 1)).astype(np.int64), counts
