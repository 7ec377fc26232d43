"""A quality classifier: a factorisation machine over words, structure and metadata.

Each feature has a weight and a latent vector, and each pair of features in a document contributes
the dot product of their vectors (Rendle, "Factorization Machines", 2010). All pairwise interactions
are computed as (square of sum - sum of squares) / 2, in time linear in the document's features.

The model is fitted on a bounded sample of labelled documents. Its size is fixed by the number of
hash buckets; it is broadcast, and scoring is a map over the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, pmod, xxhash64

from staymart.functions.names import as_column
from staymart.llm.batches import (
    GOLDEN_GAMMA,
    TextBatch,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_struct_array,
    count_unique,
)
from staymart.llm.fitting import Adam, sigmoid
from staymart.llm.frames import bounded_sample, checkpoint_to_parquet

_WORD_BITS = 15
_WORD_BUCKETS = 2**_WORD_BITS
_METADATA_BUCKETS = 2**10
_STATISTICS_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
# Byte classes whose frequencies in a text are among its structural statistics.
_BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".?",
    b",;:'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
_NUM_STATISTICS = len(_BYTE_KINDS) + 5
_NUM_FEATURES = _STATISTICS_OFFSET + _NUM_STATISTICS
_KIND_BITS = np.array(
    [
        sum(1 << bit for bit, kind in enumerate(_BYTE_KINDS) if byte in kind)
        for byte in range(256)
    ],
    np.uint8,
)
_BATCH_ROWS = 128


class SparseRows(NamedTuple):
    """CSR matrix: row `i` has the `features` and `values` at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(lengths, self.offsets[row_indices])
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: `weights[0]` is the linear term, and each other row is a latent factor."""

    bias: np.ndarray
    weights: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    metadata: tuple[str, ...]

    def standardise(self, rows: SparseRows) -> SparseRows:
        values = (rows.values - self.centres.take(rows.features)) / self.scales.take(
            rows.features
        )
        return rows._replace(values=values.clip(-3, 3))

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias and weights."""
        logits, terms, sums = self._forward(rows)
        errors = (sigmoid(logits) - labels) / len(labels)
        row_ids = segment_ids(rows.offsets)
        entry_grads = sums.take(row_ids, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= errors[row_ids] * rows.values
        weight_grads = [
            np.bincount(rows.features, grad, _NUM_FEATURES) for grad in entry_grads
        ]
        return errors.sum(), np.array(weight_grads, np.float32)

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.features, axis=1) * rows.values
        sums = segment_sums(terms, rows.offsets, float)
        sum_of_squares = segment_sums(
            np.square(terms[1:]).sum(axis=0), rows.offsets, float
        )
        interactions = (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
        return self.bias + sums[0] + interactions, terms, sums


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Fit on at most `max_rows` of the `documents` whose `doc_id` has a 0 or 1 in `labels`.

    `metadata` lists document columns to use as categorical features, with null as its own category.
    Null ids and labels are skipped, conflicting labels are averaged, and duplicate documents count
    once. With no labelled documents, the model scores everything 0.5.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(avg(as_column(label)).alias("label")).dropna()
    )
    doc_labels = checkpoint_to_parquet(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id"), "labels"
    )
    sampled_labels = broadcast(bounded_sample(doc_labels, max_rows, seed, "doc_id"))
    inputs = documents.select("doc_id", "text", _metadata_features(metadata)).join(
        sampled_labels, "doc_id"
    )

    def featurise_batch(texts: TextBatch, categories: pa.Array) -> pa.Array:
        offsets, features, values = _extract_features(texts, categories)
        return to_struct_array(
            features=to_list_array(features, offsets),
            values=to_list_array(values, offsets),
        )

    schema = "features array<int>, values array<float>"
    features_col = map_texts(lambda: featurise_batch, schema, "text", col("categories"))
    examples = inputs.distinct().select("doc_id", "label", features_col.alias("row"))
    examples = examples.orderBy(xxhash64("doc_id", "row")).limit(max_rows)
    table = examples.select("label", "row.*").toArrow()
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    rows = SparseRows(
        lengths_to_offsets(features.value_lengths().to_numpy()),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return _fit_model(
        rows, table["label"].to_numpy(), tuple(metadata), rank, steps, seed
    )


def score_quality(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that the full text has label 1.

    A null text is scored as empty text, using its statistics and metadata. Rows are scored
    independently, so duplicates get the same score. All other columns are preserved.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: TextBatch, categories: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_params.value)
        return pa.array(
            sigmoid(
                local_model.logits(
                    local_model.standardise(_extract_features(texts, categories))
                )
            )
        )

    categories = _metadata_features(model.metadata)
    return documents.withColumn(
        output_col, map_texts(lambda: score_batch, "double", "text", categories)
    )


def _fit_model(
    rows: SparseRows,
    labels: np.ndarray,
    metadata: tuple,
    rank: int,
    steps: int,
    seed: int,
) -> QualityModel:
    weights = np.zeros((1 + rank, _NUM_FEATURES), np.float32)
    centres = np.zeros(_NUM_FEATURES, np.float32)
    scales = np.ones(_NUM_FEATURES, np.float32)
    model = QualityModel(np.zeros(1), weights, centres, scales, metadata)
    if not len(labels):
        return model
    statistics = rows.values[rows.features >= _STATISTICS_OFFSET].reshape(
        -1, _NUM_STATISTICS
    )
    centres[_STATISTICS_OFFSET:] = statistics.mean(axis=0)
    scales[_STATISTICS_OFFSET:] = 2 * statistics.std(axis=0) + 0.05
    rows = model.standardise(rows)
    rng = np.random.default_rng(seed)

    weights[1:] = rng.normal(0, 0.01, weights[1:].shape)
    # L2 penalty (a Gaussian prior), stronger on the many hashed features than the few statistics.
    l2_penalty = np.where(np.arange(_NUM_FEATURES) < _STATISTICS_OFFSET, 3, 0.3).astype(
        np.float32
    )
    optimiser = Adam([model.bias, weights], rate=0.05, steps=steps)
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        bias_grad, weight_grads = model.gradients(
            rows.take(batch_indices), labels[batch_indices]
        )
        optimiser.step([bias_grad, weight_grads + weights * (l2_penalty / len(labels))])
    return model


def _metadata_features(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(name), as_column(name).cast("string")) for name in metadata)
    features = (
        _WORD_BUCKETS + pmod(hashed, lit(_METADATA_BUCKETS)) for hashed in hashes
    )
    return array(*features).cast("array<int>").alias("categories")


def _extract_features(texts: TextBatch, categories: pa.Array) -> SparseRows:
    """Return each text's L2-normalised hashed word features, then its metadata and statistics."""
    words, word_offsets = texts.word_hashes()
    offsets, buckets, counts = _count_hashes_per_text(words, word_offsets, _WORD_BITS)
    n_bytes = np.diff(texts.offsets)
    n_words = np.diff(word_offsets)
    term_freqs = counts / np.repeat(n_words, np.diff(offsets))

    kind_bits = _KIND_BITS.take(texts.bytes)
    max_term_freqs = np.zeros(len(texts))
    kind_masks = (kind_bits >> bit & 1 for bit in range(len(_BYTE_KINDS)))
    np.maximum.at(max_term_freqs, segment_ids(offsets), term_freqs)
    prev_words = np.roll(words, 1)
    prev_words[word_offsets[:-1][n_words > 0]] = 0
    bigram_offsets, _, _ = _count_hashes_per_text(
        prev_words * GOLDEN_GAMMA + words, word_offsets, 40
    )
    statistics = [
        *(
            np.sqrt(segment_sums(mask, texts.offsets, np.int32) / (n_bytes + 1))
            for mask in kind_masks
        ),
        np.log1p(n_words),
        np.log1p(n_bytes / (n_words + 1)),
        np.sqrt(max_term_freqs),
        (np.diff(offsets) + 1) / (n_words + 1),
        (np.diff(bigram_offsets) + 1) / (n_words + 1),
    ]

    metadata = categories.flatten().to_numpy().reshape(len(texts), -1)
    dense_features = np.hstack(
        [
            metadata,
            np.tile(np.arange(_STATISTICS_OFFSET, _NUM_FEATURES), (len(texts), 1)),
        ]
    )
    dense_values = np.column_stack([np.ones(metadata.shape), *statistics])
    insert_positions = np.repeat(offsets[1:], dense_features.shape[1])
    return SparseRows(
        offsets + np.arange(len(offsets)) * dense_features.shape[1],
        np.insert(buckets.astype(np.int32), insert_positions, dense_features.ravel()),
        np.insert(np.sqrt(term_freqs), insert_positions, dense_values.ravel()).astype(
            np.float32
        ),
    )


def _count_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets, values and counts of each text's distinct hashes truncated to `bits` bits."""
    keys, counts = count_unique(
        segment_ids(offsets, np.uint64) << bits | hashes >> (64 - bits)
    )
    start_keys = np.arange(len(offsets), dtype=np.uint64) << bits
    return np.searchsorted(keys, start_keys), keys & (2**bits - 1), counts
