"""A byte-level language model using logistic context mixing, as in Mahoney's PAQ compressors.

Texts are modeled as bit sequences. Each predictor estimates the odds of the next bit from how often
it followed the preceding bytes in the training corpus. A mixer takes a weighted sum of their log
odds, using a weight set selected by a gate. A final stage corrects the mixed odds based on earlier
errors in the same short context.

The predictors are count-based, so Spark can aggregate them over the corpus in any order. The mixer
and the correction stage are trained online and reset for each text. A score is therefore a true
probability of the text, independent of the other scored texts and of the partitioning. To allow
NumPy vectorization, updates are applied per block, starting with short blocks.

The number of contexts grows with the corpus, so they are stored in a table, keyed by their raw
bytes to avoid collisions. The most frequent contexts are broadcast, up to a size limit. The rest
are joined to the texts that contain them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from staymart.llm.batches import (
    GOLDEN_GAMMA,
    TextBatch,
    iter_chunks,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    segment_ids,
    sanitize_text,
    count_unique,
)
from staymart.llm.frames import checkpoint_to_parquet, pack_row
from staymart.operators.lookup import join_lookup

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
_BOUNDARY_BYTE = 0xFF
_HISTORY_BYTES = 8
# Per bit position, most significant first: the bits remaining (inclusive) and the bit mask.
_BITS_LEFT = np.arange(8, 0, -1, dtype=np.int32)[:, None, None]
_BIT_MASKS = (1 << _BITS_LEFT - 1).astype(np.uint8)
# Indexed by the XOR of two n-grams, capped at 256. Selects predictions made from a shared prefix.
_SHARED_PREFIX_MASKS = np.array(
    [256 ** min(9 - xor.bit_length(), 8) - 1 for xor in range(257)], np.uint64
)

_COUNT_CHUNK_BYTES = 2**22
_MAX_BUFFERED_COUNTS = 2**20
_PSEUDO_COUNT = 0.3
# Scale factor for quantizing log odds to one byte. Zero is reserved for unseen contexts.
_STEPS_PER_LOGIT = 12
# Number of hash slots to probe before falling back to binary search.
_MAX_PROBES = 3

_SCORE_CHUNK_BYTES = 2**24
_BYTES_PER_STEP = 2**17
_WIDTH_ALIGNMENT = 16
_SHORTEST_BLOCK, _LONGEST_BLOCK = 128, 4096
_PREDICTION_WIDTH = 8 * _LONGEST_BLOCK
# Maximum bytes mixed at once, sized so that the float buffers fit in the CPU cache.
_TILE_BYTES = 2 * _LONGEST_BLOCK
_CACHE_LINE = 64
_NUM_GATES = 3
_GATE_INDICES = np.arange(_NUM_GATES, dtype=np.uint8)[:, None]
_GATE_BY_PREVIOUS_BYTE = np.array(
    [
        1 if 127 < byte < _BOUNDARY_BYTE or bytes([byte]).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)
_MIXER_RATE, _MIXER_PRIOR_BYTES = 2.0, 500
_CORRECTION_PRIOR, _CORRECTION_CELLS = 6.0, 2**16


class Predictor:
    """In-memory n-gram table for one order. An n-gram (run) packs a context above its next byte."""

    def __init__(self, order: int, contexts: pa.StructArray):
        keys, first_indices = np.unique(
            contexts.field("context").to_numpy(), return_index=True
        )
        matches_order = keys & 7 == order
        contexts = contexts.take(first_indices[matches_order])
        symbols = contexts.field("symbols")
        sizes = symbols.value_lengths().to_numpy()
        self.order = order
        ngrams = (keys[matches_order] >> 3 << 8).repeat(
            sizes
        ) | symbols.flatten().to_numpy()
        log_odds = contexts.field("log_odds").flatten().to_numpy()
        # Store each n-gram and its data in one row, so a single memory read fetches both.
        self.rows = np.column_stack([ngrams, log_odds]).view("<u8")
        self.slots = _build_hash_table(
            self.runs, contexts.field("count").to_numpy().repeat(sizes)
        )

    def __setstate__(self, state: dict) -> None:
        # Unpickled arrays don't own their memory. Copies use huge pages, which speed random reads.
        for name in list(state):
            value = state.pop(name)
            setattr(
                self, name, value.copy() if isinstance(value, np.ndarray) else value
            )

    @property
    def runs(self) -> np.ndarray:
        return self.rows[:, 0]

    @property
    def log_odds(self) -> np.ndarray:
        return self.rows[:, 1]

    def predict(self, ngrams: np.ndarray) -> np.ndarray:
        """Return packed log odds of a 1 for each n-gram's last 8 bits, or 0 for unseen contexts."""
        if not len(self.rows):
            return np.zeros_like(ngrams)
        rows, misses = self._guess(ngrams)
        rows[misses, 1] = self._search(ngrams[misses])
        return rows[:, 1].copy()

    def _guess(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probe the hash table, returning a candidate row per n-gram and the indices of misses."""
        slots = _hash_to_slots(ngrams, len(self.slots))
        rows = self._rows_at(slots)
        misses = np.flatnonzero(rows[:, 0] != ngrams)
        for probe in range(1, _MAX_PROBES):
            rows[misses] = candidates = self._rows_at(slots[misses] ^ probe)
            misses = misses[candidates[:, 0] != ngrams[misses]]
        return rows, misses

    def _rows_at(self, slots: np.ndarray) -> np.ndarray:
        return self.rows.take(self.slots.take(slots, mode="wrap"), axis=0, mode="wrap")

    def _search(self, ngrams: np.ndarray) -> np.ndarray:
        # An n-gram's longest bit-prefix match is always one of its two neighbors in sort order.
        indices = np.searchsorted(self.runs, ngrams) - np.arange(2)[:, None]
        neighbors = self.rows.take(indices, axis=0, mode="clip")
        xors = np.minimum(neighbors[..., 0] ^ ngrams, 256).view(np.int64)
        upper, lower = neighbors[..., 1] & _SHARED_PREFIX_MASKS.take(xors)
        return upper | lower


class LongestMatchPredictor(Predictor):
    """Predicts all orders in one lookup, since the suffixes of a known n-gram are also known."""

    def __init__(
        self, order: int, contexts: pa.StructArray, lower_orders: Sequence[Predictor]
    ):
        super().__init__(order, contexts)
        self.shorter = lower_orders
        next_lower = lower_orders[-1]
        suffix_indices = np.searchsorted(
            next_lower.runs, _truncate_contexts(self.runs, order - next_lower.order)
        )
        # The unused fourth column lets NumPy copy a row in a single move.
        self.rows = np.pad(self.rows, [(0, 0), (0, 2)])
        self.rows[:, 2] = suffix_indices
        self.of_endings = self._predict_shorter(next_lower.runs, next_lower.order)[:-1]

    def predict_all(self, ngrams: np.ndarray) -> np.ndarray:
        """Return predictions for the n-grams, with one contiguous column per order."""
        if not len(self.rows):
            return self._predict_shorter(ngrams, self.order).T
        rows, misses = self._guess(ngrams)
        predictions = np.empty((len(self.shorter) + 1, len(ngrams)), np.uint64)
        self.of_endings.take(
            rows[:, 2].view(np.int64), axis=1, mode="wrap", out=predictions[:-1]
        )
        predictions[-1] = rows[:, 1]
        missed_ngrams, inverse = np.unique(ngrams[misses], return_inverse=True)
        fallback = self._predict_shorter(missed_ngrams, self.order)
        fallback[-1] = self._search(missed_ngrams)
        predictions[:, misses] = fallback.take(inverse, axis=1)
        return predictions.T

    def _predict_shorter(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        predictions = np.zeros((len(self.shorter) + 1, len(ngrams)), np.uint64)
        for row, predictor in zip(predictions, self.shorter):
            row[:] = predictor.predict(
                _truncate_contexts(ngrams, order - predictor.order)
            )
        return predictions


@dataclass(frozen=True)
class ContextModel:
    """A fitted model. Each context is either in its order's `frequent` predictor or in `rare`."""

    frequent: tuple[Predictor, ...]
    rare: DataFrame | None


def fit_contexts(
    documents: DataFrame,
    *,
    orders: Sequence[int] = (1, 2, 3, 5),
    broadcast_runs: int = 2**22,
    text: str = "text",
) -> ContextModel:
    """Fit a model by counting each bit given the preceding bytes, for each length in `orders`.

    Null texts are treated as empty and duplicate rows are counted. Empty input gives an empty model.
    At most `broadcast_runs` (context, next byte) pairs are broadcast, at about 50 bytes each. This
    limit only determines which counts are broadcast and which are joined; it never affects scores.
    """
    orders = tuple(sorted(set(orders)))
    if len(orders) < 2 or orders[0] < 1 or orders[-1] >= _HISTORY_BYTES:
        raise ValueError("Give two or more orders from 1 to 7.")

    partial_counts = documents.select(sanitize_text(text)).mapInArrow(
        lambda batches: _count_runs(batches, orders),
        "context long, symbol short, count long",
    )
    counts = (
        partial_counts.repartition("context")
        .groupBy("context", "symbol")
        .agg(expr("sum(count) n"))
    )
    grouped = counts.groupBy("context").agg(
        expr("sum(n) AS count"),
        expr("sort_array(collect_list(struct(symbol, n))) AS next"),
    )
    symbols = col("next.symbol").alias("symbols")
    log_odds = arrow_udf(_compute_log_odds, "array<bigint>")(
        "next.symbol", "next.n"
    ).alias("log_odds")
    contexts = checkpoint_to_parquet(
        grouped.select("context", "count", symbols, log_odds), "contexts"
    )

    count_bucket = length(F.bin("count"))
    bucket_sizes = (
        contexts.groupBy(count_bucket).agg(F.sum(F.size("symbols"))).collect()
    )
    num_ngrams, min_bucket = 0, 65
    for bucket, size in sorted(bucket_sizes, reverse=True):
        num_ngrams += size
        if num_ngrams <= broadcast_runs:
            min_bucket = bucket
    frequent = (
        contexts.filter(count_bucket >= min_bucket).select(struct("*")).toArrow()[0]
    )
    frequent = frequent.combine_chunks()
    rare = (
        contexts.filter(count_bucket < min_bucket)
        if num_ngrams > broadcast_runs
        else None
    )
    lower_orders = [Predictor(order, frequent) for order in orders[:-1]]
    return ContextModel(
        (*lower_orders, LongestMatchPredictor(orders[-1], frequent, lower_orders)), rare
    )


def score_texts(
    documents: DataFrame, model: ContextModel, text: str = "text"
) -> DataFrame:
    """Add `score` (the log10 probability of the text and its end marker) and `bits_per_byte`.

    The end marker counts as a byte, so null and empty texts are scored on it alone. Identical texts
    score the same at any length. Existing columns with these names are replaced; others are kept.
    """
    broadcast_predictors = documents.sparkSession.sparkContext.broadcast(model.frequent)

    def score_batch(texts: TextBatch, *rare_arrays: pa.Array) -> pa.Array:
        orders = [predictor.order for predictor in broadcast_predictors.value]
        rare = [
            Predictor(order, contexts.flatten())
            for contexts in rare_arrays
            for order in orders
        ]
        return pa.array(compute_surprisals(texts, broadcast_predictors.value, rare))

    packed_df = documents.select(pack_row(documents, "score", "bits_per_byte"))
    rare_cols = []
    text_col = col(f"row.{text}")
    if model.rare is not None:
        packed_df = _with_rare_contexts(
            packed_df, text_col, broadcast_predictors, model.rare
        )
        rare_cols = [col("rare")]
    scored_df = packed_df.select(
        "row",
        map_texts(
            lambda: score_batch,
            "double",
            text_col,
            *rare_cols,
            chunk_bytes=_SCORE_CHUNK_BYTES,
        ),
        octet_length(sanitize_text(text_col)) + 1,
    ).toDF("row", "nats", "size")
    return scored_df.select(
        "row.*",
        (-col("nats") / log(10)).alias("score"),
        (col("nats") / log(2) / col("size")).alias("bits_per_byte"),
    )


def _with_rare_contexts(
    packed_df: DataFrame, text: Column, frequent: Broadcast, rare: DataFrame
) -> DataFrame:
    """Join each `row` to the list of `rare` contexts that occur in its text."""

    def find_missing_contexts(texts: TextBatch) -> pa.Array:
        windows = _pack_byte_windows(texts)
        keys = []
        key_text_ids = []
        text_ids = segment_ids(lengths_to_offsets(np.diff(texts.offsets) + 1))
        for predictor in frequent.value:
            contexts = windows << 8 >> 8 * (_HISTORY_BYTES - predictor.order)
            is_missing = predictor.predict(contexts << 8 | windows >> 56) == 0
            keys.append(_pack_context_keys(contexts[is_missing], predictor.order))
            key_text_ids.append(text_ids[is_missing])
        keys = np.concatenate(keys)
        key_text_ids = np.concatenate(key_text_ids)
        offsets = lengths_to_offsets(np.bincount(key_text_ids, minlength=len(texts)))
        return to_list_array(keys[np.argsort(key_text_ids, kind="stable")], offsets)

    # Checkpoint the generated row IDs so that both sides of the join see the same values.
    indexed_df = packed_df.select(
        "row",
        array_distinct(
            map_texts(lambda: find_missing_contexts, "array<bigint>", text)
        ).alias("missing"),
        monotonically_increasing_id().alias("number"),
    )
    indexed_df = checkpoint_to_parquet(indexed_df, "texts")
    missing_df = indexed_df.select("number", explode("missing").alias("context"))
    matched_df = join_lookup(missing_df, rare, ["context"], how="inner").repartition(
        "number"
    )
    rare_by_row = matched_df.groupBy("number").agg(
        collect_list(struct(*rare.columns)).alias("rare")
    )
    joined_df = indexed_df.join(rare_by_row, "number", "left")
    return joined_df.select("row", coalesce("rare", array()).alias("rare"))


def compute_surprisals(
    texts: TextBatch, frequent: Sequence[Predictor], rare: Sequence[Predictor] = ()
) -> np.ndarray:
    """Return each text's negative log probability in nats, batching texts of similar length."""
    lengths = np.diff(texts.offsets) + 1
    alignment = np.maximum(2 ** (np.log2(lengths).astype(int) - 3.0), _WIDTH_ALIGNMENT)
    widths = (np.ceil(lengths / alignment) * alignment).astype(int)
    nats = np.zeros(len(texts))
    for width in np.unique(widths).tolist():
        bucket = np.flatnonzero(widths == width)
        batch_size = max(_BYTES_PER_STEP // max(width, 512), 1)
        bucket = bucket[np.argsort(-lengths[bucket])]
        for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            padded = np.full(
                (len(batch), _HISTORY_BYTES + width), _BOUNDARY_BYTE, np.uint8
            )
            for row, start, end in zip(
                padded, texts.offsets[batch], texts.offsets[batch + 1]
            ):
                row[_HISTORY_BYTES : _HISTORY_BYTES + end - start] = texts.bytes[
                    start:end
                ]
            nats[batch] = _score_padded_batch(padded, lengths[batch], frequent, rare)
    return nats


class _OnlineMixer:
    """Online mixer and correction state for a batch of texts.

    Axes: bit position, text, input or gate, byte. All tiles reuse the aligned `floats` buffer,
    split into planes of one float per bit, because allocation costs more than the arithmetic.
    """

    def __init__(self, count: int, width: int, orders: int):
        self.weights = np.tile(
            _initial_weights(orders) / _STEPS_PER_LOGIT, (8, count, 1, 1)
        )
        self.gate_uses = np.full((count, _NUM_GATES, 1), _MIXER_PRIOR_BYTES, np.float32)
        # Correction table: summed errors (real) and variances (imaginary) per text and context.
        self.own_cells = min(2 << width.bit_length(), _CORRECTION_CELLS)
        self.record = np.full(
            count * (self.own_cells + 256), _CORRECTION_PRIOR * 1j, np.complex64
        )
        self.own_start = np.arange(count, dtype=np.int32)[:, None] * (
            self.own_cells + 256
        )
        self.planes = 3 + orders + _NUM_GATES
        buffer = np.empty(self.planes * 8 * _TILE_BYTES + _CACHE_LINE, np.float32)
        self.floats = buffer[-buffer.ctypes.data % _CACHE_LINE // buffer.itemsize :]

    def cells_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the correction table offsets of each text's short contexts."""
        return (
            _hash_to_slots(contexts, self.own_cells).astype(np.int32) + self.own_start
        )

    def read(
        self,
        text_slice: slice,
        symbols: np.ndarray,
        quantized_logits: np.ndarray,
        gates: np.ndarray,
        cell_offsets: np.ndarray,
        should_update: bool,
    ) -> np.ndarray:
        """Return the inverse probability of each byte in one block of the selected texts."""
        bits = (symbols & _BIT_MASKS != 0).view(np.int8)
        planes = self.floats[: self.planes * bits.size].reshape(-1, *bits.shape)
        logits, scratch = planes[0], planes[3:]
        error_stats = (
            _view_as_wide_dtype(planes[1:3], np.complex64) if should_update else None
        )
        self._mix(
            text_slice, quantized_logits, gates, bits, logits, error_stats, scratch
        )
        self._correct(symbols, cell_offsets, logits, error_stats, scratch)

        signs = scratch[4]
        inverse_probs = _view_as_wide_dtype(scratch[2:4], np.float64)
        signs[:] = 1 - bits - bits
        logits *= signs
        inverse_probs[:] = _one_plus_exp(logits)
        return inverse_probs.prod(axis=0)

    def _mix(
        self, text_slice, quantized_logits, gates, bits, logits, error_stats, scratch
    ) -> None:
        """Write mixed log odds to `logits`. If given `error_stats`, fill it and update weights."""
        weights = self.weights[:, text_slice]
        gate_counts = self.gate_uses[text_slice]
        gate_mask = (gates[:, None] == _GATE_INDICES).astype(np.float32)
        by_gate = scratch[:_NUM_GATES].reshape(8, *gate_mask.shape)
        inputs = scratch[_NUM_GATES:].reshape(quantized_logits.shape)
        inputs[:] = quantized_logits
        np.einsum(
            "ptgb,tgb->ptb",
            np.matmul(weights, inputs, out=by_gate),
            gate_mask,
            out=logits,
        )
        logits.clip(-20, 20, out=logits)
        if error_stats is None:
            return

        probs = _one_plus_exp(np.negative(logits, out=scratch[0]))
        np.divide(1, probs, out=probs)
        errors = bits.astype(np.float32)
        errors -= probs
        probs *= np.subtract(1, probs, out=scratch[1])
        error_stats.real, error_stats.imag = errors, probs
        gate_counts += gate_mask.sum(axis=2, keepdims=True)
        np.multiply(errors[:, :, None], gate_mask, out=by_gate)
        gradients = by_gate @ inputs.swapaxes(2, 3) / _STEPS_PER_LOGIT
        weights += (_MIXER_RATE * gradients / gate_counts).clip(
            -0.2, 0.2
        ) / _STEPS_PER_LOGIT

    def _correct(self, symbols, cell_offsets, logits, error_stats, scratch) -> None:
        """Adjust `logits` from the correction table, then add any `error_stats` to the table."""
        indices = _view_as_wide_dtype(scratch[:2], np.int64)
        past_stats = _view_as_wide_dtype(scratch[2:4], np.complex64)
        nodes = np.right_shift(
            symbols + np.int32(256), _BITS_LEFT, out=scratch[4].view(np.int32)
        )
        indices[:] = np.add(nodes, cell_offsets, out=nodes)
        self.record.take(indices, mode="wrap", out=past_stats)
        if error_stats is not None:
            np.add.at(self.record, indices.ravel(), error_stats.ravel())
        corrections = np.divide(past_stats.real, past_stats.imag, out=scratch[4])
        logits += corrections.clip(-4, 4, out=corrections)


def _view_as_wide_dtype(planes: np.ndarray, dtype: type) -> np.ndarray:
    """Reinterpret two planes as a single plane of a dtype twice as wide."""
    return planes.reshape(*planes.shape[1:-1], -1).view(dtype)


def _one_plus_exp(values: np.ndarray) -> np.ndarray:
    """Compute `1 + exp(values)` in place."""
    return np.add(np.exp(values, out=values), 1, out=values)


def _predict_log_odds(
    ngrams: np.ndarray, longest_match: LongestMatchPredictor, rare: Sequence[Predictor]
) -> np.ndarray:
    """Return integers with the log odds in the low byte, by bit position, text, order and byte.

    The integers overlap with a one-byte stride, because NumPy downcasts them faster than it gathers
    single bytes. One extra n-gram is appended to keep the last reads in bounds.
    """
    (count, width), ngrams = ngrams.shape, np.append(ngrams, ngrams[0, 0])
    packed = longest_match.predict_all(ngrams).T
    for row, predictor in zip(packed, rare):
        misses = np.flatnonzero(row == 0)
        row[misses] = predictor.predict(
            _truncate_contexts(ngrams[misses], longest_match.order - predictor.order)
        )
    strides = 1, width * packed.itemsize, *packed.strides
    return np.ndarray((8, count, len(packed), width), "<i8", packed, strides=strides)


def _iter_tiles(
    lengths: list[int], span_start: int, span_end: int
) -> Iterator[tuple[slice, slice]]:
    """Yield (text slice, byte slice) tiles relative to `span_start`, cut to their longest text."""
    start = span_start
    while start < span_end:
        end = min(start + min(max(start, _SHORTEST_BLOCK), _LONGEST_BLOCK), span_end)
        texts_per_tile = _TILE_BYTES // (end - start)
        for i in range(0, len(lengths), texts_per_tile):
            tile_end = min(end, lengths[i] + -lengths[i] % _WIDTH_ALIGNMENT)
            if tile_end > start:
                yield slice(i, i + texts_per_tile), slice(
                    start - span_start, tile_end - span_start
                )
        start = end


def _score_padded_batch(
    padded: np.ndarray,
    lengths: np.ndarray,
    frequent: Sequence[Predictor],
    rare: Sequence[Predictor],
) -> np.ndarray:
    """Score equal-width padded texts, sorted by descending `lengths`, training the mixer online.

    The predictors are static, so their lookups are batched across many short blocks.
    """
    count = len(padded)
    width = padded.shape[1] - _HISTORY_BYTES
    histories = np.ndarray((count, width), "<u8", padded, strides=(padded.shape[1], 1))
    mixer = _OnlineMixer(count, width, len(frequent))
    nats = np.zeros(count)
    for span_start in range(0, width, _PREDICTION_WIDTH):
        span_end = min(span_start + _PREDICTION_WIDTH, width)
        history = histories[:, span_start:span_end].copy()
        symbols = padded[:, _HISTORY_BYTES + span_start : _HISTORY_BYTES + span_end]
        ngrams = history >> 8 * (_HISTORY_BYTES - frequent[-1].order) << 8 | symbols
        predictions = _predict_log_odds(ngrams, frequent[-1], rare)
        gates = _GATE_BY_PREVIOUS_BYTE.take((history >> 56).view(np.int64), mode="wrap")
        cell_offsets = mixer.cells_of(
            history >> 8 * (_HISTORY_BYTES - frequent[1].order)
        )

        inverse_probs = np.ones(ngrams.shape)
        for tile in _iter_tiles(lengths.tolist(), span_start, span_end):
            text_slice, block = tile
            quantized_logits = predictions[:, text_slice, :, block].astype(
                np.int8, order="C"
            )
            # Gate 0: longest context unseen. Otherwise, 1 inside a word and 2 between words.
            tile_gates = gates[tile] * (quantized_logits[0, :, -1] != 0)
            should_update = span_start + block.stop < lengths[text_slice.start]
            inverse_probs[tile] = mixer.read(
                text_slice,
                symbols[tile],
                quantized_logits,
                tile_gates,
                cell_offsets[tile],
                should_update,
            )
        inverse_probs[np.arange(span_start, span_end) >= lengths[:, None]] = 1
        nats += np.log(inverse_probs, out=inverse_probs).sum(axis=1)
    return nats


def _initial_weights(num_inputs: int) -> np.ndarray:
    """Return each gate's initial mixer weights, favoring longer known contexts."""
    weights = np.tile(4.0 ** np.arange(num_inputs), (_NUM_GATES, 1))
    weights[0, -1] = 0
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def _hash_to_slots(values: np.ndarray, num_slots: int) -> np.ndarray:
    """Hash each value to an index below `num_slots`, which must be a power of two."""
    return (values * GOLDEN_GAMMA >> 65 - num_slots.bit_length()).view(np.int64)


def _build_hash_table(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a hash table of n-gram row indices, as a fast path that avoids binary search.

    On a collision, the most frequent context takes the slot. The others probe adjacent slots and
    fall back to binary search if those are also occupied.
    """
    slots = np.full(1 << (2 * len(ngrams)).bit_length(), -1, np.int32)
    pending = np.argsort(counts)
    for probe in range(_MAX_PROBES):
        targets = _hash_to_slots(ngrams[pending], len(slots)) ^ probe
        is_free = slots[targets] < 0
        slots[targets[is_free]] = pending[is_free]
        pending = pending[slots[targets] != pending]
    return slots


def _truncate_contexts(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    """Drop the oldest `num_bytes` bytes from each n-gram's context."""
    return ngrams >> 8 * (num_bytes + 1) << 8 | ngrams & 255


def _pack_context_keys(contexts: np.ndarray, order: int) -> np.ndarray:
    """Pack each context's bytes and order losslessly into a key of at most 59 bits."""
    return (contexts << 3 | order).view(np.int64)


def _pack_byte_windows(texts: TextBatch) -> np.ndarray:
    """Pack each target byte into the high byte of a uint64, above the seven preceding bytes."""
    data = np.insert(
        texts.bytes, np.repeat(texts.offsets, _HISTORY_BYTES), _BOUNDARY_BYTE
    )
    # The first boundary byte after a text is its end marker and is predicted like any other byte.
    is_target = data != _BOUNDARY_BYTE
    is_target[texts.offsets[1:] + _HISTORY_BYTES * np.arange(1, len(texts) + 1)] = True
    return np.ndarray(len(data) - _HISTORY_BYTES + 1, "<u8", data, strides=1)[
        is_target[_HISTORY_BYTES - 1 :]
    ]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their summed counts. `keys` must be sorted."""
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(counts, group_starts, axis=-1)


def _count_runs(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield partial (context, next byte) counts, rolling up lower orders from the highest."""

    def roll_up_counts(
        windows: np.ndarray, window_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for order in orders:
            truncated, counts = _sum_by_key(
                windows >> 8 * (orders[-1] - order), window_counts
            )
            keys = _pack_context_keys(truncated & (256**order - 1), order)
            symbols = (truncated >> 8 * order).astype(np.int16)
            yield pa.record_batch({"context": keys, "symbol": symbols, "count": counts})

    buffer = empty_buffer = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        for _, texts in iter_chunks(batch[0], _COUNT_CHUNK_BYTES):
            if len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                yield from roll_up_counts(*buffer)
                buffer = empty_buffer
            windows = _pack_byte_windows(texts)
            windows >>= 8 * (_HISTORY_BYTES - 1 - orders[-1])
            windows, window_counts = map(
                np.concatenate, zip(buffer, count_unique(windows))
            )
            sort_indices = np.argsort(windows, kind="stable")
            buffer = _sum_by_key(windows[sort_indices], window_counts[sort_indices])
    if len(buffer[0]):
        yield from roll_up_counts(*buffer)


def _compute_log_odds(symbols: pa.Array, counts: pa.Array) -> pa.Array:
    """Compute packed per-bit log odds for each context's sorted list of next bytes."""
    offsets = lengths_to_offsets(symbols.value_lengths().to_numpy())
    ngrams = segment_ids(offsets) << 8 | symbols.flatten().to_numpy()
    ngram_counts = counts.flatten().to_numpy()
    packed = np.empty((len(ngrams), 8), np.int8)
    for bit_pos in range(8):
        bits = ngrams >> (7 - bit_pos) & 1
        bit_counts = np.stack(
            [ngram_counts * (1 - bits), ngram_counts * bits, np.ones_like(ngram_counts)]
        )
        _, (zeros, ones, sizes) = _sum_by_key(ngrams >> (8 - bit_pos), bit_counts)
        scaled_logits = _STEPS_PER_LOGIT * np.log(
            (ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)
        )
        packed[:, bit_pos] = np.copysign(
            np.abs(scaled_logits).round().clip(1, 127), scaled_logits
        ).repeat(sizes)
    return to_list_array(packed.view("<i8").ravel(), offsets)
