"""Order MinHash sketches and pairwise alignment for sequences of word shingles."""

import numpy as np

from staymart.llm.batches import GOLDEN_GAMMA, mix64

_COLUMNS_AT_ONCE = 512


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` word hashes.

    A non-empty input shorter than `width` yields a single shingle.
    """
    count = len(words) - min(width, len(words)) + 1 if len(words) else 0
    shingles = np.zeros(count, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = (shingles + words[offset : offset + count]) * GOLDEN_GAMMA
    return shingles


def hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that duplicates get distinct hashes."""
    ordered = np.sort(shingles)
    if (ordered[1:] == ordered[:-1]).any():
        occurrence_index = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
        shingles = shingles.copy()
        shingles[np.argsort(shingles, kind="stable")] += mix64(
            occurrence_index.astype(np.uint64)
        )
    return mix64(shingles)


class OrderMinHash:
    """The sketch of Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

    Each of `size` hash functions selects the `picks` occurrence-indexed shingles with the lowest
    hashes. The sketch entry hashes those shingles in document order, so two documents match on an
    entry only if the selected shingles also appear in the same order.
    """

    def __init__(self, size: int, picks: int):
        self._seeds = mix64(np.arange(1, size + 1, dtype=np.uint64))
        self._multipliers = self._seeds.astype(np.uint32)[:, None] | 1
        self._places = mix64(self._seeds[0] + np.arange(picks, dtype=np.uint64)) | 1

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.zeros(0, np.int64)
        hashes = hash_with_occurrence_index(shingles)
        ranks = self._multipliers * hashes.astype(np.uint32)
        hash_fn_ids = np.arange(len(ranks))
        selected = np.empty(
            (len(hash_fn_ids), min(len(self._places), len(hashes))), np.intp
        )
        for column in selected.T:
            column[:] = ranks.argmin(axis=1)
            ranks[hash_fn_ids, column] = 2**32 - 1
        selected.sort(axis=1)
        return (
            hashes[selected] @ self._places[: selected.shape[1]] + self._seeds
        ).view(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether `1 - edit_distance / max_length` is at least `threshold`."""
    max_length = max(len(left), len(right))
    max_edits = int(max_length * (1 - threshold) + 1e-9)
    common = np.intersect1d(
        hash_with_occurrence_index(left),
        hash_with_occurrence_index(right),
        assume_unique=True,
    )
    min_edits = max_length - min(len(common), len(left), len(right))
    # Try a narrow band first: near-duplicates align within it, which saves time on long documents.
    bands = (
        sorted({min(2 * min_edits, max_edits), max_edits})
        if min_edits <= max_edits
        else []
    )
    return any(banded_distance(left, right, band) <= max_edits for band in bands)


def banded_distance(rows: np.ndarray, columns: np.ndarray, max_edits: int) -> int:
    """Return the edit distance if it is at most `max_edits`, otherwise a value above that limit.

    The result is the cost of a valid alignment, unless the lengths differ by more than `max_edits`.
    Only the diagonals reachable within `max_edits` are computed. Each column of the band is stored
    as two bit vectors that mark the positive and negative vertical deltas (Myers, 1999).
    """
    length_diff = len(rows) - len(columns)
    if abs(length_diff) > max_edits or not len(rows) or not len(columns):
        return abs(length_diff)
    upper_width = (max_edits - length_diff) // 2
    lower_width = (max_edits + length_diff) // 2
    # The band spans rows `top` to `bottom`; `distance` is the value in the row before `top`.
    # `vp` and `vn` mark positive and negative vertical deltas; `hp` marks positive horizontal ones.
    distance = top = bottom = vp = vn = 0
    for start in range(0, len(columns), _COLUMNS_AT_ONCE):
        symbols = columns[start : start + _COLUMNS_AT_ONCE]
        shift = max(start - upper_width, 0) - top
        dropped_mask = (1 << shift) - 1
        distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(symbols)
        )
        top += shift
        overlap_mask = (1 << bottom - top) - 1
        bottom = min(start + len(symbols) + lower_width, len(rows))
        band_mask = (1 << bottom - top) - 1
        vp = vp >> shift | band_mask ^ overlap_mask
        vn = vn >> shift

        match_masks = dict.fromkeys(symbols.tolist(), 0)
        window = rows[top:bottom]
        match_positions = np.flatnonzero(np.isin(window, symbols))
        for position, symbol in zip(
            match_positions.tolist(), window[match_positions].tolist()
        ):
            match_masks[symbol] |= 1 << position
        for symbol in symbols.tolist():
            match_or_vn = match_masks[symbol] | vn
            diagonal_zero = ((match_or_vn & vp) + vp ^ vp) | match_or_vn
            hp = (vn | band_mask ^ (diagonal_zero | vp)) << 1 | 1
            vp = (
                (vp & diagonal_zero) << 1 | band_mask ^ (hp | diagonal_zero)
            ) & band_mask
            vn = hp & diagonal_zero & band_mask
    return distance + vp.bit_count() - vn.bit_count()
