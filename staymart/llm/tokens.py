"""Exact token counts for every prefix of a text, for byte-level BPE vocabularies.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of the tokens
ending at a given byte, only one can follow the last token of the preceding prefix, so dynamic
programming finds the last token and the count of every prefix in one pass. Re-encoding each prefix
would take quadratic time, and truncating the tokens of the full text gives different counts.

Counting is a map-only operation. Only the vocabulary's merges and special tokens are broadcast.
"""

import json
import re
from array import array
from collections.abc import Sequence
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, transform, when
from tokenizers.pre_tokenizers import ByteLevel

from staymart.functions.names import ColumnOrName, as_column
from staymart.llm.batches import (
    TextBatch,
    to_list_array,
    map_code_points,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from staymart.llm.frames import pack_row

_CHUNK_BYTES = 2**20
_CACHE_BYTES = 2**22
_LETTER, _DIGIT, _SPACE, _OTHER = range(4)
# Suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to themselves in a vocabulary file. The others map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    budgets: Sequence[int] = (),
    keep_prefixes: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add `n_tokens`, using the tokenizer at `tokenizer_path` without adding special tokens.

    For each of the `budgets`, `fitting_chars` holds the character length of the longest prefix
    within it. With `keep_prefixes`, `prefix_tokens[i]` is the count for the first `i` characters,
    which lets `truncate_to_token_budget` apply other budgets later. A special token counts as one.

    Null is treated as empty text, with 0 tokens. Texts of any length are counted in full. Rows are
    counted independently, so duplicates and empty input need no special handling. Existing columns
    with the output names are replaced, and all others are preserved.
    """
    if min(budgets, default=0) < 0:
        raise ValueError(f"A budget cannot be negative: {budgets}.")
    vocabulary_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )
    fields = {"n_tokens": "bigint", "fitting_chars": "array<bigint>"}
    if keep_prefixes:
        fields["prefix_tokens"] = "array<int>"

    def create_batch_counter():
        counter = PrefixCounter(*vocabulary_broadcast.value)

        def count_batch(texts: TextBatch) -> pa.Array:
            counts, offsets = counter.count(texts)
            fitting_chars = np.zeros((len(texts), len(budgets)), np.int64)
            for budget_index, budget in enumerate(budgets):
                in_budget = np.flatnonzero(counts <= budget)
                fitting_chars[:, budget_index] = (
                    in_budget[np.searchsorted(in_budget, offsets[1:]) - 1]
                    - offsets[:-1]
                )
            return to_struct_array(
                n_tokens=counts[offsets[1:] - 1].astype(np.int64),
                fitting_chars=to_list_array(
                    fitting_chars.ravel(), np.arange(len(texts) + 1) * len(budgets)
                ),
                **(
                    {"prefix_tokens": to_list_array(counts, offsets)}
                    if keep_prefixes
                    else {}
                ),
            )

        return count_batch

    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    token_counts = map_texts(
        create_batch_counter, schema, text, chunk_bytes=_CHUNK_BYTES
    ).alias("counted")
    return documents.select(pack_row(documents, *fields), token_counts).select(
        "row.*", "counted.*"
    )


def truncate_to_token_budget(
    text: ColumnOrName, prefix_tokens: ColumnOrName, budget: Column | int
) -> Column:
    """Return the longest prefix of `text` within `budget` tokens, using its stored prefix counts.

    Appending a character can lower the count, so this searches for the last prefix that fits.
    """
    valid_lengths = transform(
        as_column(prefix_tokens), lambda count, index: when(count <= budget, index)
    )
    return F.left(as_column(text), array_max(valid_lengths))


def read_vocabulary(path: str) -> tuple[list[tuple[int, int]], list[str]]:
    """Read the merges and special tokens of a tokenizer file. Merge `i` creates token `256 + i`."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
    escaped_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    token_ids = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    token_ids |= {chr(0x100 + index): byte for index, byte in enumerate(escaped_bytes)}
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left + right in token_ids:
            raise ValueError(
                f"{path} makes the token {left + right!r} by more than one merge."
            )
        merges.append((token_ids[left], token_ids[right]))
        token_ids[left + right] = len(token_ids)
    return merges, [token["content"] for token in added_tokens]


class PrefixCounter:
    """Counts tokens per prefix by pre-tokenizing texts and running the dynamic program per pretoken."""

    def __init__(
        self, merges: Sequence[tuple[int, int]], special_tokens: Sequence[str]
    ):
        token_bytes = [bytes([byte]) for byte in range(256)]
        for left, right in merges:
            token_bytes.append(token_bytes[left] + token_bytes[right])
        self._tokens = {value: token_id for token_id, value in enumerate(token_bytes)}
        self._halves = [None] * 256 + list(merges)
        self._merged = {pair: token_id for token_id, pair in enumerate(merges, 256)}
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._steps_of: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def count(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts of all prefixes, including empty ones, and each text's offset."""
        points, offsets = texts.code_points()
        batch_text = texts.bytes.tobytes().decode()
        special_spans = [
            match.span()
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            for match in self._specials.finditer(batch_text, start, end)
        ]
        char_classes = map_code_points(points, self._kind, np.uint8)
        boundaries, mid_contractions, space_ends = _find_pretoken_boundaries(
            points, char_classes, offsets, special_spans
        )
        byte_offsets = np.append(
            np.flatnonzero(texts.bytes & 0xC0 != 0x80), len(texts.bytes)
        )
        deltas = self._byte_steps(texts.bytes, byte_offsets[boundaries])
        for start, end in special_spans:
            deltas[byte_offsets[start] : byte_offsets[end]] = 0
            deltas[byte_offsets[start]] = 1
        totals = lengths_to_offsets(deltas).take(byte_offsets)

        # Prefixes ending at these positions are pre-tokenized differently from the full text.
        totals[mid_contractions] = totals[mid_contractions - 2] + 2
        space_starts = boundaries[np.searchsorted(boundaries, space_ends - 1) - 1]
        space_runs = (
            batch_text[start:end].encode()
            for start, end in zip(space_starts, space_ends)
        )
        space_totals = totals[space_starts] + [
            sum(array("i", self._steps(run))) for run in space_runs
        ]
        for start, end in special_spans:
            text_start = offsets[np.searchsorted(offsets, start, side="right") - 1]
            recount_start = max(
                text_start, boundaries[max(np.searchsorted(boundaries, start) - 1, 0)]
            )
            partial_counts, _ = self.count(
                TextBatch(pa.array([batch_text[recount_start : end - 1]]))
            )
            totals[start + 1 : end] = (
                totals[recount_start] + partial_counts[start + 1 - recount_start :]
            )
        totals[space_ends] = space_totals

        prefixes_per_text = np.diff(offsets) + 1
        counts = totals.take(concat_ranges(prefixes_per_text, offsets[:-1]))
        counts -= np.repeat(totals[offsets[:-1]], prefixes_per_text)
        return counts.astype(np.int32), lengths_to_offsets(prefixes_per_text)

    def _kind(self, character: str) -> int:
        """Classify a character with the tokenizer library, whose Unicode tables can differ from Python's."""
        for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SPACE, "\t")):
            if len(self._splitter.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _OTHER

    def _byte_steps(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Concatenate `_steps` for all pretokens, computing it once per distinct pretoken."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        pretokens = pretokens.dictionary_encode()
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
        deltas = np.frombuffer(b"".join(map(self._steps, distinct)), np.intc)
        starts = lengths_to_offsets(np.fromiter(map(len, distinct), np.int64))
        return deltas.take(
            concat_ranges(
                np.diff(boundaries), starts.take(pretokens.indices.to_numpy())
            )
        )

    def _steps(self, pretoken: bytes) -> bytes:
        """Return the change in token count at each byte of a pretoken, as packed integers."""
        if cached := self._steps_of.get(pretoken):
            return cached
        token_ids = self._tokens
        can_follow = self._can_follow
        last_tokens = [None]
        counts = [0]
        deltas = array("i")
        start = 0
        for end in range(1, len(pretoken) + 1):
            # The last token usually grows by one byte. Otherwise, try candidates shortest first.
            candidate_start = end
            while (token_id := token_ids.get(pretoken[start:end])) is None or (
                start and not can_follow(last_tokens[start], token_id)
            ):
                start = candidate_start = candidate_start - 1
                if start < 0:
                    raise ValueError(
                        f"The vocabulary's merges cannot encode {pretoken[:end]!r}."
                    )
            last_tokens.append(token_id)
            deltas.append(counts[start] + 1 - counts[-1])
            counts.append(counts[start] + 1)
        self._cached_bytes += len(pretoken)
        if self._cached_bytes > _CACHE_BYTES:
            self._steps_of, self._cached_bytes = {}, len(pretoken)
        cached = self._steps_of[pretoken] = deltas.tobytes()
        return cached

    def _can_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-boundary merge has priority."""
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if left > right and left > 255:
                rank_limit, left = left, self._halves[left][1]
            elif right > 255:
                # When two merges have the same rank, the leftmost is applied first.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def _find_pretoken_boundaries(
    points: np.ndarray,
    char_classes: np.ndarray,
    offsets: np.ndarray,
    special_spans: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pretoken boundaries, and the prefix ends inside contractions and after whitespace runs.

    A pretoken is a contraction, a run of one character class with an optional leading space, or a
    whitespace run, whose last character is split off if more text follows.
    """
    is_hard_boundary = np.zeros(len(points) + 3, bool)
    is_hard_boundary[offsets] = True
    is_ordinary = np.ones(len(points), bool)
    for start, end in special_spans:
        is_hard_boundary[[start, end]], is_ordinary[start:end] = True, False

    is_space = char_classes == _SPACE
    is_space_end = np.zeros(len(points), bool)
    is_space_end[1:-1] = is_space[:-2] & is_space[1:-1] & ~is_space[2:]
    is_space_end &= is_ordinary & ~is_hard_boundary[:-3] & ~is_hard_boundary[1:-2]
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-3] |= (
        (char_classes[1:] != char_classes[:-1])
        & (points[:-1] != ord(" "))
        & is_ordinary[1:]
    )
    is_boundary[:-3] |= is_space_end

    apostrophes = np.flatnonzero((points == ord("'")) & is_boundary[:-3] & is_ordinary)
    mid_contractions = []
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for distance, letter in enumerate(suffix, 1):
            starts = starts[~is_hard_boundary[starts + distance]]
            starts = starts[points[starts + distance] == ord(letter)]
        is_boundary[starts + 1], is_boundary[starts + len(suffix) + 1] = False, True
        if len(suffix) == 2:
            mid_contractions.append(starts + 2)
    return (
        np.flatnonzero(is_boundary),
        np.concatenate(mid_contractions),
        np.flatnonzero(is_space_end) + 1,
    )
