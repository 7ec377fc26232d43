"""Fingerprints of texts as multisets of paragraphs, which can be added and subtracted.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo
2**32 in each lane (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). So
the order of paragraphs does not matter, and a stored fingerprint follows an edit from the inserted
and deleted paragraphs alone. Lanes start 16 bits wide and hardly ever wrap, which makes the sum a
random projection as well: the distance between two fingerprints tells how much their texts share.

Fingerprints tell texts apart that differ by accident. They are not meant to resist forgery.
Only the hashing runs in Python. A fingerprint is an `array<int>`, and all the rest is SQL.
"""

from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from staymart.functions.names import ColumnOrName, as_column, quoted
from staymart.llm.batches import TextBatch, to_list_array, map_texts

NUM_LANES = 128
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: ColumnOrName, lanes: int = NUM_LANES) -> Column:
    """The fingerprint of a whole text, of any length.

    A paragraph is a line without the ASCII white space around it. Blank lines don't count, and a
    repeated paragraph counts each time. Null, empty and blank texts give all zeros.
    """

    def sum_paragraphs(texts: TextBatch) -> pa.Array:
        sums = np.zeros((len(texts), lanes), np.int32)
        data = texts.bytes.tobytes()
        for total, start, end in zip(sums, texts.offsets, texts.offsets[1:]):
            paragraphs = list(
                filter(None, map(bytes.strip, data[start:end].split(b"\n")))
            )
            for first in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
                some = paragraphs[first : first + _PARAGRAPH_BATCH_SIZE]
                vectors = b"".join(
                    [shake_128(paragraph).digest(2 * lanes) for paragraph in some]
                )
                total += (
                    np.frombuffer(vectors, "<i2")
                    .reshape(-1, lanes)
                    .sum(0, dtype=np.int32)
                )
        return to_list_array(sums.ravel(), np.arange(len(texts) + 1) * lanes)

    return map_texts(lambda: sum_paragraphs, "array<int>", text)


def insert(whole: ColumnOrName, part: ColumnOrName) -> Column:
    """The fingerprint after the paragraphs with the fingerprint `part` were added anywhere."""
    return zip_with(
        as_column(whole),
        as_column(part),
        lambda a, b: _wrap_to_int32(a.cast("long") + b),
    )


def delete(whole: ColumnOrName, part: ColumnOrName) -> Column:
    """The fingerprint after the paragraphs with the fingerprint `part` were taken out."""
    return zip_with(
        as_column(whole),
        as_column(part),
        lambda a, b: _wrap_to_int32(a.cast("long") - b),
    )


def estimate_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """An estimate of the share of paragraphs that two texts have in common, from 0 to 1.

    It is 1 for equal fingerprints. Its standard error is at most one over the root of the lanes.
    """
    first, second = (as_column(side).cast("array<double>") for side in (first, second))

    def squared_length(vector: Column) -> Column:
        return aggregate(vector, lit(0.0), lambda total, lane: total + lane * lane)

    apart = squared_length(zip_with(first, second, lambda a, b: a - b))
    unrelated = greatest(squared_length(first) + squared_length(second), lit(1.0))
    return greatest(1 - apart / unrelated, lit(0.0))


def to_hex(lanes: ColumnOrName) -> Column:
    """A fingerprint as text, with eight lower-case digits for each lane."""
    unsigned = transform(as_column(lanes), lambda lane: pmod(lane, lit(2**32)))
    digits = transform(unsigned, lambda lane: lpad(F.hex(lane), 8, "0"))
    return lower(array_join(digits, ""))


def combine(
    frame: DataFrame, keys: Sequence[str], column: str = "fingerprint"
) -> DataFrame:
    """The fingerprint of all paragraphs of each group, such as a shard or a delivery.

    Lanes are summed before the shuffle, so a group may be any share of the rows. Null is a key
    like any other, and an empty table has no groups.
    """
    group = struct(*map(quoted, keys)).alias("key")
    lanes = frame.select(group, posexplode(as_column(column)).alias("lane", "value"))
    sums = lanes.groupBy("key", "lane").agg(
        _wrap_to_int32(F.sum("value")).alias("value")
    )
    ordered = sort_array(collect_list(struct("lane", "value")))["value"].alias("lanes")
    return sums.groupBy("key").agg(ordered).select("key.*", col("lanes").alias(column))


def _wrap_to_int32(value: Column) -> Column:
    """A long modulo 2**32, as a signed integer."""
    return (pmod(value + 2**31, lit(2**32)) - 2**31).cast("int")
