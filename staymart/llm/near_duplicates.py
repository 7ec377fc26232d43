"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Two texts share an edge if their word shingle sequences have an edit similarity at or above the
threshold, and each connected component is a cluster. Unlike set similarity, this distinguishes an
edited copy from a text that only reuses the same passages in a different order.

1. Exact duplicates are collapsed into one node, so they add no cost to later stages.
2. Texts that share a sketch entry form a bucket. Each is aligned only with the bucket's most
   central text, which takes linear work and nearly always puts the whole bucket in one cluster.
3. If a bucket still spans clusters, as happens with boilerplate, its texts go through an exact
   prefix filter on their rarest shingles. Buckets are never capped or expanded into all pairs.

With the default sketch, a pair at similarity 0.8 shares no entry once in a thousand times, and a
pair at 0.9 less than once in ten million. Every edge is verified, so there are no false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from staymart.execution import checkpoint
from staymart.llm.alignment import (
    OrderMinHash,
    are_similar,
    hash_shingles,
    hash_with_occurrence_index,
)
from staymart.llm.batches import TextBatch, to_list_array, map_texts, lengths_to_offsets
from staymart.llm.frames import (
    join_key,
    salted_join,
    checkpoint_to_parquet,
    text_digest,
    pack_row,
    with_group_values,
)
from staymart.operators.components import connected_components

# Texts per salt for a given shingle, which limits task size in the skewed probe join.
_TEXTS_PER_SALT = 256
# A task flushes its edges and resets its union-find state once it holds more nodes than this.
_MAX_BUFFERED_NODES = 2**18


def find_near_duplicates(
    documents: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    sketch_size: int = 32,
    picks: int = 4,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `leads_class` and the text's `digest` for each input row.

    `class_id` is the smallest id in the cluster, and `leads_class` flags that document as its
    representative. Words are runs of letters and digits, compared case-insensitively for A-Z. A
    text shorter than a shingle is one shingle, and a text without words only matches its exact
    duplicates; null is treated as empty text. Texts are never truncated. Duplicate rows are
    preserved, sharing an id does not link two texts, and null ids sort last. Empty input gives
    empty output, and other columns are ignored.
    """
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}."
        )
    sketch = _compute_sketch(shingle_words, OrderMinHash(sketch_size, picks))
    sketches = checkpoint_to_parquet(
        documents.select("doc_id", text_digest("text"), sketch), "sketches"
    )
    texts = sketches.groupBy("digest").agg(
        expr("min(doc_id) doc_id"), expr("first(sketch) sketch")
    )
    texts = checkpoint_to_parquet(
        texts.withColumn("node", monotonically_increasing_id()), "texts"
    )

    centre_pairs = checkpoint_to_parquet(_pair_with_bucket_centres(texts), "spokes")
    words = checkpoint_to_parquet(
        _get_candidate_words(documents, texts, centre_pairs), "words"
    )
    pairs = centre_pairs.select("node", "other").repartition("node").distinct()
    components = _find_components(
        _verify_pairs(pairs, words, shingle_words, similarity)
    )

    unresolved = words.join(_filter_mixed_buckets(centre_pairs, components), "node")
    pairs = _find_prefix_candidates(unresolved, shingle_words, similarity)
    components = _find_components(
        components.union(_verify_pairs(pairs, words, shingle_words, similarity))
    )
    return _with_representatives(
        sketches.drop("sketch"), _with_component(texts.drop("sketch"), components)
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    keys = [join_key("doc_id").alias("id"), "digest"]
    clusters = find_near_duplicates(documents, **options)
    representatives = clusters.filter("leads_class").select(keys).distinct()
    keyed = documents.select(pack_row(documents), keys[0], text_digest("text"))
    selected_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    deduplicated = keyed.groupBy("id", "digest").agg(selected_row)
    return deduplicated.join(representatives, ["id", "digest"], "left_semi").select(
        "row.*"
    )


def _hash_words_per_text(texts: TextBatch) -> list[np.ndarray]:
    hashes, offsets = texts.word_hashes()
    return np.split(hashes.astype(np.uint32), offsets[1:-1])


def _shingle_packed_words(words: pa.BinaryScalar, shingle_words: int) -> np.ndarray:
    return hash_shingles(np.frombuffer(words.as_buffer(), np.uint32), shingle_words)


def _to_hash_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        lengths_to_offsets(list(map(len, arrays))),
    )


def _compute_sketch(shingle_words: int, hasher: OrderMinHash) -> Column:
    def sketch_batch(texts: TextBatch) -> pa.Array:
        shingled = (
            hash_shingles(words, shingle_words) for words in _hash_words_per_text(texts)
        )
        return _to_hash_list_array([hasher.sketch(shingles) for shingles in shingled])

    return map_texts(lambda: sketch_batch, "array<bigint>", "text").alias("sketch")


def _pair_with_bucket_centres(texts: DataFrame) -> DataFrame:
    """Pair each `node` in a `bucket` with its most central text (`other`), excluding self-pairs.

    An original text shares more sketch entries with its variants than they do with each other.
    """
    entries = texts.selectExpr(
        "node", "crc32(digest) AS lot", "explode(sketch) AS bucket"
    )
    members = with_group_values(
        entries, "bucket", "node", "size > 1", size=(F.sum, lit(1))
    )
    collision_count = F.sum(col("size") - 1).over(Window.partitionBy("node"))
    members = checkpoint(members.withColumn("company", collision_count))
    centrality = struct("company", "lot", "node")
    with_centres = with_group_values(members, "bucket", "node", hub=(F.max, centrality))
    return with_centres.selectExpr("bucket", "node", "hub.node AS other").filter(
        "node != other"
    )


def _get_candidate_words(
    documents: DataFrame, texts: DataFrame, centre_pairs: DataFrame
) -> DataFrame:
    """Return `node` and its `words` as packed hashes, only for texts that may need alignment."""

    def pack_words(batch: TextBatch) -> pa.Array:
        return pa.array(
            [words.tobytes() for words in _hash_words_per_text(batch)], pa.binary()
        )

    nodes = centre_pairs.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    key = join_key("doc_id").alias("id")
    candidate_keys = texts.join(nodes, "node").select(key, "digest", "node")
    candidates = documents.select(key, text_digest("text"), "text")
    candidates = candidates.join(candidate_keys, ["id", "digest"])
    return candidates.select(
        "node", map_texts(lambda: pack_words, "binary", "text").alias("words")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, words: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Keep the (`node`, `other`) pairs that meet `similarity`. Salting handles skew on `other`."""

    @arrow_udf("boolean")
    def is_match(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        sides = (
            (_shingle_packed_words(text, shingle_words) for text in side)
            for side in (left_words, right_words)
        )
        return pa.array(
            [are_similar(*pair, similarity) for pair in zip(*sides)], pa.bool_()
        )

    other_words = words.toDF("other", "other_words")
    joined = salted_join(
        checkpoint(pairs.join(words, "node")), other_words, "other", by="node"
    )
    return joined.filter(is_match("words", "other_words")).select("node", "other")


def _find_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with the smallest reachable node as its `component`."""
    contracted = links.mapInArrow(_contract_edges, "node long, component long")
    return checkpoint_to_parquet(connected_components(contracted), "classes")


def _contract_edges(links: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract one partition's edges into star graphs with union-find, preserving connectivity."""
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    def build_star_edges() -> pa.RecordBatch:
        nodes = list(parents)
        return pa.record_batch(
            {"node": nodes, "component": list(map(find_root, nodes))}
        )

    for batch in links:
        if len(parents) > _MAX_BUFFERED_NODES:
            yield build_star_edges()
            parents.clear()
        for edge in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield build_star_edges()


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_mixed_buckets(centre_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span clusters, with the count of such nodes per cluster."""
    members = _with_component(centre_pairs.select("bucket", "node"), components)
    aggregations = {"lowest": (F.min, "component"), "highest": (F.max, "component")}
    mixed_buckets = with_group_values(
        members, "bucket", "node", "lowest < highest", **aggregations
    )
    nodes = checkpoint(mixed_buckets.select("node", "component").distinct())
    return with_group_values(nodes, "component", "node", class_size=(F.sum, lit(1)))


def _find_prefix_candidates(
    texts: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Return every (`node`, `other`) pair from different clusters that passes the prefix filter.

    Similar texts share at least `similarity` of the longer text's occurrence-indexed shingles. With
    shingles ordered rarest first, at least that many remain in both from the first shared one on.
    """

    @arrow_udf("array<bigint>")
    def hash_indexed_shingles(packed_words: pa.Array) -> pa.Array:
        return _to_hash_list_array(
            [
                hash_with_occurrence_index(_shingle_packed_words(text, shingle_words))
                for text in packed_words
            ]
        )

    def can_meet_threshold(remaining: Column, length: Column) -> Column:
        return remaining + 1e-6 >= similarity * length

    shingled = checkpoint_to_parquet(
        texts.withColumn("all", hash_indexed_shingles("words")).drop("words"),
        "shingles",
    )
    shingles = shingled.selectExpr(
        "* EXCEPT (all)", "size(all) AS length", "explode(all) AS shingle"
    )
    aggregations = {
        "texts": (F.sum, lit(1)),
        "largest": (F.max, struct("class_size", "component")),
    }
    shared_shingles = with_group_values(
        shingles, "shingle", "node", "texts > 1", **aggregations
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("texts"), "shingle")
    prefixes = checkpoint(
        shared_shingles.withColumn("rest", row_number().over(frequency_window))
        .filter(can_meet_threshold(col("rest"), col("length")))
        .withColumn("probes", expr("component != largest.component"))
        .withColumn("salts", ceil(col("texts") / _TEXTS_PER_SALT))
        .selectExpr(
            "shingle", "salts", "struct(node, component, length, rest, probes) AS a"
        )
    )

    # Only texts outside a shingle's largest cluster probe it, to avoid self-joining that cluster.
    indexed = prefixes.withColumn("salt", expr("pmod(hash(a.node), salts)"))
    probes = prefixes.filter("a.probes").selectExpr(
        "shingle", "a AS b", "explode(sequence(0, salts - 1)) AS salt"
    )
    return (
        indexed.join(probes, ["shingle", "salt"])
        .filter("a.component != b.component AND (NOT a.probes OR a.node < b.node)")
        .filter(
            can_meet_threshold(
                least("a.rest", "b.rest"), greatest("a.length", "b.length")
            )
        )
        .selectExpr("a.node", "b.node AS other")
        .distinct()
    )


def _with_representatives(rows: DataFrame, texts: DataFrame) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("is_null"), "doc_id", "digest")
    representatives = with_group_values(
        checkpoint(texts), "component", "node", leader=(F.min, sort_key)
    )
    return salted_join(
        rows, representatives.select("digest", "leader"), "digest", by="doc_id"
    ).select(
        "doc_id",
        col("leader.doc_id").alias("class_id"),
        sort_key.eqNullSafe(col("leader")).alias("leads_class"),
        "digest",
    )
