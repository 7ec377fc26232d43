"""Finding benchmark text in documents, by a prefix-filtered set join.

Every run of `window` words of a benchmark item is a set of word shingles. A document can only
contain the window if it has all of them, so the prefix that must match is one shingle, and the
one that is rarest in the corpus makes the fewest candidates. A candidate also has to be long
enough, and to have room before and after the shingle for the rest of the window. What is left is
compared word for word.

The corpus is scanned twice, to count and to probe, and neither its texts nor its shingles are
shuffled. The benchmark side is measured and broadcast; one above the bound goes block by block.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    least,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    translate,
    xxhash64,
)

from staymart.execution import measure
from staymart.llm.frames import (
    null_to_empty,
    checkpoint_to_parquet,
    text_digest,
    pack_row,
)
from staymart.operators.columns import union_all
from staymart.operators.lookup import join_lookup

# A word of a lower-cased text: ASCII letters, digits and anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHINGLE_WORDS = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    one_word_in: int = 20,
    block_bytes: int = 64 * 2**20,
) -> DataFrame:
    """One row per row of `documents` (`doc_id`, `text`), judged against (`item_id`, `text`) items.

    A window is `window` consecutive words of an item, or all words of a shorter one. A word is
    hit if it lies inside any occurrence of a window. The result has `doc_id`, `n_words`, `n_hit`,
    the `hit_words` by position from 0, the `item_ids` with an occurring window as sorted strings,
    `contaminated` (at least one word in `one_word_in` is hit) and the text's `digest`.

    Null and empty texts have no words: such a document is clean and such an item has no window.
    An item with a null id hits words but is not listed, and a repeated id is listed once. Repeated
    documents and null ids each keep their row. An empty benchmark leaves all documents clean.
    Texts of any length are searched whole, and other columns are ignored.
    """
    windows = measure(_build_benchmark_windows(benchmark, window))
    blocks = max(1, ceil(windows.bytes / block_bytes))
    # Items shorter than a shingle are looked for by their own width.
    widths = [row.width for row in windows.frame.select("width").distinct().collect()]
    shingles = _explode_shingles(documents, widths or [_SHINGLE_WORDS])

    found = []
    for block in range(blocks):
        share = windows.frame.filter(pmod(xxhash64("passage"), lit(blocks)) == block)
        hits = _find_occurrences(
            shingles, _index_by_rarest_shingle(share, shingles), with_misses=block == 0
        )
        found.append(checkpoint_to_parquet(hits, "hits") if blocks > 1 else hits)

    def united(arrays: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays)))).alias(arrays)

    judged = (
        union_all(found)
        .groupBy("doc_id", "digest", "n_words")
        .agg(count_if("is_head").alias("rows"), united("hit_words"), united("item_ids"))
        .withColumn("n_hit", size("hit_words").cast("long"))
        .withColumn(
            "contaminated", expr(f"n_hit > 0 AND {one_word_in} * n_hit >= n_words")
        )
        .withColumn("repeat", expr("explode(sequence(1, rows))"))
    )
    return judged.select(
        "doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated", "digest"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """The documents, with all their columns, that `find_contamination` does not flag."""
    report = find_contamination(documents, benchmark, **options)
    flagged = report.filter("contaminated").select("digest", "contaminated").distinct()
    keyed = documents.select(pack_row(documents), text_digest("text"))
    return (
        join_lookup(keyed, flagged, ["digest"])
        .filter("contaminated IS NULL")
        .select("row.*")
    )


def _words() -> Column:
    lowered = translate(null_to_empty("text"), _CAPITALS, _CAPITALS.lower())
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words")


def _hash_shingle(words: str, at: str) -> Column:
    """A hash of `width` words from position `at`. Collisions only add candidates."""
    parts = (
        f"if(width > {i}, get({words}, {at} + {i}), NULL)"
        for i in range(_SHINGLE_WORDS)
    )
    return expr(f"xxhash64({', '.join(parts)})")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window as a `passage`, with its items and the `width` of its shingles."""
    items = benchmark.select(col("item_id").cast("string"), _words()).filter(
        "size(words) > 0"
    )
    starts = expr(f"explode(sequence(1, greatest(1, size(words) - {window - 1})))")
    return (
        items.withColumn("start", starts)
        .groupBy(F.slice("words", col("start"), window).alias("passage"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("width", least(size("passage"), lit(_SHINGLE_WORDS)))
    )


def _explode_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """A row per word and width. One more row per document, its head, lies before the first word.

    Generated code passes `words` along by reference, so these rows are never copied or stored.
    """
    return (
        documents.select("doc_id", text_digest("text"), _words())
        .withColumn("width", explode(lit(widths)))
        .withColumn("at", expr("explode(sequence(-1, size(words) - 1))"))
        .withColumn("shingle", _hash_shingle("words", "at"))
        .withColumn("is_head", expr(f"at = -1 AND width = {widths[0]}"))
    )


def _index_by_rarest_shingle(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Each window under its prefix: its rarest `shingle`, which lies `lead` words into it."""
    leads = expr("explode(sequence(0, size(passage) - width))")
    members = windows.withColumn("lead", leads).withColumn(
        "shingle", _hash_shingle("passage", "lead")
    )
    wanted = broadcast(members.select("shingle").distinct())
    counts = shingles.join(wanted, "shingle", "left_semi").groupBy("shingle").count()
    rarest = expr("min(struct(coalesce(count, 0) AS count, lead, shingle)) AS rarest")
    return (
        members.join(broadcast(counts), "shingle", "left")
        .groupBy("passage", "item_ids")
        .agg(rarest)
        .select(
            "passage", "item_ids", "rarest.lead", col("rarest.shingle").alias("prefix")
        )
    )


def _find_occurrences(
    shingles: DataFrame, index: DataFrame, with_misses: bool
) -> DataFrame:
    """A row per verified occurrence and, `with_misses`, one head row for every document."""
    contains = expr("""shingle = prefix AND CASE
               WHEN size(words) < size(passage) THEN false
               WHEN at < lead OR at - lead + size(passage) > size(words) THEN false
               ELSE slice(words, at - lead + 1, size(passage)) = passage
           END""")
    probes = shingles.withColumn("is_head", col("is_head") & lit(with_misses))
    matched = probes.join(broadcast(index), contains, "left")
    return matched.filter("is_head OR prefix IS NOT NULL").selectExpr(
        "doc_id",
        "digest",
        "bigint(size(words)) AS n_words",
        "is_head",
        "sequence(at - lead, at - lead + size(passage) - 1) AS hit_words",
        "item_ids",
    )
