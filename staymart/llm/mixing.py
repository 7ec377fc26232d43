"""Mix sources to target weights using hash-based threshold sampling.

A source's target is a number of full passes plus a remainder. Each document gets a pseudo-random
`draw` from a seeded hash, and documents with a draw below the source's threshold fill the
remainder. The threshold comes from a histogram of tokens over the leading bits of the draws, in
which only the bucket containing the cutoff is refined. Documents are never sorted.

Draws don't depend on the budget, so mixes are nested: a smaller mix is a subset of any larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    shiftright,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    xxhash64,
)

from staymart.execution import checkpoint, measure
from staymart.functions.names import ColumnOrName, as_column
from staymart.llm.frames import join_key, checkpoint_to_parquet, pack_row, word_count
from staymart.operators.columns import union_all
from staymart.operators.lookup import join_lookup
from staymart.operators.ordering import nulls_last, with_row_number, with_running_totals

_DRAW_BITS = 60
_BUCKET_BITS = 10

# Adds a `weight` column to a DataFrame that has one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted and null sources get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source_names = lit(list(weights)).cast("array<string>")
        weight_map = map_from_arrays(
            source_names, lit([float(weight) for weight in weights.values()])
        )
        weight = coalesce(try_element_at(weight_map, "source"), lit(float(default)))
        return sources.withColumn("weight", weight)

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, nulls_last("source"), "turn", start=0)
        weight = lit([float(weight) for weight in weights])[
            expr(f"int(turn % {len(weights)})")
        ]
        return numbered.withColumn("weight", weight).drop("turn")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that gives the number of copies of each document for each budget.

    `plan` has one row per source and budget: `source`, `budget`, `source_size`, `target`, the
    number of full `passes` and the `threshold`. `sizes` has one row per document, without its text.
    """

    sizes: DataFrame
    plan: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self, budget: float) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, and the tokens `taken`."""
        return self._with_copies(self.sizes, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def apply(self, documents: DataFrame, budget: float) -> DataFrame:
        """Build the mix by emitting the planned number of copies of each document."""
        with_draws = documents.select(
            pack_row(documents), "source", _random_draw(self.seed)
        )
        repeats = expr("explode(array_repeat(0, int(copies)))")
        return (
            self._with_copies(with_draws, budget).select("row", repeats).select("row.*")
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"This mix was planned for the budgets {self.budgets}, not {budget}."
            )
        budget_plan = self.plan.filter(col("budget") == budget)
        joined = join_lookup(df, budget_plan, ["source"], how="inner", nulls_match=True)
        return joined.withColumn("copies", expr("passes + int(draw < threshold)"))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    *,
    max_passes: float = 1.0,
    size: ColumnOrName | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `documents` (`doc_id`, `text`, `source`) for each of the `budgets`.

    A budget is a multiple of the corpus size, in words unless `size` provides token counts. It is
    allocated to sources by weight. Each target is capped at `max_passes` times the source's size,
    and the excess is redistributed to the other sources by weight. Documents are never split, so
    a source misses its target by at most half a document. The texts are read once.

    A null text or size counts as 0, and a null source is its own group. Sources with no tokens or
    no weight are excluded. Rows with the same id and text get the same draw and are sampled
    together. Empty input gives an empty mix. Other columns are ignored here and kept by `apply`.
    """
    token_count = (
        word_count("text") if size is None else greatest(as_column(size), lit(0))
    )
    projected = documents.select(
        "doc_id", "source", token_count.cast("long").alias("size"), _random_draw(seed)
    )
    sizes = checkpoint_to_parquet(projected, "sizes")
    sources = weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    return MixPlan(
        sizes,
        _find_thresholds(sizes, _allocate_targets(sources, budgets, max_passes)),
        budgets,
        seed,
    )


def _random_draw(seed: int) -> Column:
    hashed = xxhash64(lit("mix"), lit(seed), "doc_id", "text")
    return shiftrightunsigned(hashed, 64 - _DRAW_BITS).alias("draw")


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Allocate each budget by weighted water-filling, without iterative redistribution.

    Sources reach their caps in order of cap / weight. Assuming that a prefix of them is capped
    gives a candidate level of tokens per unit weight for the rest. The true level is the maximum.
    """
    with_caps = sources.withColumn(
        "cap", expr("if(weight > 0, source_size, 0)") * float(max_passes)
    )
    saturation_order = [try_divide("cap", "weight"), "source"]
    running_totals = with_running_totals(
        with_caps, ["cap", "weight", "source_size"], saturation_order
    )
    running_totals = running_totals.withColumn("budget", explode(lit(list(budgets))))
    level_expr = "try_divide(budget * source_size_total - cap_before, weight_total - weight_before)"
    levels = running_totals.groupBy("budget").agg(
        expr(f"coalesce(max({level_expr}), 0D) AS level")
    )
    return running_totals.join(broadcast(levels), "budget").selectExpr(
        "source", "budget", "source_size", "least(cap, level * weight) AS target"
    )


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `passes` and `threshold` to the targets, refining each boundary bucket to one draw."""
    target_expr = "bigint(round(target))"
    pending = targets.select(
        expr(
            f"struct(*, {target_expr} div greatest(source_size, 1) AS passes) AS plan"
        ),
        join_key("source").alias("key"),
        lit(0).cast("long").alias("parent"),
        expr(f"{target_expr} % greatest(source_size, 1) AS missing"),
    )
    draws = sizes.select(join_key("source").alias("key"), "size", "draw")
    resolved = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = checkpoint(
            _find_boundary_buckets(pending, _build_histogram(draws, shift))
        )
        resolved.append(
            boundaries.filter("threshold IS NOT NULL").select("plan.*", "threshold")
        )
        pending = boundaries.filter("threshold IS NULL").drop("threshold")
        if pending.isEmpty():
            break
        buckets = measure(pending.select("key", "parent").distinct())
        draws = draws.withColumn("parent", shiftright("draw", shift))
        draws = checkpoint(join_lookup(draws, buckets, ["key", "parent"], how="inner"))
    return union_all(resolved)


def _build_histogram(draws: DataFrame, shift: int) -> DataFrame:
    """Sum tokens per source and bucket. `before` is the exclusive running total within `parent`."""
    buckets = draws.groupBy("key", shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    parent_window = Window.partitionBy("key", "parent").orderBy("bucket")
    buckets = buckets.withColumn("parent", shiftright("bucket", _BUCKET_BITS))
    return buckets.withColumn(
        "before", F.sum("tokens").over(parent_window) - col("tokens")
    )


def _find_boundary_buckets(pending: DataFrame, histogram: DataFrame) -> DataFrame:
    """Find the bucket where each running total reaches `missing`, and the threshold if resolved."""
    contains_cutoff = expr(
        "s.key = h.key AND s.parent = h.parent AND missing > before AND missing <= before + tokens"
    )
    threshold_expr = """CASE
        WHEN missing = 0 THEN 0
        WHEN lowest = highest THEN lowest + int(2 * (missing - before) > tokens)
    END AS threshold"""
    boundaries = pending.alias("s").join(histogram.alias("h"), contains_cutoff, "left")
    return boundaries.selectExpr(
        "plan",
        "s.key",
        "bucket AS parent",
        "missing - before AS missing",
        threshold_expr,
    )
