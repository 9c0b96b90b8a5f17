"""Mix sources to target weights using Pareto order sampling.

Each source first contributes as many full copies of its documents as fit within its target word count. The remainder
is a fixed-size sample with unequal inclusion probabilities: documents are ranked by the odds of a uniform draw divided
by the odds of their inclusion probability, and selected in that order until the target is met (Rosén, 1997).

A single rank cutoff per source is found from rank histograms, which avoids sorting a source or shuffling any text.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquagrade.llm.frames import (
    apply_preserving_columns,
    sortable_doc_id,
    unique_column_name,
    stored,
    uniform_from_hash,
    text_or_empty,
    with_struct_fields,
    word_count,
)
from aquagrade.runtime import (
    checkpoint_dataframe,
    collect_bounded,
    create_small_dataframe,
)

# The plan is broadcast with one row per source, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000
# Each of the NARROWINGS cutoff search passes picks one of RANGES rank buckets. Only the final bucket is sorted.
RANGES, NARROWINGS = 256, 2

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def allocate_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int,
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping targets at `max_copies` times source size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(total)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[source] = min(
            Fraction(max_copies * sizes[source]),
            words_left * active_weights[source] / weight_left,
        )
        words_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 3,
    size_power: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Return `docs` with size (word count), source_size, target (per source) and copies (in the mix) added.

    `weights` maps each `source` to its weight, or is a callable that builds the mapping from the sorted sources (nulls
    last). Null is treated as a regular source, and sources without a weight contribute nothing. The mix targets
    `total_share` of the corpus word count. A document's probability of an extra copy is proportional to
    size ** `size_power`, and each source is within half a document of its target.

    Documents without words get zero copies. Duplicate rows are all counted and share a rank, so they are selected or
    excluded together. The result is deterministic for a given seed, regardless of partitioning. Empty input returns
    an empty result.
    """
    draw = uniform_from_hash(F.lit(seed), sortable_doc_id(), text_or_empty())
    stats_struct = F.struct(
        word_count(text_or_empty()).alias("size"), draw.alias("draw")
    )
    sizes_df = stored(
        with_struct_fields(docs, stats_struct).select("source", "size", "draw"),
        "document-sizes",
    )
    plan = _allocate_whole_copies(sizes_df, weights, total_share, max_copies)
    candidates = sizes_df.filter("size > 0")
    plan = checkpoint_dataframe(
        plan.join(
            _compute_probability_scales(candidates, plan, size_power), "slot", "left"
        )
    )
    plan = checkpoint_dataframe(
        plan.join(_compute_rank_cutoffs(candidates, plan, size_power), "slot", "left")
    )

    stats_name = unique_column_name(docs, "own")
    plan_name = unique_column_name(docs, "plan")
    stats = F.col(stats_name)
    plan_col = F.col(plan_name)
    joined_df = with_struct_fields(docs, F.struct(stats_struct.alias(stats_name))).join(
        F.broadcast(plan.select(F.struct("*").alias(plan_name))),
        F.col("source").eqNullSafe(plan_col.source),
        "left",
    )
    is_sampled = (
        _pareto_rank(stats.size, stats.draw, plan_col.scale, size_power)
        < plan_col.cut_off
    )
    copies = (
        F.when(stats.size == 0, 0)
        .when(is_sampled, plan_col.whole + 1)
        .otherwise(plan_col.whole)
    )
    columns = {
        "size": stats.size,
        "source_size": plan_col.source_size,
        "target": plan_col.target,
        "copies": copies,
    }
    return joined_df.withColumns(columns).drop(stats_name, plan_name)


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate each row by its copy count from `plan_mix`, returning exactly the columns of `docs`."""

    def replicate_rows(df: DataFrame) -> DataFrame:
        return plan_mix(df, weights, **options).withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
        )

    return apply_preserving_columns(docs, ["doc_id", "text", "source"], replicate_rows)


def _pareto_rank(
    size: Column, draw: Column, scale: Column, size_power: float
) -> Column:
    """Return the odds ratio q as q / (1 + q), preserving order within [0, 1). Documents with probability 1 rank 0."""
    prob = F.when(
        scale.isNotNull(), F.least(scale * F.pow(size, size_power), F.lit(1.0))
    )
    return draw * (1 - prob) / (draw * (1 - prob) + (1 - draw) * prob)


def _allocate_whole_copies(
    sizes_df: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    sizes = dict(
        collect_bounded(sizes_df.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = weights(sources) if callable(weights) else weights
    targets = allocate_targets(
        sizes, source_weights, Fraction(total_share) * sum(sizes.values()), max_copies
    )
    rows = []
    for slot, source in enumerate(sources):
        whole_copies, words_to_sample = divmod(targets[source], sizes[source] or 1)
        rows.append(
            (
                slot,
                source,
                sizes[source],
                float(targets[source]),
                whole_copies,
                float(words_to_sample),
            )
        )
    schema = "slot int, source string, source_size long, target double, whole int, to_draw double"
    return create_small_dataframe(sizes_df.sparkSession, rows, schema)


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    sampling_plan = plan.filter("to_draw > 0").withColumnRenamed(
        "source", "planned_source"
    )
    return df.join(
        F.broadcast(sampling_plan), F.col("source").eqNullSafe(F.col("planned_source"))
    )


def _compute_probability_scales(
    candidates: DataFrame, plan: DataFrame, size_power: float
) -> DataFrame:
    """Find the scale c per source so that probabilities min(1, c * size ** power) yield `to_draw` expected words.

    Each distinct size is tried as the largest with probability below 1. Incorrect choices underestimate c, so the
    maximum estimate is the solution.
    """
    by_size = _join_plan(
        candidates.groupBy("source", "size").agg(F.sum("size").alias("words")), plan
    )
    cumulative_window = Window.partitionBy("slot").orderBy("size")
    guaranteed_words = F.col("source_size") - F.sum("words").over(cumulative_window)
    words_per_scale = F.sum(F.col("words") * F.pow("size", size_power)).over(
        cumulative_window
    )
    estimates = by_size.select(
        "slot", ((F.col("to_draw") - guaranteed_words) / words_per_scale).alias("scale")
    )
    return estimates.groupBy("slot").agg(F.max("scale").alias("scale"))


def _compute_rank_cutoffs(
    candidates: DataFrame, plan: DataFrame, size_power: float
) -> DataFrame:
    """Find the exclusive rank cutoff per source that brings the sampled word count closest to `to_draw`."""
    rank = _pareto_rank(F.col("size"), F.col("draw"), F.col("scale"), size_power)
    ranked = _join_plan(candidates, plan).select("slot", "size", rank.alias("rank"))

    def sum_words_by_bucket(start: Column, bounds: DataFrame) -> DataFrame:
        in_range = ranked.join(F.broadcast(bounds), "slot").filter(
            "rank >= low AND rank < high"
        )
        sums = in_range.groupBy("slot", "to_draw", "high", start.alias("start")).agg(
            F.sum("size").alias("words")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("slot").orderBy("start")
        ) - F.col("words")
        return sums.withColumn("to_draw", F.col("to_draw") - preceding_words)

    bounds = plan.select(
        "slot", "to_draw", F.lit(0.0).alias("low"), F.lit(1.0).alias("high")
    )
    for depth in range(1, NARROWINGS + 1):
        width = float(RANGES) ** -depth
        buckets = sum_words_by_bucket(F.floor(F.col("rank") / width) * width, bounds)
        cutoff_buckets = buckets.filter("to_draw >= 0 AND to_draw < words")
        bounds = checkpoint_dataframe(
            cutoff_buckets.selectExpr(
                "slot", "to_draw", "start AS low", f"start + {width}D AS high"
            )
        )
    first_excluded_rank = F.min(
        F.when(F.col("to_draw") < F.col("words") / 2, F.col("start"))
    )
    words_by_rank = sum_words_by_bucket(F.col("rank"), bounds)
    return words_by_rank.groupBy("slot").agg(
        F.coalesce(first_excluded_rank, F.max("high")).alias("cut_off")
    )
