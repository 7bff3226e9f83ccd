"""Resample sources to target weights by solving a subset-sum problem per source.

Each source is repeated for as many full passes as fit in its target. The remainder is filled using
its document length histogram, which determines how many documents of each length get one extra
copy. A seeded hash then selects those documents. No step loads more than one source's histogram.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbell.llm.corpus import (
    WORD_PATTERN,
    count_matches,
    unique_column_name,
    text_or_empty,
)
from tollbell.operators.joins import broadcast_if_small, null_safe_join
from tollbell.sources.scratch import materialize_as_parquet

# Salt buckets per (source, length) group, so a skewed group is not ranked in a single task.
_SLICES = 1024

# Words of each budget that the proportional allocation reserves for the knapsack solver.
_KNAPSACK_WORDS = 20_000


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    total_words: int | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` and `copies`, and its source's `source_size` and `target`.

    Sizes are word counts. `total_words` (default: the corpus size) is allocated across sources by
    weight, and no document is sampled more than `max_copies` times. Sampling depends only on the
    rows and the seed, not on row order, partitioning or task retries.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and
    empty texts have size 0 and are never sampled. Long texts are never truncated. Duplicate rows
    and ids count as separate documents. Empty input returns no rows. Other columns are preserved,
    but any that share a name with an added column are overwritten.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    word_count = count_matches(text_or_empty(), WORD_PATTERN)
    bucket_key = F.struct(
        "source",
        word_count.alias("size"),
        F.pmod(sample_hash, F.lit(_SLICES)).alias("slice"),
    )
    bucket_counts = materialize_as_parquet(
        docs.groupBy(bucket_key.alias("cell")).count().select("cell.*", "count")
    )
    plans = _plan_extra_copies(
        bucket_counts,
        _compute_source_budgets(bucket_counts, weights, total_words, max_copies),
        seed,
    )

    bucket_col, hash_col, plan_col = (
        unique_column_name(docs, name) for name in ("cell", "draw", "plan")
    )
    docs_with_plan = docs.withColumns(
        {bucket_col: bucket_key, hash_col: sample_hash}
    ).join(plans.toDF(bucket_col, plan_col), bucket_col)
    rank = F.row_number().over(Window.partitionBy(bucket_col).orderBy(hash_col))
    copies = F.col(plan_col)["passes"] + (rank <= F.col(plan_col)["quota"]).cast("int")
    new_columns = {
        "size": F.col(bucket_col)["size"],
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
        "copies": F.when(F.col(bucket_col)["size"] > 0, copies).otherwise(0),
    }
    return docs_with_plan.withColumns(new_columns).drop(bucket_col, hash_col, plan_col)


def expand_copies(mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of `mix_sources` output `copies` times."""
    return mix.withColumn("copies", F.explode(F.array_repeat(F.lit(0), "copies"))).drop(
        "copies"
    )


def compute_source_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    total_words: int,
    max_copies: int,
) -> dict[str | None, Fraction]:
    """Allocate `total_words` by weight, redistributing any excess over `max_copies` full passes."""
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights[source] > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total_words)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        uncapped_target = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_copies * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select to approximate the word budget.

    All lengths are first sampled at the same rate to preserve the source's length distribution. A
    bounded knapsack over the unselected documents then fills the remainder as closely as possible.
    """
    total_words = int(lengths @ counts)
    proportional_budget = max(0, budget - _KNAPSACK_WORDS)
    selected_counts = np.zeros_like(counts)
    cumulative_words = 0
    selected_words = 0
    for i in np.argsort(-lengths):
        cumulative_words += int(lengths[i] * counts[i])
        selected_counts[i] = min(
            counts[i],
            (cumulative_words * proportional_budget // total_words - selected_words)
            // lengths[i],
        )
        selected_words += int(selected_counts[i] * lengths[i])
    return selected_counts + _solve_knapsack(
        lengths, counts - selected_counts, budget - selected_words, seed
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose word total is closest to the budget; ties go to the smaller total."""
    # Reduce to 0/1 knapsack by binary splitting: items of 1, 2, 4, ... documents can form any count.
    items = []
    for i, remaining in enumerate(counts.tolist()):
        for power in range(remaining.bit_length()):
            items.append((i, min(1 << power, remaining)))
            remaining -= items[-1][1]

    reachable = np.zeros(2 * budget + 1, dtype=bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), dtype=np.int32)
    for item_idx in np.random.default_rng(seed).permutation(len(items)):
        if reachable[budget]:
            break
        i, count = items[item_idx]
        num_words = lengths[i] * count
        new_sums = num_words + np.flatnonzero(
            reachable[:-num_words] & ~reachable[num_words:]
        )
        reachable[new_sums], backpointers[new_sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    num_words = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while num_words:
        i, count = items[backpointers[num_words]]
        selected_counts[i] += count
        num_words -= lengths[i] * count
    return selected_counts


def _compute_source_budgets(
    bucket_counts: DataFrame,
    weights: Mapping[str | None, float],
    total_words: int | None,
    max_copies: int,
) -> DataFrame:
    """Return each source's size and target, split into full `passes` and a leftover word `budget`."""
    spark = bucket_counts.sparkSession
    source_size = F.sum(F.col("size") * F.col("count")).alias("source_size")
    sources = materialize_as_parquet(bucket_counts.groupBy("source").agg(source_size))
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    # Collect only the sources listed in `weights` to the driver.
    weighted_sources = spark.createDataFrame(
        pa.table({"source": pa.array(list(weights), pa.string())})
    )
    sizes = dict(
        null_safe_join(
            sources, broadcast_if_small(weighted_sources), ["source"]
        ).collect()
    )
    targets = compute_source_targets(sizes, weights, total_words, max_copies)
    allocations = [
        divmod(round(targets[source]), size or 1) for source, size in sizes.items()
    ]
    budget_columns = {
        "source": pa.array(list(sizes), pa.string()),
        "target": pa.array([float(targets[source]) for source in sizes], pa.float64()),
        "passes": pa.array([passes for passes, _ in allocations], pa.int32()),
        "budget": pa.array([budget for _, budget in allocations], pa.int64()),
    }
    budgets = broadcast_if_small(spark.createDataFrame(pa.table(budget_columns)))
    return materialize_as_parquet(
        null_safe_join(sources, budgets, ["source"], "left").fillna(0)
    )


def _plan_extra_copies(
    bucket_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute how many documents get an extra copy in each (source, length, slice) bucket."""

    def allocate_budget(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        budget = histogram["budget"][0].as_py()
        has_words = lengths > 0
        extra_counts = np.zeros_like(counts)
        extra_counts[has_words] = fit_budget(
            lengths[has_words], counts[has_words], budget, seed
        )
        return histogram.drop_columns(["count", "budget"]).append_column(
            "wanted", pa.array(extra_counts)
        )

    histograms = bucket_counts.groupBy("source", "size").agg(
        F.sum("count").alias("count")
    )
    histograms = null_safe_join(histograms, broadcast_if_small(budgets), ["source"])
    schema = histograms.drop("count", "budget").schema.add("wanted", "long")
    allocations = histograms.groupBy("source").applyInArrow(allocate_budget, schema)

    slice_window = Window.partitionBy("source", "size").orderBy("slice")
    bucket_offsets = bucket_counts.withColumn(
        "before", F.sum("count").over(slice_window) - F.col("count")
    )
    quota = (F.col("wanted") - F.col("before")).alias("quota")
    return null_safe_join(bucket_offsets, allocations, ["source", "size"]).select(
        F.struct("source", "size", "slice"),
        F.struct("source_size", "target", "passes", quota),
    )
