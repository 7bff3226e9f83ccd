"""Data skew handling for hot keys and heavily duplicated rows that would overload one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbell.operators import joins
from tollbell.sources.scratch import materialize

HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key that is exactly at the hot-key threshold.
_SAMPLED_ROWS = 100

COPIES_PER_CHUNK = 10_000

ROWS_PER_TASK = 250_000


def find_hot_keys(keys_df: DataFrame) -> DataFrame | None:
    """Return the hashes of the hot keys, with no limit on their number, or None if there are none.

    The result is estimated from a sample. Use it only to route rows between two equivalent
    execution strategies, never to decide which rows are in the output.
    """
    fraction = min(1.0, _SAMPLED_ROWS / HOT_KEY_ROWS)
    counts = (
        keys_df.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys_df.columns).alias("_hot"))
        .count()
    )
    hot_keys = materialize(
        counts.filter(F.col("count") >= HOT_KEY_ROWS * fraction).select("_hot")
    )
    return None if hot_keys.isEmpty() else joins.broadcast_if_small(hot_keys)


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> list[DataFrame]:
    """Split a DataFrame into the rows with a hot key and the remaining rows."""
    is_hot = F.xxhash64(*keys) == F.col("_hot")
    return [df.join(hot_keys, is_hot, how) for how in ("left_semi", "left_anti")]


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table that has one row per key, using an inner or left-sided join.

    Materialize both inputs first. A hot key's rows are never shuffled to a single task: if the
    lookup is too large to broadcast, only its hot-key rows are broadcast and the rest are shuffled.
    """
    if lookup.count() <= joins.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, how)
    return skew_join(df, lookup, key, find_hot_keys(df.select(key)), how)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table that has one row per key, without shuffling the hot keys' rows."""
    if hot_keys is None:
        return df.join(lookup, key, how)
    hot_rows, other_rows = split_by_hot_keys(df, [key], hot_keys)
    hot_lookup = joins.broadcast_if_small(
        materialize(split_by_hot_keys(lookup, [key], hot_keys)[0])
    )
    return hot_rows.join(hot_lookup, key, how).unionByName(
        other_rows.join(lookup, key, how)
    )


def aggregate_in_bounded_partitions(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a high-cardinality aggregation by `keys` in partitions of bounded size.

    Spark's partial aggregation would build a hash table of a task's entire input, however large.
    To avoid that, rows are first repartitioned by key, with the partition count scaled to the row
    count. Only hot keys are still combined map-side. The input is scanned several times, so
    materialize it first.
    """
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(df.count() / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    hot_keys = find_hot_keys(df.select(*keys))
    if hot_keys is None:
        return aggregate(df.repartition(num_partitions, *keys))
    hot_rows, other_rows = split_by_hot_keys(df, keys, hot_keys)
    return aggregate(hot_rows).unionByName(
        aggregate(other_rows.repartition(num_partitions, *keys))
    )


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times.

    Only rows with more than `COPIES_PER_CHUNK` copies are shuffled: they are split into chunks
    that are distributed across partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needs_chunking = F.col("copies") > COPIES_PER_CHUNK
    remaining_copies = F.explode(
        F.sequence("copies", F.lit(1), F.lit(-COPIES_PER_CHUNK))
    )
    chunks = (
        df.filter(needs_chunking)
        .withColumn("copies", remaining_copies)
        .repartition(num_partitions, *df.columns)
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("copies", F.lit(COPIES_PER_CHUNK)))
    )
    return (
        df.filter(~needs_chunking)
        .unionByName(chunks)
        .withColumn("copies", copy_index)
        .drop("copies")
    )
