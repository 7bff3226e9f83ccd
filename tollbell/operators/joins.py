"""Small relational helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast limits for narrow rows (IDs and timestamps) and for hashes: tens of megabytes per executor.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_HASHES = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Expects narrow, materialized rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching the distinct `keys`, or all rows if keys are too many.

    This is only an optimization: downstream logic must also be correct on unfiltered input. `df`
    is never shuffled. Only hashes are broadcast, so the key count bounds the broadcast size
    regardless of key length.
    """
    if keys.count() > MAX_BROADCAST_HASHES:
        return df
    key_hash = F.xxhash64(*keys.columns)
    broadcast_hashes = F.broadcast(keys.select(key_hash.alias("_wanted")))
    return df.join(broadcast_hashes, key_hash == F.col("_wanted"), "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner and left joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank` column.

    Spark also applies the limit before the shuffle, so no task receives an entire group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("rank")


def explode_slices(
    df: DataFrame, slices: Mapping[str, Sequence[str]], name: str
) -> DataFrame:
    """Emit each row once per slice, with its label in column `name` and its columns in `values`."""
    slice_structs = [
        F.struct(F.lit(label).alias(name), F.array(*columns).alias("values"))
        for label, columns in slices.items()
    ]
    return df.select("*", F.inline(F.array(*slice_structs)))
