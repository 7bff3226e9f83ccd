"""Split rows into contiguous shards of near-equal byte size, using only Spark expressions.

Rows are range-partitioned. The partition totals give each partition's start offset, a running sum
within the partition gives each row's global offset, and shard boundaries are placed at equal byte
intervals. No task processes more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.llm.corpus import text_or_empty
from tollbell.sources.scratch import materialize_as_parquet

# Bytes per record in addition to its text, such as a length prefix.
RECORD_OVERHEAD = 8


def record_bytes() -> Column:
    """Return a document's size in a shard, including overhead. Null text counts as zero bytes."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive zero-based index in its shard.

    Rows are sorted by `order_by`, nulls first. Each row is assigned to the shard containing its
    middle byte, so no shard's size differs from the mean by more than the largest row, and a very
    large row can leave a shard empty. `size` defaults to `record_bytes()`; null counts as 0.

    Ties in `order_by` are broken by size and then by a hash of the whole row. Duplicate rows get
    consecutive positions. Empty input returns no rows. All other columns are shuffled too, so select
    only those you need; existing `shard` or `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = F.coalesce(record_bytes() if size is None else size, F.lit(0)).cast("long")
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    row = F.struct(*(F.col(f"`{name}`") for name in passthrough_cols))
    # The source partition id acts as a salt, so even identical rows can span several ranges.
    sort_key = F.struct(
        F.struct(*order_by).alias("order"),
        size.alias("size"),
        F.xxhash64(F.to_json(row)).alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    repartitioned = df.select(
        row.alias("row"), sort_key.alias("key")
    ).repartitionByRange("key")
    ranged_df = materialize_as_parquet(
        repartitioned.withColumn("range", F.spark_partition_id())
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.col("bytes_before") + F.sum("key.size").over(running_window)
    twice_midpoint = (2 * end_offset - F.col("key.size")).cast("decimal(20)")
    twice_total = F.greatest(2 * F.col("total"), F.lit(1))
    shard = F.call_function("div", twice_midpoint * n_shards, twice_total)
    assigned = ranged_df.join(
        F.broadcast(_compute_range_offsets(ranged_df)), "range"
    ).select(
        "row",
        F.least(shard, F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(running_window)).alias("rank"),
    )
    min_ranks = assigned.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = (F.col("rank") - F.col("first")).alias("slot")
    return assigned.join(
        F.broadcast(materialize_as_parquet(min_ranks)), "shard"
    ).select("row.*", "shard", slot)


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents to a new directory as one Parquet file per shard, sorted by slot."""
    shards = assign_shards(docs, n_shards).repartitionById(n_shards, "shard")
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_range_offsets(ranged_df: DataFrame) -> DataFrame:
    """Return each range's byte and row offsets and the total bytes, one row per shuffle partition."""
    totals = ranged_df.groupBy("range").agg(
        F.sum("key.size").alias("bytes"), F.count("*").alias("n")
    )
    running_window = Window.orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "range",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("n").over(running_window) - F.col("n")).alias("rows_before"),
        F.sum("bytes").over(full_window).alias("total"),
    )
