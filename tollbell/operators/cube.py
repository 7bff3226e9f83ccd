"""Daily KPI cube over every subset of the dimensions, with exact distinct payer counts.

A distinct count in a cube shuffles every payer once per grouping set, which is unnecessary for
most payers. If a payer's cells for a day differ in at most one dimension, the payer counts once per
cell in grouping sets that include that dimension, and once overall in the rest. These payers are
pre-aggregated, so only the remaining payers' IDs are carried into the cube.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import utc_date
from tollbell.functions.measures import kpi_sums, sum_if, sum_columns
from tollbell.operators.kpi import KPI_SUM_COLUMNS
from tollbell.schemas import DIMENSIONS


def build_kpi_cube(payments: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Build the KPI cube, with one row per day, grouping set and combination of dimension values.

    `rolled_up` is a bitmask of the omitted dimensions, with the first dimension as the most
    significant bit. It distinguishes a rolled-up column from a null in the data.
    """
    dim_bits = {dim: 1 << position for position, dim in enumerate(reversed(dims))}
    rolled_up = F.col("rolled_up")
    varying = F.col("varying")
    expanded = (
        _aggregate_payer_cells(payments, dim_bits)
        .withColumn("rolled_up", F.explode(F.lit(list(range(2 ** len(dims))))))
        .withColumns(
            {
                d: F.when(rolled_up.bitwiseAND(bit) == 0, F.col(d))
                for d, bit in dim_bits.items()
            }
        )
    )
    groups_by_varying_dim = rolled_up.bitwiseAND(varying) != varying
    preaggregated_payers = sum_if(
        F.col("user_id").isNull() & (F.col("is_first") | groups_by_varying_dim),
        "payers",
    )
    return expanded.groupBy("day", "rolled_up", *dims).agg(
        *sum_columns("pay_attempts", "pay_success", "revenue"),
        (preaggregated_payers + F.count_distinct("user_id")).alias("payers"),
    )


def _aggregate_payer_cells(payments: DataFrame, dim_bits: dict[str, int]) -> DataFrame:
    """Sum KPIs per day, cell and `varying`, the bitmask of dimensions that vary within a payer's day.

    `is_first` marks one cell per payer and day. `user_id` is kept only if several dimensions vary.
    """
    payer_day_window = Window.partitionBy("user_id", "day").orderBy(*dim_bits)
    diff_mask = sum(
        F.when(F.col(dim).eqNullSafe(F.col("first_cell")[dim]), 0).otherwise(bit)
        for dim, bit in dim_bits.items()
    )
    full_day_window = payer_day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        payments.groupBy("user_id", utc_date(), *dim_bits)
        .agg(*kpi_sums())
        .withColumn(
            "first_cell",
            F.struct(*[F.first(d).over(full_day_window).alias(d) for d in dim_bits]),
        )
        .withColumns(
            {
                "is_first": diff_mask == 0,
                "varying": F.bit_or(diff_mask).over(full_day_window),
            }
        )
        .withColumn("user_id", F.when(F.bit_count("varying") > 1, F.col("user_id")))
        .groupBy("day", *dim_bits, "varying", "is_first", "user_id")
        .agg(*sum_columns(*KPI_SUM_COLUMNS), F.count("*").alias("payers"))
    )
