"""As-of joins: match each left row to the right row closest in time with the same join keys.

The left side has the keys, a timestamp and any other columns. The right side has the keys,
`match_ts` and optionally a non-null value `match`. Null keys match each other. The result has each
left row with the columns of its match, which are null if there is none. Duplicate left rows may be
collapsed into one, so `copies` gives the number of input rows each output row represents.

For ordinary keys, both sides are unioned and sorted in a single shuffle. A hot key, such as an id
shared by all signed-out players, would overload one task that way. Its duplicates are collapsed
before the shuffle, its timeline is partitioned into ten-second slices, and each slice receives the
few right rows from other slices that it could match. Both paths give the same result.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tollbell.functions.clock import MICROS_PER_SECOND, period_number, add_seconds
from tollbell.operators.skew import find_hot_keys, split_by_hot_keys

BACKWARD, FORWARD = -1, 1
SLICE_SECONDS = 10


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    direction: int,
    *,
    ts: str = "event_ts",
    within: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the closest right row at or before (`BACKWARD`) or after (`FORWARD`) it.

    `within` is the maximum distance in seconds. Equal timestamps match in either direction unless
    `strict` is set. Ties between right rows with the same timestamp go to the greatest value.
    """
    search = _AsofSearch(
        keys, ts, [direction], within, strict, "match" in right.columns, False
    )
    return search.run(left, right)


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    ts: str = "event_ts",
    within: int | None = None,
) -> DataFrame:
    """Join each left row to the nearest right row in either direction. Ties go to the least value."""
    search = _AsofSearch(
        keys, ts, [BACKWARD, FORWARD], within, False, "match" in right.columns, True
    )
    return search.run(left, right)


@dataclass(frozen=True)
class _AsofSearch:
    keys: Sequence[str]
    ts: str
    directions: Sequence[int]
    within: int | None
    strict: bool
    has_value: bool
    least_wins: bool

    @property
    def mark_columns(self) -> list[str]:
        return ["match_ts", "match"] if self.has_value else ["match_ts"]

    def run(self, left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(*self.keys, *self.mark_columns)
        hot_keys = find_hot_keys(
            left.select(*self.keys).unionByName(right.select(*self.keys))
        )
        if hot_keys is None:
            return self._unsliced(left, right)
        hot_left, left = split_by_hot_keys(left, self.keys, hot_keys)
        hot_right, right = split_by_hot_keys(right, self.keys, hot_keys)
        timeline_parts = self._sliced(hot_left, hot_right)
        hot_matches = self._answers(
            timeline_parts, [*self.keys, "_slice"], left.columns
        )
        return self._unsliced(left, right).unionByName(hot_matches)

    def _unsliced(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join the non-skewed keys. Keeping `copies` a literal lets Spark prune later steps."""
        one = F.lit(1).cast("bigint")
        timeline_parts = [left.withColumn("copies", one), right]
        return self._answers(timeline_parts, self.keys, left.columns).withColumn(
            "copies", one
        )

    def _answers(
        self,
        timeline_parts: Sequence[DataFrame],
        partition_cols: Sequence[str],
        left_cols: Sequence[str],
    ) -> DataFrame:
        """Match each left row within its partition, which must hold the right rows it needs."""
        timeline = functools.reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), timeline_parts
        )
        candidates = {
            f"_side{n}": self._closest(partition_cols, direction)
            for n, direction in enumerate(self.directions)
        }
        left_rows = timeline.withColumns(candidates).filter(F.col("copies").isNotNull())
        best_match = F.array_min(
            F.array(*[self._ranked(F.col(name)) for name in candidates])
        )["mark"]
        return left_rows.withColumn("_mark", best_match).select(
            *left_cols, "copies", "_mark.*"
        )

    def _sliced(self, left: DataFrame, right: DataFrame) -> list[DataFrame]:
        """Return the DataFrames that make up the time-sliced timeline for the hot keys."""
        if self.has_value:
            preferred_value = F.min("match") if self.least_wins else F.max("match")
            right = right.groupBy(*self.keys, "match_ts").agg(
                preferred_value.alias("match")
            )
        else:
            right = right.distinct()
        left_counts = left.groupBy(*left.columns).agg(F.count("*").alias("copies"))
        left_counts = left_counts.withColumn(
            "_slice", period_number(self.ts, SLICE_SECONDS)
        )

        if self.within is not None and self.within <= SLICE_SECONDS:
            offsets = [0, *[-direction * self.within for direction in self.directions]]
            target_slices = F.array(
                *[
                    period_number(add_seconds("match_ts", offset), SLICE_SECONDS)
                    for offset in offsets
                ]
            )
            return [
                left_counts,
                right.withColumn("_slice", F.explode(F.array_distinct(target_slices))),
            ]
        sliced_right = right.withColumn(
            "_slice", period_number("match_ts", SLICE_SECONDS)
        )
        return [
            left_counts,
            sliced_right,
            *[self._carried_in(left_counts, sliced_right, d) for d in self.directions],
        ]

    def _carried_in(
        self, left: DataFrame, right: DataFrame, direction: int
    ) -> DataFrame:
        """For each slice with left rows, find the closest right row outside it, using one row per slice."""
        closest, closest_by = (
            (F.max, F.max_by) if direction == BACKWARD else (F.min, F.min_by)
        )
        boundary_aggs = [closest("match_ts"), closest_by("match", "match_ts")]
        slices = (
            right.unionByName(left, allowMissingColumns=True)
            .groupBy(*self.keys, "_slice")
            .agg(
                (F.sum("copies") > 0).alias("_probed"),
                *[
                    value.alias(name)
                    for name, value in zip(self.mark_columns, boundary_aggs)
                ],
            )
        )
        window = _directional_window(self.keys, F.col("_slice"), direction)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        filled = slices.withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding_frame)
                for name in self.mark_columns
            }
        )
        return filled.filter(F.col("_probed") & F.col("match_ts").isNotNull()).drop(
            "_probed"
        )

    def _closest(self, partition_cols: Sequence[str], direction: int) -> Column:
        """Return the last right row that precedes each left row in the window order."""
        is_right_row = F.col("match_ts").isNotNull()
        tie_breakers = [is_right_row.asc() if self.strict else is_right_row.desc()]
        if self.has_value:
            tie_breakers.append(F.desc("match") if self.least_wins else F.asc("match"))
        window = _directional_window(
            partition_cols, F.coalesce(self.ts, "match_ts"), direction, *tie_breakers
        )
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last(
            F.when(is_right_row, F.struct(*self.mark_columns)), ignorenulls=True
        ).over(running_frame)

    def _ranked(self, candidate: Column) -> Column:
        """Prefix a candidate with sort keys for comparing directions; null if missing or out of range."""
        distance = F.abs(F.unix_micros(candidate["match_ts"]) - F.unix_micros(self.ts))
        in_range = (
            candidate.isNotNull()
            if self.within is None
            else distance <= self.within * MICROS_PER_SECOND
        )
        tie_break = candidate[self.mark_columns[-1]].alias("tie_break")
        return F.when(
            in_range,
            F.struct(distance.alias("distance"), tie_break, candidate.alias("mark")),
        )


def _directional_window(
    partition_cols: Sequence[str],
    time_col: Column,
    direction: int,
    *tie_breakers: Column,
) -> WindowSpec:
    """Build a window ordered so that candidate right rows precede the left rows they can match."""
    order = time_col.asc() if direction == BACKWARD else time_col.desc()
    return Window.partitionBy(*partition_cols).orderBy(order, *tie_breakers)
