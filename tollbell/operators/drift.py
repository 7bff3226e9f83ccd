"""CUSUM and change-point detection for gradual or persistent shifts that per-bucket scores miss.

Both algorithms are sequential, so the last step runs in pandas. Its input is counts per bucket or
hour, so its size depends on the time range and not on traffic volume. The UDFs are nested so that
they are serialized by value and executors do not need this package installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import BUCKET_SECONDS, HOUR, period_number
from tollbell.functions.measures import failure_counts, success_counts
from tollbell.functions.scoring import FLOAT_TOLERANCE


def detect_slow_drift(
    payments: DataFrame, slack: float = 0.5, threshold: float = 5.0
) -> DataFrame:
    """Compute CUSUM alarms on the failures of each provider and platform (Page, Biometrika 1954).

    Each bucket adds its standardized excess failures, minus `slack`, to a cumulative sum floored
    at 0. When the sum exceeds `threshold`, an alarm is emitted and the sum resets to 0.
    """
    keys = ["provider", "platform"]
    bucket = period_number("event_ts", BUCKET_SECONDS).alias("bucket")
    buckets = payments.groupBy(*keys, bucket).agg(*failure_counts())
    series_window = Window.partitionBy(*keys)
    buckets = buckets.withColumns(
        {
            "p": F.sum("failures").over(series_window)
            / F.sum("attempts").over(series_window),
            "is_first": F.col("bucket") == F.min("bucket").over(series_window),
        }
    )
    expected = F.col("attempts") * F.col("p")
    standardized_excess = (F.col("failures") - expected) / F.sqrt(
        expected * (1 - F.col("p"))
    )
    residuals = buckets.where((F.col("p") > 0) & (F.col("p") < 1)).select(
        *keys, "bucket", "is_first", standardized_excess.alias("excess")
    )

    def compute_cusum_alarms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cusum, alarm_count = 0.0, 0
        for batch in batches:
            levels = np.zeros(len(batch))
            alarm_numbers = np.zeros(len(batch), dtype="int32")
            for i, (is_first, residual) in enumerate(
                zip(batch["is_first"], batch["excess"])
            ):
                if is_first:
                    cusum, alarm_count = 0.0, 0
                cusum = max(0.0, cusum + residual - slack)
                if cusum > threshold + FLOAT_TOLERANCE:
                    alarm_count += 1
                    levels[i], alarm_numbers[i], cusum = cusum, alarm_count, 0.0
            yield batch[[*keys, "bucket"]].assign(level=levels, alarm_no=alarm_numbers)[
                alarm_numbers > 0
            ]

    # The window functions above have already co-located each series in one partition.
    alarms = residuals.sortWithinPartitions(*keys, "bucket").mapInPandas(
        compute_cusum_alarms,
        "provider string, platform string, bucket bigint, level double, alarm_no int",
    )
    bucket_start = F.timestamp_seconds(F.col("bucket") * BUCKET_SECONDS).alias(
        "bucket_5m"
    )
    return alarms.select(*keys, bucket_start, "level", "alarm_no")


def detect_rate_change_points(payments: DataFrame, min_gain: float = 10.0) -> DataFrame:
    """Split each provider's hourly series into periods of stable success rate by binary segmentation.

    A period is split at the point that most increases the binomial log-likelihood, provided the
    gain exceeds `min_gain`. Both sides are then split recursively.
    """
    hour = period_number("event_ts", HOUR).alias("hour")
    hourly_counts = payments.groupBy("provider", hour).agg(*success_counts())

    def segment_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        cum_attempts = np.concatenate([[0], pdf["attempts"].cumsum()])
        cum_success = np.concatenate([[0], pdf["success"].cumsum()])

        def log_likelihood(start, end):
            n = cum_attempts[end] - cum_attempts[start]
            s = cum_success[end] - cum_success[start]
            return s * np.log(np.maximum(s, 1) / n) + (n - s) * np.log(
                np.maximum(n - s, 1) / n
            )

        bounds, pending = [0, len(pdf)], [(0, len(pdf))]
        while pending:
            start, end = pending.pop()
            splits = np.arange(start + 1, end)
            gains = np.round(
                log_likelihood(start, splits)
                + log_likelihood(splits, end)
                - log_likelihood(start, end),
                6,
            )
            if len(splits) and gains.max() > min_gain:
                best_split = splits[gains.argmax()]
                bounds.append(best_split)
                pending += [(start, best_split), (best_split, end)]

        bounds = np.sort(bounds)
        return pd.DataFrame(
            {
                "provider": pdf["provider"].iloc[0],
                "first_hour": pdf["hour"].to_numpy()[bounds[:-1]],
                "last_hour": pdf["hour"].to_numpy()[bounds[1:] - 1],
                "attempts": np.diff(cum_attempts[bounds]),
                "success": np.diff(cum_success[bounds]),
            }
        )

    periods = hourly_counts.groupBy("provider").applyInPandas(
        segment_series,
        "provider string, first_hour bigint, last_hour bigint, attempts bigint, success bigint",
    )
    return periods.select(
        "provider",
        F.timestamp_seconds(F.col("first_hour") * HOUR).alias("period_start"),
        F.timestamp_seconds((F.col("last_hour") + 1) * HOUR).alias("period_end"),
        "attempts",
        "success",
        (F.col("success") / F.col("attempts")).alias("rate"),
    )
