"""Z-scores and revenue impact estimates for anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

RATE = "pay_success_rate"
REVENUE = "revenue"
METRICS = (RATE, REVENUE)

# Detector defaults: the number of standard deviations below the baseline that flags an anomaly,
# the floor on the z-score denominator, and the flat amount assumed per lost payment.
Z_THRESHOLD = 3.0
MIN_STD = 1e-9
AVG_TICKET_SIZE = 50.0

# Small samples can fall exactly on a threshold, where floating-point error would otherwise
# determine the outcome.
FLOAT_TOLERANCE = 1e-9


def stddev_or_zero(
    value: Column | str, window_spec: WindowSpec | None = None
) -> Column:
    """Return the sample standard deviation, or 0 for fewer than two values."""
    stddev = F.stddev_samp(value)
    return F.coalesce(
        stddev if window_spec is None else stddev.over(window_spec), F.lit(0.0)
    )


def z_score(actual_col: str = "actual", min_std: float = MIN_STD) -> Column:
    """Compute a z-score from the `baseline` and `std` columns, flooring `std` at `min_std`."""
    return (F.col(actual_col) - F.col("baseline")) / F.greatest("std", F.lit(min_std))


def is_below_with_tolerance(value: Column, threshold: Column | float) -> Column:
    """Check whether a value is below `threshold` by more than `FLOAT_TOLERANCE`."""
    return value < threshold - FLOAT_TOLERANCE


def lost_sales(attempts_col: str, ticket_size: float = AVG_TICKET_SIZE) -> Column:
    """Estimate the cost of a success rate drop as lost payments times `ticket_size`."""
    return (F.col("baseline") - F.col("actual")) * F.col(attempts_col) * ticket_size


def estimated_impact(ticket_size: float = AVG_TICKET_SIZE) -> Column:
    """Estimate a bucket's lost revenue for either metric; negative if it is above its baseline."""
    lost_revenue = F.col("baseline") - F.col("actual")
    is_rate = F.col("metric") == RATE
    return F.when(is_rate, lost_sales("pay_attempts", ticket_size)).otherwise(
        lost_revenue
    )


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to six decimals so that floating-point error does not affect rankings."""
    return F.round(score, 6)
