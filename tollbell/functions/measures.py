"""Payment status predicates and the aggregate measures built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_success() -> Column:
    """Check whether the status is exactly `success`.

    Any other status, including null, lowers the success rate.
    """
    return F.col("payment_status").eqNullSafe("success")


def is_failure() -> Column:
    """Check whether the status is exactly `fail`. Unlike `~is_success()`, excludes `pending`."""
    return F.col("payment_status").eqNullSafe("fail")


def settled_amount() -> Column:
    """Return the amount of a successful payment, or 0 otherwise."""
    return F.coalesce(F.when(is_success(), F.col("amount")), F.lit(0.0))


def kpi_sums() -> list[Column]:
    """Return the payment aggregates `revenue`, `pay_attempts` and `pay_success`.

    Revenue is gross: it sums all amounts regardless of status or currency.
    """
    return [
        F.sum("amount").alias("revenue"),
        F.count("*").alias("pay_attempts"),
        F.count_if(is_success()).alias("pay_success"),
    ]


def success_counts() -> list[Column]:
    """Return the payment aggregates `attempts` and `success`."""
    return [F.count("*").alias("attempts"), F.count_if(is_success()).alias("success")]


def failure_counts() -> list[Column]:
    """Return the payment aggregates `attempts` and `failures` (any status other than `success`)."""
    return [F.count("*").alias("attempts"), F.count_if(~is_success()).alias("failures")]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column under its original name, for combining partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, name: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))


def rounded_success_rate(
    success: Column | str = "success", attempts: Column | str = "attempts"
) -> Column:
    """Return the success rate rounded half up to four decimals, aliased as `pay_success_rate`.

    Integer division keeps ties exact: 57 / 800 rounds to 0.0713, even though the nearest double to
    0.07125 is slightly smaller.
    """
    numerator, denominator = (
        F.col(c) if isinstance(c, str) else c for c in (success, attempts)
    )
    basis_points = F.when(
        denominator > 0,
        F.call_function("div", numerator * 20_000 + denominator, denominator * 2),
    )
    return (basis_points / 10_000).alias("pay_success_rate")


def sums_differ(a: Column, b: Column) -> Column:
    """Check whether two floating-point sums differ beyond the tolerance for summation order."""
    is_close = F.abs(a - b) <= 1e-6 + 1e-9 * F.least(F.abs(a), F.abs(b))
    return ~(a.eqNullSafe(b) | F.coalesce(is_close, F.lit(False)))
