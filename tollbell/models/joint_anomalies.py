"""Multivariate anomaly detection on each bucket's traffic, success rate and payer count.

Finds buckets whose metrics are jointly anomalous even if no single metric is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import Instant, timestamp_literal, seconds_since_midnight
from tollbell.operators.kpi import compute_kpi_buckets
from tollbell.sources.scratch import materialize

FEATURES = ("traffic", "success", "payers")

# Below this eigenvalue the covariance is singular (collinear features) and the distance undefined.
MIN_EIGENVALUE = 1e-12


def detect_joint_kpi_anomalies(
    payments: DataFrame, cutoff: Instant, threshold: float = 16.0
) -> DataFrame:
    """Score buckets from `cutoff` on by squared Mahalanobis `distance`, flagging above `threshold`.

    Earlier buckets are the training set for the time-of-day means and a single covariance matrix
    of the residuals. Times of day with no training data are not scored.
    """
    residuals = materialize(_residuals(compute_kpi_buckets(payments, dims=()), cutoff))
    distance = _squared_mahalanobis(_covariance(residuals.filter("training")))
    scored = residuals.filter(~F.col("training")).select(
        "bucket_5m", distance.alias("distance")
    )
    return scored.withColumn(
        "is_anomaly", F.coalesce(F.col("distance") > threshold, F.lit(False))
    )


def _residuals(buckets: DataFrame, cutoff: Instant) -> DataFrame:
    is_training = F.col("bucket_5m") < timestamp_literal(cutoff)
    time_of_day_window = Window.partitionBy(seconds_since_midnight("bucket_5m"))
    values = [
        F.log("pay_attempts"),
        F.col("pay_success") / F.col("pay_attempts"),
        F.log("dau_5m"),
    ]
    residuals = [
        (value - F.avg(F.when(is_training, value)).over(time_of_day_window)).alias(name)
        for name, value in zip(FEATURES, values)
    ]
    return buckets.select(
        "bucket_5m", is_training.alias("training"), *residuals
    ).dropna()


def _covariance(residuals: DataFrame) -> np.ndarray:
    """Return the sample covariance matrix, which is all NaN for fewer than two rows."""
    entries = residuals.agg(
        *[F.covar_samp(a, b) for a in FEATURES for b in FEATURES]
    ).first()
    return np.array(list(entries), dtype=float).reshape(len(FEATURES), -1)


def _squared_mahalanobis(covariance: np.ndarray) -> Column:
    eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num(covariance))
    if eigenvalues.min() < MIN_EIGENVALUE:
        return F.lit(None).cast("double")
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
    coordinates = [
        sum(F.col(name) * w for name, w in zip(FEATURES, row)) for row in whitening
    ]
    return sum(coordinate**2 for coordinate in coordinates)
