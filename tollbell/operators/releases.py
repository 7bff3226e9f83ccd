"""Release impact on payment success rates, and version adoption over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import DAY, utc_date, add_seconds
from tollbell.functions.measures import success_counts, sum_if
from tollbell.functions.scoring import Z_THRESHOLD
from tollbell.operators.devices import latest_known
from tollbell.operators.intervals import preaggregate_by_window, add_history_windows

RELEASE_KEY = ["platform", "app_version"]


def get_first_releases(releases: DataFrame) -> DataFrame:
    """Return the earliest release time per platform and version, excluding planned releases."""
    published = releases.filter(F.col("released_ts").isNotNull())
    return published.groupBy(*RELEASE_KEY).agg(
        F.min("released_ts").alias("released_ts")
    )


def release_impact(
    payments: DataFrame, releases: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Run a two-proportion z-test of each release against its platform's other versions.

    The test compares success rates over the release's first 24 hours. `before_rate` is the
    platform's success rate in the 24 hours before the release.
    """
    published = get_first_releases(releases).select(F.struct("*").alias("release"))
    release_windows = published.withColumns(
        {
            "window_start": F.col("release.released_ts"),
            "window_end": add_seconds("release.released_ts", DAY),
        }
    )
    counts = preaggregate_by_window(
        payments, add_history_windows(release_windows, 1), RELEASE_KEY, success_counts()
    )
    counts = counts.filter(F.col("platform") == F.col("release.platform"))

    is_after = F.col("days_back") == 0
    is_new = F.equal_null("app_version", "release.app_version")
    cohorts = {
        "new": is_after & is_new,
        "other": is_after & ~is_new,
        "both": is_after,
        "before": ~is_after,
    }
    agg_exprs = []
    for name, in_cohort in cohorts.items():
        attempts = sum_if(in_cohort, "attempts")
        agg_exprs.append(attempts.alias(f"{name}_attempts"))
        agg_exprs.append(
            F.try_divide(sum_if(in_cohort, "success"), attempts).alias(f"{name}_rate")
        )
    all_release_counts = counts.unionByName(published, allowMissingColumns=True)
    rates = all_release_counts.groupBy("release").agg(*agg_exprs)

    pooled_rate = F.col("both_rate")
    inverse_size_sum = F.try_divide(F.lit(1), "new_attempts") + F.try_divide(
        F.lit(1), "other_attempts"
    )
    z = F.try_divide(
        F.col("new_rate") - F.col("other_rate"),
        F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_size_sum),
    )
    return rates.select(
        "release.*",
        "new_attempts",
        "other_attempts",
        "new_rate",
        "other_rate",
        "before_rate",
        z.alias("z_score"),
        F.coalesce(z < -threshold, F.lit(False)).alias("regressed"),
    )


def compute_version_adoption(events: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute each version's share of a platform's daily players, by their last version of the day."""
    player_versions = (
        events.dropna(subset=RELEASE_KEY)
        .groupBy("user_id", utc_date(), "platform")
        .agg(latest_known("app_version"))
    )
    version_counts = player_versions.groupBy("day", *RELEASE_KEY).agg(
        F.count("*").alias("users")
    )
    share = F.col("users") / F.sum("users").over(Window.partitionBy("day", "platform"))
    return version_counts.join(
        get_first_releases(releases), RELEASE_KEY, "left"
    ).select(
        "day",
        *RELEASE_KEY,
        "users",
        share.alias("share"),
        F.datediff("day", utc_date("released_ts")).alias("days_since_release"),
    )
