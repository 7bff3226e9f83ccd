"""Scores of each bucket's success rate and revenue against the same time on other days.

Every operator takes KPI cells, or any rows with `bucket_5m` and the three KPI sums. After they
are added up, a window holds one row per day, however many payments there were. Only falls are
flagged, never spikes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import (
    ALLOWED_LATENESS,
    DAY,
    is_late_arrival,
    hour_and_minute,
    period_number,
    seconds_since_midnight,
)
from tollbell.functions.measures import sum_columns
from tollbell.functions.scoring import (
    METRICS,
    MIN_STD,
    RATE,
    REVENUE,
    Z_THRESHOLD,
    AVG_TICKET_SIZE,
    is_below_with_tolerance,
    estimated_impact,
    lost_sales,
    stddev_or_zero,
    z_score,
)
from tollbell.operators.intervals import HISTORY_DAYS
from tollbell.operators.joins import null_safe_join
from tollbell.operators.kpi import KPI_SUM_COLUMNS, compute_bucket_sums
from tollbell.schemas import GOLD_ANOMALY

SCORE_COLUMNS = GOLD_ANOMALY.schema.names

_BASELINE_SUFFIX = {RATE: "rate", REVENUE: "revenue"}
_CENTRES = {"mean": F.avg, "median": lambda value: F.percentile(value, 0.5)}


def aggregate_metrics(kpi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per bucket with the KPI sums and the unrounded success rate."""
    totals = kpi.groupBy(*by, "bucket_5m").agg(*sum_columns(*KPI_SUM_COLUMNS))
    return totals.withColumn(RATE, F.try_divide("pay_success", "pay_attempts"))


def unpivot_metrics(
    kpi: DataFrame, metrics: Sequence[str] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """One row per bucket and `metric`, with its `actual` value and the bucket's attempts."""
    kept = [*by, "bucket_5m", "pay_attempts"]
    return aggregate_metrics(kpi, by).unpivot(kept, list(metrics), "metric", "actual")


def with_time_of_day_baseline(
    series: DataFrame, keys: Sequence[str], ts: str = "bucket_5m", value: str = "actual"
) -> DataFrame:
    """A series with the `baseline` and `std` of its time of day over all days, its own included."""
    slot = Window.partitionBy(*keys, seconds_since_midnight(ts))
    return series.withColumns(
        {"baseline": F.avg(value).over(slot), "std": stddev_or_zero(value, slot)}
    )


def anomaly_scores(
    kpi: DataFrame,
    threshold: float = Z_THRESHOLD,
    ticket: float = AVG_TICKET_SIZE,
    metrics: Sequence[str] = METRICS,
    by: Sequence[str] = (),
) -> DataFrame:
    """A scored row per bucket and metric, and per value of the columns `by` if there are any.

    A bucket is part of its own baseline, so with n days no score exceeds (n - 1) / sqrt(n) in
    size: at the default threshold nothing can be flagged before the eleventh day. Use
    `trailing_scores` on a shorter history.
    """
    series = with_time_of_day_baseline(
        unpivot_metrics(kpi, metrics, by), [*by, "metric"]
    )
    return _with_score_columns(series, threshold, ticket).select(*by, *SCORE_COLUMNS)


def compute_seasonal_baseline(kpi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The mean and deviation of both metrics per time of day, over the days with payments then."""
    statistics = [
        aggregate(metric).alias(f"{name}_{suffix}")
        for metric, suffix in _BASELINE_SUFFIX.items()
        for name, aggregate in (("baseline", F.avg), ("std", F.stddev_samp))
    ]
    slots = aggregate_metrics(kpi, by).groupBy(*by, *hour_and_minute())
    return slots.agg(F.count("*").alias("n_days"), *statistics)


def join_baseline(totals: DataFrame, baseline: DataFrame) -> DataFrame:
    """Bucket totals with the statistics of their time of day, of which there are at most 1,440."""
    slotted = totals.select("*", *hour_and_minute())
    return slotted.join(F.broadcast(baseline), ["h", "m"]).drop(
        "h", "m", "n_days", "pay_success"
    )


def score_against_baseline(
    attached: DataFrame, threshold: float = Z_THRESHOLD, ticket: float = AVG_TICKET_SIZE
) -> DataFrame:
    """Scores against a baseline that `attach_baseline` supplied, such as a stored one."""

    def reading(metric: str) -> Column:
        suffix = _BASELINE_SUFFIX[metric]
        return F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("actual"),
            F.col(f"baseline_{suffix}").alias("baseline"),
            F.coalesce(f"std_{suffix}", F.lit(0.0)).alias("std"),
        )

    series = attached.select(
        "bucket_5m", "pay_attempts", F.inline(F.array(*map(reading, METRICS)))
    )
    return _with_score_columns(series, threshold, ticket).select(*SCORE_COLUMNS)


def score_success_rates(
    counts: DataFrame,
    baseline: DataFrame,
    by: Sequence[str] = (),
    ticket: float = AVG_TICKET_SIZE,
) -> DataFrame:
    """`attempts` and `success` per bucket, scored against a baseline with the same `by`."""
    usual = baseline.select(
        *by,
        "h",
        "m",
        F.col("baseline_rate").alias("baseline"),
        F.coalesce("std_rate", F.lit(0.0)).alias("std"),
    )
    actual = (F.col("success") / F.col("attempts")).alias("actual")
    rates = null_safe_join(
        counts.select("*", actual, *hour_and_minute()), usual, [*by, "h", "m"]
    )
    impact = lost_sales("attempts", ticket)
    return rates.withColumns({"z_score": z_score(), "impact_estimated": impact}).drop(
        "h", "m"
    )


def compute_trailing_scores(
    kpi: DataFrame,
    centre: str = "mean",
    days: int = HISTORY_DAYS,
    min_history: int = HISTORY_DAYS,
    threshold: float = Z_THRESHOLD,
    ticket: float = AVG_TICKET_SIZE,
    min_std: float = MIN_STD,
    min_attempts: int = 1,
) -> DataFrame:
    """Scores against the `mean` or `median` of the same time on the previous calendar days.

    Later days never change a row. A bucket with fewer than `min_history` earlier values or fewer
    than `min_attempts` attempts has no score and is not flagged. After a week of equal values any
    dip scores hugely; raise `min_std` to calm a quiet series.
    """
    if centre not in _CENTRES:
        raise ValueError(f"centre must be one of {sorted(_CENTRES)}, not {centre!r}")
    history = (
        Window.partitionBy("metric", seconds_since_midnight("bucket_5m"))
        .orderBy(period_number("bucket_5m", DAY))
        .rangeBetween(-days, -1)
    )
    series = unpivot_metrics(kpi).withColumns(
        {
            "baseline": _CENTRES[centre]("actual").over(history),
            "std": stddev_or_zero("actual", history),
            "n_history": F.count("actual").over(history),
        }
    )
    scorable = (F.col("n_history") >= min_history) & (
        F.col("pay_attempts") >= min_attempts
    )
    scored = _with_score_columns(
        series, threshold, ticket, F.when(scorable, z_score(min_std=min_std))
    )
    return scored.fillna({"is_anomaly": False}).select(*SCORE_COLUMNS, "n_history")


def find_band_breaches(scores: DataFrame, deviations: float = Z_THRESHOLD) -> DataFrame:
    """The scored success rates that lie below their baseline minus some deviations."""
    scorable = scores.filter((F.col("metric") == RATE) & F.col("z_score").isNotNull())
    banded = scorable.withColumn(
        "lower_bound", F.col("baseline") - deviations * F.col("std")
    )
    breaches = banded.filter(
        is_below_with_tolerance(F.col("actual"), F.col("lower_bound"))
    )
    return breaches.select("bucket_5m", "actual", "baseline", "std", "lower_bound")


def reconcile_late_anomalies(
    payments: DataFrame, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Flags on timely payments beside flags on all: `confirmed`, `withdrawn` or `new`."""
    parts = compute_bucket_sums(
        payments.withColumn("late", is_late_arrival(lateness)), ["late"]
    )
    views = F.when(F.col("late"), F.lit(["final"])).otherwise(
        F.lit(["timely", "final"])
    )
    scores = anomaly_scores(parts.withColumn("view", F.explode(views)), by=["view"])

    def seen(view: str, name: str) -> Column:
        return F.max(F.when(F.col("view") == view, F.col(name)))

    timely = seen("timely", "is_anomaly")
    final = seen("final", "is_anomaly")
    verdict = (
        F.when(timely & final, "confirmed").when(timely, "withdrawn").when(final, "new")
    )
    compared = scores.groupBy("bucket_5m", "metric").agg(
        seen("timely", "z_score").alias("z_timely"),
        seen("final", "z_score").alias("z_final"),
        verdict.alias("verdict"),
    )
    return compared.filter(F.col("verdict").isNotNull())


def compute_clipped_baseline(
    kpi: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """A baseline free of past incidents: flagged values are dropped until no more are flagged.

    Only low values go, so what is left is always the top of the sorted values. One window gives
    the statistics of every such remainder, and one walk from the lowest value up replays all the
    passes without a job for each.
    """
    values = unpivot_metrics(kpi).filter(F.col("actual").isNotNull())
    values = values.select("metric", *hour_and_minute(), "actual")
    slot = ["metric", "h", "m"]
    from_here_up = Window.partitionBy(*slot).orderBy(F.desc("actual"))
    remainder = F.struct(
        "actual",
        F.avg("actual").over(from_here_up).alias("baseline"),
        stddev_or_zero("actual", from_here_up).alias("std"),
        F.count("*").over(from_here_up).alias("n_kept"),
    )
    ladders = (
        values.select(*slot, remainder.alias("remainder"))
        .groupBy(*slot)
        .agg(
            F.sort_array(F.collect_list("remainder")).alias("ladder"),
            F.count("*").alias("n"),
        )
    )
    return ladders.withColumn(
        "last", _final_clip_stats(F.col("ladder"), threshold)
    ).select(
        *slot,
        "last.kept.baseline",
        "last.kept.std",
        "last.kept.n_kept",
        (F.col("n") - F.col("last.kept.n_kept")).alias("n_dropped"),
        F.col("last.passes").alias("rounds"),
    )


def _final_clip_stats(ladder: Column, threshold: float) -> Column:
    """The statistics of what is `kept` in the end, and how many `passes` dropped something.

    Each rung of the ladder is a value with the statistics of itself and all higher values.
    """

    def drops(kept: Column, rung: Column) -> Column:
        z = (rung["actual"] - kept["baseline"]) / F.greatest(
            kept["std"], F.lit(MIN_STD)
        )
        return is_below_with_tolerance(z, -threshold)

    def pass_from(rung: Column, passes: Column) -> Column:
        counted = passes + drops(rung, rung).cast("int")
        return F.struct(rung.alias("kept"), counted.alias("passes"))

    def climb(current: Column, rung: Column) -> Column:
        kept = current["kept"]
        first_survivor = drops(kept, kept) & ~drops(kept, rung)
        return F.when(first_survivor, pass_from(rung, current["passes"])).otherwise(
            current
        )

    return F.aggregate(ladder, pass_from(ladder[0], F.lit(0)), climb)


def _with_score_columns(
    series: DataFrame, threshold: float, ticket: float, z: Column | None = None
) -> DataFrame:
    return series.withColumn("z_score", z_score() if z is None else z).withColumns(
        {
            "is_anomaly": F.col("z_score") < -threshold,
            "impact_estimated": estimated_impact(ticket),
        }
    )
