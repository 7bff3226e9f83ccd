"""Player activity: daily active users, sessions, the purchase funnel and post-failure retention.

IDs are compared exactly, and an ID shared by many people counts as one player. Rows are
pre-aggregated by player and time period so that such a hot key does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbell.functions.clock import MINUTE, utc_date, period_number
from tollbell.functions.measures import (
    is_failure,
    settled_amount,
    is_success,
    sum_if,
    sum_columns,
)
from tollbell.operators.joins import null_safe_join
from tollbell.operators.runs import to_spans, merge_spans

# Event names that the game client emits for each step of the purchase funnel.
LOGIN = "login"
PURCHASE_ATTEMPT = "purchase_attempt"
PURCHASE_SUCCESS = "purchase_success"
PURCHASE_FAIL = "purchase_fail"

DAYS_PER_WEEK = 7


def aggregate_player_days(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the `played`, `paid` and `failed` flags and the `settled` amount per player and day."""
    event_rows = events.select("user_id", utc_date(), F.lit(True).alias("played"))
    payment_rows = payments.select(
        "user_id",
        utc_date(),
        is_success().alias("paid"),
        is_failure().alias("failed"),
        settled_amount().alias("settled"),
    )
    flag_aggs = [F.bool_or(name).alias(name) for name in ("played", "paid", "failed")]
    activity = event_rows.unionByName(payment_rows, allowMissingColumns=True).fillna(
        False
    )
    return activity.groupBy("user_id", "day").agg(*flag_aggs, *sum_columns("settled"))


def count_daily_active_users(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, new and paying users, and settled revenue per active user.

    Each active day keeps a player in the rolling WAU for seven days. Counting it only toward the
    days not already covered by the player's previous active day makes WAU a plain sum.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    prior_days = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_active_day = F.max(F.when(F.col("played"), F.col("day"))).over(prior_days)
    player_days = aggregate_player_days(events, payments).withColumn(
        "away", F.datediff("day", prev_active_day)
    )
    overlap_days = DAYS_PER_WEEK - F.least("away", F.lit(DAYS_PER_WEEK))
    partial_counts = player_days.groupBy(
        "day", overlap_days.alias("still_covered")
    ).agg(
        F.count_if("played").alias("dau"),
        F.count_if(F.col("played") & F.col("away").isNull()).alias("new_users"),
        F.count_if("paid").alias("paying_users"),
        *sum_columns("settled"),
    )
    exploded = partial_counts.withColumn(
        "offset", F.explode(F.lit(list(range(DAYS_PER_WEEK))))
    )
    is_same_day = F.col("offset") == 0
    daily_totals = exploded.groupBy(F.date_add("day", "offset").alias("day")).agg(
        F.bool_or(is_same_day).alias("has_rows"),
        sum_if(is_same_day, "dau").alias("dau"),
        sum_if(F.col("offset") >= F.col("still_covered"), "dau").alias("wau"),
        *[
            sum_if(is_same_day, name).alias(name)
            for name in ("new_users", "paying_users", "settled")
        ],
    )
    days_with_data = daily_totals.filter("has_rows").drop("has_rows")
    return days_with_data.withColumn("revenue_per_dau", F.try_divide("settled", "dau"))


def compute_return_after_failure(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Count retained and later-paying users in each day's `clean`, `blocked` and `mixed` cohorts."""
    user_window = Window.partitionBy("user_id").orderBy("day_number")
    next_day = user_window.rangeBetween(1, 1)
    next_week = user_window.rangeBetween(1, DAYS_PER_WEEK)
    retention_flags = {
        "back_next_day": F.max("played").over(next_day),
        "back_in_week": F.max("played").over(next_week),
        "paid_in_week": F.max("paid").over(next_week),
    }
    paid, failed = F.col("paid"), F.col("failed")
    cohort = F.when(paid & failed, "mixed").when(paid, "clean").otherwise("blocked")
    return (
        aggregate_player_days(events, payments)
        .withColumn("day_number", F.unix_date("day"))
        .withColumns(retention_flags)
        .filter(paid | failed)
        .groupBy("day", cohort.alias("cohort"))
        .agg(
            F.count("*").alias("users"),
            *[F.count_if(name).alias(name) for name in retention_flags],
        )
    )


def build_player_sessions(
    events: DataFrame, payments: DataFrame, gap: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize events and payments. `gave_up` is true if no success followed the last failure."""
    event_rows = events.select("user_id", "event_ts", F.lit(1).alias("n_events"))
    payment_rows = payments.select(
        "user_id",
        "event_ts",
        F.lit(1).alias("pay_attempts"),
        is_failure().cast("int").alias("failures"),
        F.when(is_failure(), F.col("event_ts")).alias("last_failure"),
        F.when(is_success(), F.col("event_ts")).alias("last_success"),
    )
    count_cols = ["n_events", "pay_attempts", "failures"]
    last_ts_aggs = [
        F.max(name).alias(name) for name in ("last_failure", "last_success")
    ]
    spans = to_spans(event_rows.unionByName(payment_rows, allowMissingColumns=True))
    sessions = merge_spans(
        spans, ["user_id"], gap, [*sum_columns(*count_cols), *last_ts_aggs]
    ).fillna(0, count_cols)
    gave_up = F.coalesce(
        F.col("last_failure") > F.col("last_success"), F.col("last_failure").isNotNull()
    )
    return sessions.select(
        "user_id",
        F.col("first_ts").alias("session_start"),
        F.col("last_ts").alias("session_end"),
        *count_cols,
        gave_up.alias("gave_up"),
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count players at each funnel step (login, attempt, outcome) per day, platform and version.

    A step counts only if it occurs at or after the time the player first reached the previous step.
    """
    group_cols = ["day", "platform", "app_version"]
    player_keys = [*group_cols, "user_id"]
    step_names = [LOGIN, PURCHASE_ATTEMPT, PURCHASE_SUCCESS, PURCHASE_FAIL]
    funnel_events = events.filter(F.col("event_name").isin(step_names)).select(
        "*", utc_date()
    )
    step_ts = {
        name: F.when(F.col("event_name") == name, F.col("event_ts"))
        for name in step_names
    }
    players = (
        funnel_events.groupBy(*player_keys)
        .agg(
            F.min(step_ts[LOGIN]).alias("login"),
            F.min(step_ts[PURCHASE_ATTEMPT]).alias("attempt"),
            F.max(step_ts[PURCHASE_ATTEMPT]).alias("last_attempt"),
            F.max(step_ts[PURCHASE_SUCCESS]).alias("last_success"),
            F.max(step_ts[PURCHASE_FAIL]).alias("last_fail"),
        )
        .filter(F.col("login").isNotNull())
    )
    attempts = funnel_events.filter(F.col("event_name") == PURCHASE_ATTEMPT)
    player_steps = _with_first_attempt_after_login(players, attempts, player_keys)

    has_purchased = F.coalesce(F.col("last_success") >= F.col("attempt"), F.lit(False))
    return player_steps.groupBy(*group_cols).agg(
        F.count("*").alias("logged_in"),
        F.count("attempt").alias("attempted"),
        F.count_if(has_purchased).alias("succeeded"),
        F.count_if(~has_purchased & (F.col("last_fail") >= F.col("attempt"))).alias(
            "failed_only"
        ),
    )


def _with_first_attempt_after_login(
    players: DataFrame, attempts: DataFrame, player_keys: list[str]
) -> DataFrame:
    """Set `attempt` to each player's first attempt at or after login, or null if there is none.

    Only players with attempts on both sides of the login are joined back to the events. The join
    key includes the minute to reduce skew from IDs shared by many people.
    """
    login_ts = F.col("login")
    needs_lookup = (
        (F.col("attempt") < login_ts) & (login_ts <= F.col("last_attempt"))
    ).eqNullSafe(True)
    resolved = players.filter(~needs_lookup).withColumn(
        "attempt", F.when(F.col("attempt") >= login_ts, F.col("attempt"))
    )
    unresolved = players.filter(needs_lookup).drop("attempt")
    minutes = F.sequence(
        period_number(login_ts, MINUTE), period_number("last_attempt", MINUTE)
    )
    attempt_times = attempts.select(*player_keys, "event_ts").distinct()
    first_attempts = (
        null_safe_join(
            unresolved.withColumn("minute", F.explode(minutes)),
            attempt_times.withColumn("minute", period_number("event_ts", MINUTE)),
            [*player_keys, "minute"],
        )
        .filter(F.col("event_ts") >= login_ts)
        .groupBy(*unresolved.columns)
        .agg(F.min("event_ts").alias("attempt"))
    )
    return resolved.unionByName(first_attempts)
