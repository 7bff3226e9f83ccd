WITH around AS (
    SELECT r.*, paid::INTEGER AS paid,
        CASE
            WHEN event_ts < released_ts THEN 'before'
            WHEN p.app_version = r.app_version THEN 'new'
            WHEN event_ts IS NOT NULL THEN 'other'
        END AS side
    FROM {{first_releases}} AS r
    LEFT JOIN {{payment_facts}} AS p
        ON p.platform = r.platform
        AND event_ts >= released_ts - INTERVAL 24 HOUR
        AND event_ts < released_ts + INTERVAL 24 HOUR
),
rates AS (
    SELECT platform, app_version, released_ts,
        count(*) FILTER (side = 'new') AS new_attempts,
        count(*) FILTER (side = 'other') AS other_attempts,
        avg(paid) FILTER (side = 'new') AS new_rate,
        avg(paid) FILTER (side = 'other') AS other_rate,
        avg(paid) FILTER (side = 'before') AS before_rate,
        avg(paid) FILTER (side <> 'before') AS p
    FROM around
    GROUP BY ALL
)
SELECT * EXCLUDE (p),
    CASE WHEN p > 0 AND p < 1
        THEN (new_rate - other_rate) / sqrt(p * (1 - p) * (1 / new_attempts + 1 / other_attempts))
    END AS z_score,
    coalesce(z_score < -3, false) AS regressed
FROM rates
