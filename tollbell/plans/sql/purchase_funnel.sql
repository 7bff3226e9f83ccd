WITH logins AS (
    SELECT *, min(event_ts) FILTER (event_name = 'login')
        OVER (PARTITION BY day, platform, app_version, user_id) AS login_ts
    FROM {{event_facts}}
),
attempts AS (
    SELECT *, min(event_ts) FILTER (event_name = 'purchase_attempt' AND event_ts >= login_ts)
        OVER (PARTITION BY day, platform, app_version, user_id) AS attempt_ts
    FROM logins
    WHERE login_ts IS NOT NULL
),
players AS (
    SELECT day, platform, app_version, user_id, attempt_ts,
        count(*) FILTER (event_name = 'purchase_success' AND event_ts >= attempt_ts) AS successes,
        count(*) FILTER (event_name = 'purchase_fail' AND event_ts >= attempt_ts) AS fails
    FROM attempts
    GROUP BY ALL
)
SELECT day, platform, app_version,
    count(*) AS logged_in,
    count(attempt_ts) AS attempted,
    count(*) FILTER (successes > 0) AS succeeded,
    count(*) FILTER (successes = 0 AND fails > 0) AS failed_only
FROM players
GROUP BY ALL
