WITH pooled AS (
    SELECT user_id, event_ts, paid, failed FROM {{payment_facts}}
    UNION ALL
    SELECT user_id, event_ts, NULL, NULL FROM {{event_facts}}
),
gaps AS (
    SELECT *,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE
            AS opens
    FROM pooled
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS run FROM gaps
)
SELECT user_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) - count(paid) AS n_events,
    count(paid) AS pay_attempts,
    count(*) FILTER (failed) AS failures,
    failures > 0 AND (max(event_ts) FILTER (paid) >= max(event_ts) FILTER (failed)) IS NOT TRUE
        AS gave_up
FROM numbered
GROUP BY user_id, run
