WITH gaps AS (
    SELECT *,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 5 MINUTE
            AS opens
    FROM {{payment_facts}}
    WHERE failed
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS run FROM gaps
)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS failures,
    sum(amount) AS failed_amount
FROM numbered
GROUP BY user_id, run
HAVING failures >= 3
