WITH attempts AS (
    SELECT DISTINCT user_id, event_ts AS attempt_ts
    FROM {{event_facts}}
    WHERE event_name = 'purchase_attempt'
)
SELECT a.user_id, attempt_ts, event_ts AS payment_ts,
    CASE WHEN paid THEN 'paid' WHEN NOT paid THEN 'not_paid' ELSE 'unanswered' END AS outcome,
    (epoch_us(event_ts) - epoch_us(attempt_ts)) / 1e6 AS wait_seconds
FROM attempts AS a
LEFT JOIN {{payment_facts}} AS p
    ON p.user_id = a.user_id AND event_ts BETWEEN attempt_ts AND attempt_ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY a.user_id, attempt_ts ORDER BY event_ts, paid DESC) = 1
