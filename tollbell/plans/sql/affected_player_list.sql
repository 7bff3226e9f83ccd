WITH players AS (
    SELECT window_id, user_id, count(*) AS failures, sum(amount) AS failed_amount,
        min(event_ts) AS first_fail_ts, max(event_ts) AS last_fail_ts
    FROM {{window_payments}}
    WHERE inside AND failed
    GROUP BY ALL
)
SELECT players.*, s.event_ts AS next_success_ts
FROM players
ASOF LEFT JOIN (FROM {{payment_facts}} WHERE paid) AS s
    ON s.user_id = players.user_id AND last_fail_ts < s.event_ts
