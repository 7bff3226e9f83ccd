SELECT *,
    lag(event_ts) OVER (PARTITION BY user_id, amount ORDER BY event_ts) AS previous_ts,
    (epoch_us(event_ts) - epoch_us(previous_ts)) / 1e6 AS seconds_apart
FROM (
    SELECT DISTINCT user_id, amount, event_ts
    FROM {{payment_facts}}
    WHERE paid AND amount > 0 AND user_id <> 'guest'
)
QUALIFY seconds_apart <= 60
