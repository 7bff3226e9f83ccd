WITH devices AS (
    SELECT DISTINCT ON (user_id) user_id, device_model
    FROM {{event_facts}}
    WHERE device_model IS NOT NULL AND event_ts < '2025-03-04 11:00'
    ORDER BY user_id, event_ts DESC, device_model DESC
)
SELECT device_model,
    count(*) AS attempts,
    count(*) FILTER (paid) AS success,
    round(10000 * success / attempts) / 10000 AS pay_success_rate
FROM {{outage_payments}}
LEFT JOIN devices USING (user_id)
GROUP BY device_model
