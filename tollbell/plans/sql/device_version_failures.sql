WITH sightings AS (
    SELECT user_id, event_ts, max(device_model) AS device_model
    FROM {{event_facts}}
    WHERE device_model IS NOT NULL
    GROUP BY user_id, event_ts
)
SELECT device_model, app_version,
    count(*) AS attempts,
    count(*) FILTER (paid) AS success,
    count(DISTINCT p.user_id) AS payers,
    round(10000 * success / attempts) / 10000 AS pay_success_rate
FROM {{payment_facts}} AS p
ASOF LEFT JOIN sightings AS s ON s.user_id = p.user_id AND p.event_ts >= s.event_ts
GROUP BY device_model, app_version
