WITH attempts AS (
    SELECT e.*, (p.event_ts <= e.event_ts + INTERVAL 60 SECOND) IS NOT TRUE AS vanished
    FROM (FROM {{event_facts}} WHERE event_name = 'purchase_attempt') AS e
    ASOF LEFT JOIN {{payment_facts}} AS p ON p.user_id = e.user_id AND e.event_ts <= p.event_ts
)
SELECT date_trunc('hour', event_ts) AS h, platform, app_version,
    count(*) AS attempts,
    count(*) FILTER (vanished) AS lost,
    count(DISTINCT user_id) FILTER (vanished) AS lost_users,
    avg(vanished::INTEGER) AS lost_share
FROM attempts
GROUP BY ALL
