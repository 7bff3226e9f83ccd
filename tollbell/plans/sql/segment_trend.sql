SELECT bucket_5m AS time_bucket,
    sum(amount) AS revenue,
    100 * avg(paid::INTEGER) AS pay_success_rate_pct,
    count(*) AS pay_attempts,
    count(*) FILTER (paid) AS pay_success,
    count(DISTINCT [user_id, provider]) AS dau_5m
FROM {{outage_payments}}
WHERE region = 'EAST' AND platform = 'Aurel' AND app_version = '3.10.0'
GROUP BY time_bucket
