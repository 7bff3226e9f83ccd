SELECT bucket_5m, platform, app_version, region, provider,
    sum(amount) AS revenue,
    count(*) AS pay_attempts,
    count(*) FILTER (paid) AS pay_success,
    round(10000 * pay_success / pay_attempts) / 10000 AS pay_success_rate,
    count(DISTINCT user_id) AS dau_5m
FROM {{payment_facts}}
GROUP BY bucket_5m, platform, app_version, region, provider
