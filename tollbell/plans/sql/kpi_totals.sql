SELECT bucket_5m,
    sum(amount) AS revenue,
    count(*) AS pay_attempts,
    count(*) FILTER (paid) AS pay_success,
    count(DISTINCT [user_id, platform, app_version, region, provider]) AS dau_5m,
    pay_success / pay_attempts AS pay_success_rate
FROM {{payment_facts}}
GROUP BY bucket_5m
