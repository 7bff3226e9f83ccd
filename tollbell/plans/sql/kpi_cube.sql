SELECT day,
    grouping(platform, app_version, region, provider)::INTEGER AS rolled_up,
    platform, app_version, region, provider,
    count(*) AS pay_attempts,
    count(*) FILTER (paid) AS pay_success,
    sum(amount) AS revenue,
    count(DISTINCT user_id) AS payers
FROM {{payment_facts}}
GROUP BY day, CUBE (platform, app_version, region, provider)
