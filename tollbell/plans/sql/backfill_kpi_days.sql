SELECT day,
    count(DISTINCT (bucket_5m, platform, app_version, region, provider)) AS cells,
    count(*) AS pay_attempts,
    count(*) FILTER (paid) AS pay_success,
    sum(amount) AS revenue,
    day IN ('2025-03-04', '2025-03-05') AS rebuilt
FROM {{payment_facts}}
WHERE rebuilt OR ingest_ts < '2025-03-05'
GROUP BY day
