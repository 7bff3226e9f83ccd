SELECT day,
    count(DISTINCT bucket_5m) AS stale_buckets,
    count(DISTINCT (bucket_5m, platform, app_version, region, provider)) AS stale_cells,
    count(*) AS missing_attempts,
    count(*) FILTER (paid) AS missing_success,
    coalesce(sum(amount), 0) AS missing_revenue
FROM {{payment_facts}}
WHERE ingest_ts >= '2025-03-05'
GROUP BY day
