SELECT bucket_5m - to_minutes(earlier) AS window_start,
    bucket_5m + to_minutes(15 - earlier) AS window_end,
    platform, app_version,
    count(*) AS attempts,
    count(*) FILTER (paid) AS success,
    round(10000 * success / attempts) / 10000 AS pay_success_rate
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM {{payment_facts}})
GROUP BY window_start, window_end, platform, app_version
