SELECT day, provider, error_code,
    count(*) AS failures,
    count(waited) AS recovered,
    coalesce(sum(amount) FILTER (waited IS NULL), 0) AS unrecovered_amount,
    avg(waited) AS mean_recovery_seconds
FROM {{retried_failures}}
GROUP BY day, provider, error_code
