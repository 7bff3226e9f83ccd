SELECT bucket_5m AS time_bucket, revenue, 100 * pay_success_rate AS pay_success_rate_pct,
    pay_attempts, pay_success, dau_5m
FROM {{kpi_totals}}
ORDER BY time_bucket
