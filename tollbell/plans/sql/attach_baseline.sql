SELECT bucket_5m, revenue, pay_attempts, dau_5m, pay_success_rate,
    avg(pay_success_rate) OVER slot AS baseline_rate,
    stddev_samp(pay_success_rate) OVER slot AS std_rate,
    avg(revenue) OVER slot AS baseline_revenue,
    stddev_samp(revenue) OVER slot AS std_revenue
FROM {{kpi_totals}}
WINDOW slot AS (PARTITION BY bucket_5m::TIME)
