SELECT hour(bucket_5m)::INTEGER AS h, minute(bucket_5m)::INTEGER AS m,
    count(*) AS n_days,
    avg(pay_success_rate) AS baseline_rate,
    stddev_samp(pay_success_rate) AS std_rate,
    avg(revenue) AS baseline_revenue,
    stddev_samp(revenue) AS std_revenue
FROM {{kpi_totals}}
GROUP BY h, m
