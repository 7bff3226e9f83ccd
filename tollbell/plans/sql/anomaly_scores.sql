SELECT bucket_5m, metric, actual,
    avg(actual) OVER all_days AS baseline,
    coalesce(stddev_samp(actual) OVER all_days, 0) AS std,
    (actual - baseline) / greatest(std, 1e-9) AS z_score,
    z_score < -3 AS is_anomaly,
    (baseline - actual) * if(metric = 'revenue', 1, attempts * 50) AS impact_estimated
FROM {{metric_values}}
WINDOW all_days AS (PARTITION BY metric, slot)
