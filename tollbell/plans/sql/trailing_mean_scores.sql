SELECT bucket_5m, metric, actual, mean AS baseline, std,
    CASE WHEN n_history = 7 THEN (actual - baseline) / greatest(std, 1e-9) END AS z_score,
    coalesce(z_score < -3, false) AS is_anomaly,
    (baseline - actual) * price AS impact_estimated,
    n_history
FROM {{trailing_history}}
