WITH closed AS (FROM {{closed_payments}}),
live AS (WITH payments AS (FROM closed) FROM {{metric_values}}),
usual AS (SELECT bucket_5m, metric, baseline, std FROM {{anomaly_scores}})
SELECT bucket_5m, metric, actual, baseline, std,
    (actual - baseline) / greatest(std, 1e-9) AS z_score,
    true AS is_anomaly,
    (baseline - actual) * if(metric = 'revenue', 1, attempts * 50) AS impact_estimated
FROM live
JOIN usual USING (bucket_5m, metric)
WHERE z_score < -3
