SELECT bucket_5m AS anomaly_start, * EXCLUDE (bucket_5m, std, is_anomaly)
FROM {{anomaly_scores}}
WHERE is_anomaly
ORDER BY anomaly_start, metric
