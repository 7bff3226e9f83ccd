WITH on_time AS (
    SELECT event_ts, ingest_ts, amount, payment_status FROM {{payment_facts}} WHERE NOT late
),
timely AS (WITH payments AS (FROM on_time) FROM {{anomaly_scores}})
SELECT bucket_5m, metric, timely.z_score AS z_timely, whole.z_score AS z_final,
    CASE
        WHEN timely.is_anomaly AND whole.is_anomaly THEN 'confirmed'
        WHEN timely.is_anomaly THEN 'withdrawn'
        ELSE 'new'
    END AS verdict
FROM {{anomaly_scores}} AS whole
LEFT JOIN timely USING (bucket_5m, metric)
WHERE timely.is_anomaly OR whole.is_anomaly
