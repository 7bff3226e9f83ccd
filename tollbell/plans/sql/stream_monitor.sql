WITH pool AS MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts) FROM payments
    UNION ALL BY NAME
    FROM {{ingest_payments}}
)
FROM (
    WITH payments AS (FROM pool),
    counts AS (
        SELECT bucket_5m, count(*) AS pay_attempts, count(record_id) AS raw_attempts
        FROM {{payment_facts}}
        GROUP BY bucket_5m
    )
    SELECT * EXCLUDE (is_anomaly, n_history)
    FROM {{trailing_mean_scores}}
    JOIN counts USING (bucket_5m)
    WHERE z_score < -3 - 1e-9 AND bucket_5m + INTERVAL 5 MINUTE <= (SELECT max(event_ts) FROM pool)
)
