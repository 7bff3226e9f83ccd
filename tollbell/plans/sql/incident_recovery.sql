WITH calm AS (
    SELECT bucket_5m FROM {{anomaly_scores}} GROUP BY bucket_5m HAVING round(min(z_score), 6) >= -1
),
stretches AS (
    FROM calm QUALIFY lead(bucket_5m, 2) OVER (ORDER BY bucket_5m) = bucket_5m + INTERVAL 10 MINUTE
)
SELECT window_start, window_end,
    min(bucket_5m) AS recovered_ts,
    epoch(recovered_ts - window_start) / 60 AS minutes_to_recover
FROM {{incident_windows}}
LEFT JOIN stretches ON bucket_5m >= window_end
GROUP BY window_start, window_end
