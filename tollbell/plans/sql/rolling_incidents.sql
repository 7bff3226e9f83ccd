-- The incidents on the rolling baseline, with their reach and leading cause.
WITH flagged AS (
    SELECT bucket_5m, min(z_score) AS z, max(impact_estimated) AS impact,
        epoch(bucket_5m) - 300 * row_number() OVER (ORDER BY bucket_5m) AS run
    FROM {{trailing_mean_scores}}
    WHERE z_score < -3 - 1e-9
    GROUP BY bucket_5m
),
review_windows AS MATERIALIZED (
    SELECT min(bucket_5m) AS window_id,
        min(bucket_5m) AS window_start,
        max(bucket_5m) + INTERVAL 5 MINUTE AS window_end,
        min(z) AS min_z,
        sum(impact) AS estimated_impact
    FROM flagged
    GROUP BY run
)
SELECT window_start, window_end, min_z, estimated_impact, payers, dau, family, segment,
    excess_failures, mitigation
FROM review_windows
JOIN {{affected_users}} USING (window_id)
LEFT JOIN (FROM {{recommended_actions}} WHERE rank = 1) USING (window_id)
