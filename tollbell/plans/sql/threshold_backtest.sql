WITH settings AS (
    SELECT metric, unnest([2, 2.5, 3, 3.5, 4])::DOUBLE AS threshold
    FROM (VALUES ('pay_success_rate'), ('revenue')) AS metrics (metric)
),
flagged AS (
    SELECT settings.*, impact_estimated,
        epoch(bucket_5m) - 300 * row_number() OVER (
            PARTITION BY settings.metric, threshold ORDER BY bucket_5m
        ) AS run
    FROM settings
    LEFT JOIN {{anomaly_scores}} AS s ON s.metric = settings.metric AND z_score < -threshold - 1e-9
)
SELECT metric, threshold,
    count(run) AS flagged_buckets,
    count(DISTINCT run) AS incidents,
    coalesce(sum(impact_estimated), 0) AS estimated_impact
FROM flagged
GROUP BY ALL
