WITH flagged AS (
    SELECT anomaly_start, min(z_score) AS z, max(impact_estimated) AS impact,
        epoch(anomaly_start) - 300 * row_number() OVER (ORDER BY anomaly_start) AS run
    FROM {{flagged_buckets}}
    GROUP BY anomaly_start
)
SELECT min(anomaly_start) AS window_start,
    max(anomaly_start) + INTERVAL 5 MINUTE AS window_end,
    count(*) AS n_buckets,
    min(z) AS min_z,
    sum(impact) AS estimated_impact
FROM flagged
GROUP BY run
