SELECT min(anomaly_start) AS window_start,
    max(anomaly_start) AS window_end,
    sum(impact_estimated) AS estimated_impact
FROM {{flagged_buckets}}
