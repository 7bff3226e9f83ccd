SELECT *, time_bucket IN (SELECT anomaly_start FROM {{flagged_buckets}}) AS highlighted
FROM {{kpi_trend}}
ORDER BY time_bucket
