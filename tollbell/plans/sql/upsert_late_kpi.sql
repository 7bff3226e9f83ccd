WITH loads AS (
    SELECT bucket_5m, [platform, app_version, region, provider] AS cell,
        CASE
            WHEN max(ingest_ts) < '2025-03-05' THEN 'kept'
            WHEN min(ingest_ts) >= '2025-03-05' THEN 'inserted'
            ELSE 'updated'
        END AS merge_action
    FROM {{payment_facts}}
    GROUP BY bucket_5m, cell
)
SELECT k.*, merge_action
FROM {{kpi_buckets}} AS k
JOIN loads ON loads.bucket_5m = k.bucket_5m
    AND cell IS NOT DISTINCT FROM [platform, app_version, region, provider]
