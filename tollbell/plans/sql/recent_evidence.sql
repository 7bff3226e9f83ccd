SELECT section, bucket_5m, label, platform, app_version, attempts, success, pay_success_rate,
    z_score
FROM (
    SELECT 'anomaly_windows' AS section, anomaly_start AS bucket_5m, metric AS label, z_score
    FROM {{flagged_buckets}}
    UNION ALL BY NAME
    SELECT 'platform_version' AS section, * FROM {{slice_by_version}}
    UNION ALL BY NAME
    SELECT 'region_slice' AS section, region AS label, * FROM {{slice_by_region}}
    UNION ALL BY NAME
    SELECT 'provider_slice' AS section, provider AS label, * FROM {{slice_by_provider}}
    UNION ALL BY NAME
    SELECT 'error_codes' AS section, error_code AS label, cnt AS attempts FROM {{error_code_counts}}
)
