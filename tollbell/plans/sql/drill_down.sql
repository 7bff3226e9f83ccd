SELECT section, region, provider, platform, app_version, attempts, success, pay_success_rate
FROM (
    SELECT 'version' AS section, * FROM {{slice_by_version}}
    UNION ALL BY NAME
    SELECT 'region' AS section, * FROM {{slice_by_region}}
    UNION ALL BY NAME
    SELECT 'provider' AS section, * FROM {{slice_by_provider}}
)
