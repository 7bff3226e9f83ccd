WITH segments AS (
    SELECT dims,
        if(contains(dims, 'platform'), p.platform, NULL) AS platform,
        if(contains(dims, 'region'), p.region, NULL) AS region,
        if(contains(dims, 'provider'), p.provider, NULL) AS provider,
        bucket_5m,
        count(*) AS attempts,
        count(*) FILTER (paid) / count(*) AS actual
    FROM (
        SELECT *, unnest([
            'platform', 'region', 'provider', 'platform,region', 'platform,provider',
            'region,provider', 'platform,region,provider'
        ]) AS dims
        FROM {{payment_facts}}
    ) AS p
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *,
    avg(actual) OVER slot AS baseline,
    coalesce(stddev_samp(actual) OVER slot, 0) AS std,
    (actual - baseline) / greatest(std, 1e-9) AS z_score,
    (baseline - actual) * attempts * 50 AS impact_estimated
FROM segments
WINDOW slot AS (PARTITION BY dims, platform, region, provider, bucket_5m::TIME)
QUALIFY z_score < -3 - 1e-9
