WITH slices AS (
    SELECT bucket_5m, family,
        [if(family = 'region', region, provider), platform, app_version] AS parts,
        count(*) AS attempts,
        count(*) * baseline - count(*) FILTER (paid) AS excess_failures
    FROM (SELECT *, unnest(['region', 'provider']) AS family FROM {{payment_facts}})
    JOIN {{rate_anomalies}} USING (bucket_5m)
    WHERE is_anomaly
    GROUP BY bucket_5m, family, parts, baseline
)
SELECT bucket_5m, family,
    array_to_string([ifnull(part, '(null)') FOR part IN parts], '/') AS segment,
    attempts, excess_failures
FROM slices
QUALIFY row_number() OVER (
    PARTITION BY bucket_5m, family ORDER BY round(excess_failures, 6) DESC, segment
) = 1
