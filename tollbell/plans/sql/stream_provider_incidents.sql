WITH rates AS (
    SELECT provider, bucket_5m, count(*) AS attempts, count(*) FILTER (paid) / count(*) AS rate
    FROM {{payment_facts}}
    GROUP BY provider, bucket_5m
),
scored AS (
    SELECT *, avg(rate) OVER slot AS mean,
        (rate - mean) / greatest(stddev_samp(rate) OVER slot, 1e-9) AS z
    FROM rates
    WINDOW slot AS (PARTITION BY provider, bucket_5m::TIME)
),
flagged AS (
    SELECT *,
        epoch(bucket_5m) - 300 * row_number() OVER (PARTITION BY provider ORDER BY bucket_5m) AS run
    FROM scored
    WHERE z < -3 - 1e-9
)
SELECT provider,
    min(bucket_5m) AS window_start,
    max(bucket_5m) + INTERVAL 5 MINUTE AS window_end,
    count(*) AS n_buckets,
    min(z) AS min_z,
    sum((mean - rate) * attempts * 50) AS estimated_impact
FROM flagged
GROUP BY provider, run
