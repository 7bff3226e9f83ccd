WITH busy AS (
    SELECT provider, bucket_5m, count(*) AS attempts
    FROM {{payment_facts}}
    WHERE provider IS NOT NULL
    GROUP BY ALL
),
usual AS (
    SELECT provider, bucket_5m + to_days(ahead::INTEGER) AS bucket_5m, sum(attempts) AS attempts
    FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM busy)
    GROUP BY 1, 2
    HAVING count(*) = 7
),
silent AS (
    SELECT *,
        epoch(bucket_5m) - 300 * row_number() OVER (PARTITION BY provider ORDER BY bucket_5m) AS run
    FROM usual
    ANTI JOIN busy USING (provider, bucket_5m)
    WHERE bucket_5m <= (SELECT max(event_ts) FROM {{payment_facts}})
)
SELECT provider,
    min(bucket_5m) AS gap_start,
    max(bucket_5m) + INTERVAL 5 MINUTE AS gap_end,
    count(*) AS n_buckets,
    sum(attempts) / 7 AS expected_attempts
FROM silent
GROUP BY provider, run
