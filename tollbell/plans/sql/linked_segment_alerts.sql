WITH RECURSIVE cells AS (
    SELECT bucket_5m, region, provider, count(*) AS n, count(*) FILTER (NOT paid) AS failures,
        (SELECT avg((NOT paid)::INTEGER) FROM {{payment_facts}}) AS p
    FROM {{payment_facts}}
    WHERE region IS NOT NULL AND provider IS NOT NULL
    GROUP BY bucket_5m, region, provider
),
alerts AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY bucket_5m, region, provider) AS id
    FROM cells
    WHERE failures >= 2 AND failures > n * p + 3 * sqrt(n * p * (1 - p))
),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM alerts AS a
    JOIN alerts AS b
        ON b.bucket_5m BETWEEN a.bucket_5m - INTERVAL 5 MINUTE AND a.bucket_5m + INTERVAL 5 MINUTE
    WHERE a.region = b.region OR a.provider = b.provider
),
reached AS (
    SELECT id, id AS other FROM alerts
    UNION
    SELECT id, target FROM reached JOIN links ON source = other
)
SELECT a.bucket_5m, a.region, a.provider, a.failures,
    head.bucket_5m AS group_start, head.region AS group_region, head.provider AS group_provider,
    group_size
FROM alerts AS a
JOIN (SELECT id, min(other) AS head_id, count(*) AS group_size FROM reached GROUP BY id) USING (id)
JOIN alerts AS head ON head.id = head_id
