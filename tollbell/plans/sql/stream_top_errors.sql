SELECT bucket_5m,
    row_number() OVER (PARTITION BY bucket_5m ORDER BY count(*) DESC, error_code)::INTEGER AS rank,
    error_code,
    count(*) AS cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY bucket_5m) AS share
FROM {{payment_facts}}
WHERE failed AND error_code IS NOT NULL
GROUP BY bucket_5m, error_code
QUALIFY rank <= 3
