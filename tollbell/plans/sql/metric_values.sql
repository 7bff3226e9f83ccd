-- Both metrics of every bucket.
SELECT bucket_5m, bucket_5m::TIME AS slot, 'pay_success_rate' AS metric, count(*) AS attempts,
    count(*) FILTER (paid) / count(*) AS actual
FROM {{payment_facts}}
GROUP BY bucket_5m
UNION ALL
SELECT bucket_5m, bucket_5m::TIME, 'revenue', count(*), sum(amount)
FROM {{payment_facts}}
GROUP BY bucket_5m
