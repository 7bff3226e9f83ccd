SELECT source_table, day,
    count(*) AS total_rows,
    count(*) FILTER (late) AS late_rows,
    count(DISTINCT bucket_5m) FILTER (late) AS late_buckets,
    count(*) FILTER (ingest_ts < event_ts) AS early_rows,
    max(epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS max_delay_seconds
FROM (
    SELECT 'payments' AS source_table, * FROM {{payment_facts}}
    UNION ALL BY NAME
    SELECT 'game_events' AS source_table, * FROM {{event_facts}}
)
GROUP BY ALL
