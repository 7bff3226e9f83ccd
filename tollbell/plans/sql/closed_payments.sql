-- The payments that arrived in time and whose bucket has closed.
SELECT * EXCLUDE (bucket_5m, day, paid, failed, late)
FROM {{payment_facts}}
WHERE NOT late
QUALIFY bucket_5m + INTERVAL 15 MINUTE <= max(event_ts) OVER ()
