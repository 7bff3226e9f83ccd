-- The payments in the worked example's window.
SELECT *
FROM {{payment_facts}}
WHERE event_ts >= '2025-03-04 10:00' AND event_ts < '2025-03-04 11:00'
