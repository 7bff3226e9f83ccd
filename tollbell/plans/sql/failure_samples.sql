SELECT event_ts, user_id, provider, payment_status, error_code, amount
FROM {{outage_payments}}
WHERE failed
ORDER BY ALL NULLS FIRST
LIMIT 20
