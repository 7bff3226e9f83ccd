SELECT event_ts, user_id, amount, currency, provider, payment_status, error_code, platform,
    app_version, region, min(ingest_ts) AS first_ingest_ts, count(*) AS copies
FROM {{payment_facts}}
GROUP BY ALL
