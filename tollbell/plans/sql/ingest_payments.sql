SELECT record_id, event_ts,
    doc ->> '$.user_id' AS user_id,
    try_cast(doc ->> '$.amount' AS DOUBLE) AS amount,
    doc ->> '$.currency' AS currency,
    doc ->> '$.provider' AS provider,
    doc ->> '$.payment_status' AS payment_status,
    doc ->> '$.error_code' AS error_code,
    doc ->> '$.platform' AS platform,
    doc ->> '$.app_version' AS app_version,
    doc ->> '$.region' AS region
FROM {{checked_messages}}
WHERE feed = 'payments' AND reason IS NULL
