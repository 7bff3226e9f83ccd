SELECT record_id, event_ts,
    doc ->> '$.user_id' AS user_id,
    doc ->> '$.region' AS region,
    doc ->> '$.platform' AS platform,
    doc ->> '$.device_model' AS device_model,
    doc ->> '$.app_version' AS app_version,
    doc ->> '$.event_name' AS event_name
FROM {{checked_messages}}
WHERE feed = 'game_events' AND reason IS NULL
