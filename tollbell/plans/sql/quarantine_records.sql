SELECT record_id, feed, reason, payload
FROM {{checked_messages}}
WHERE reason IS NOT NULL
