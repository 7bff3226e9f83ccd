SELECT f.event_ts, f.user_id, f.provider, f.error_code, f.amount, log_id,
    string_split(message, chr(10))[1] AS message_summary
FROM (SELECT *, row_number() OVER () AS position FROM {{payment_facts}} WHERE failed) AS f
LEFT JOIN gateway_logs AS g
    ON g.user_id = f.user_id
    AND epoch_us(log_ts) BETWEEN epoch_us(event_ts) - 5000000 AND epoch_us(event_ts) + 5000000
QUALIFY row_number() OVER (
    PARTITION BY position ORDER BY abs(epoch_us(log_ts) - epoch_us(event_ts)), log_id
) = 1
