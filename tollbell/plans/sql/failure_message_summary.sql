SELECT error_code,
    trim(regexp_replace(
        regexp_replace(
            string_split(message, chr(10))[1], '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g'
        ),
        '[ \t]+', ' ', 'g'
    ), ' ') AS pattern,
    count(*) AS entries,
    count(DISTINCT user_id) AS users,
    make_timestamp(epoch_us(min(log_ts))) AS first_ts,
    make_timestamp(epoch_us(max(log_ts))) AS last_ts,
    min(log_id) AS example_log_id
FROM gateway_logs
GROUP BY error_code, pattern
