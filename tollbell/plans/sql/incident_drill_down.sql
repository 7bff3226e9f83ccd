WITH review_windows AS MATERIALIZED (SELECT window_start AS window_id, * FROM {{incident_windows}}),
buckets AS MATERIALIZED (
    SELECT window_start, window_end, family, segment,
        unnest(range(
            date_trunc('hour', window_start),
            date_trunc('hour', window_end + INTERVAL 55 MINUTE),
            INTERVAL 5 MINUTE
        )) AS bucket_5m
    FROM review_windows
    JOIN (FROM {{root_causes}} WHERE rank = 1) USING (window_id)
),
own AS MATERIALIZED (
    SELECT *, failed AND (family <> 'error_code' OR error_code = segment) AS counted
    FROM buckets
    JOIN {{payment_facts}} USING (bucket_5m)
    WHERE family = 'error_code' OR segment = array_to_string([
        ifnull(part, '(null)')
        FOR part IN [if(family = 'region', region, provider), platform, app_version]
    ], '/')
),
inside AS (FROM own WHERE counted AND event_ts >= window_start AND event_ts < window_end),
lines AS (
    SELECT window_start, b.family, b.segment, 'trend' AS section, bucket_5m AS ts,
        count(event_ts) AS attempts, count(*) FILTER (counted) AS failures
    FROM buckets AS b
    LEFT JOIN own USING (window_start, bucket_5m)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT window_start, family, segment, 'player' AS section, user_id,
        min(event_ts) AS ts, count(*) AS failures, sum(amount) AS amount
    FROM inside
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT window_start, family, segment, 'sample' AS section, event_ts AS ts, user_id, provider,
        error_code, amount, message_summary
    FROM inside
    JOIN (SELECT DISTINCT user_id, event_ts, message_summary FROM {{failure_log_match}})
        USING (user_id, event_ts)
)
SELECT window_start, family, segment, section,
    row_number() OVER (
        PARTITION BY window_start, section
        ORDER BY ts, user_id, provider NULLS FIRST, error_code NULLS FIRST, amount NULLS FIRST
    ) AS position,
    ts, attempts, failures, user_id, provider, error_code, amount, message_summary
FROM lines
QUALIFY section <> 'sample' OR position <= 20
