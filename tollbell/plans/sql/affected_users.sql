WITH paying AS (
    SELECT window_id,
        count(DISTINCT user_id) AS payers,
        count(DISTINCT user_id) FILTER (failed) AS failed_payers
    FROM {{window_bounds}}
    LEFT JOIN {{payment_facts}} ON event_ts >= window_start AND event_ts < window_end
    GROUP BY window_id
),
playing AS (
    SELECT window_id, count(DISTINCT user_id) FILTER (window_start < window_end) AS dau
    FROM {{window_bounds}}
    LEFT JOIN {{event_facts}} ON day + INTERVAL 1 DAY > window_start AND day < window_end
    GROUP BY window_id
)
SELECT *, payers / nullif(dau, 0) AS share
FROM paying
JOIN playing USING (window_id)
