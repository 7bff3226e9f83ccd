SELECT window_start, window_end, estimated_impact,
    count(event_ts) AS failures,
    coalesce(sum(amount) FILTER (user_id <> 'guest' AND waited IS NOT NULL), 0) AS recovered_amount,
    coalesce(sum(amount) FILTER (user_id <> 'guest' AND waited IS NULL), 0) AS lost_amount,
    coalesce(sum(amount) FILTER (user_id = 'guest'), 0) AS shared_id_amount
FROM {{incident_windows}}
LEFT JOIN {{retried_failures}} ON event_ts >= window_start AND event_ts < window_end
GROUP BY ALL
