WITH review_windows AS MATERIALIZED (SELECT window_start AS window_id, * FROM {{incident_windows}})
SELECT window_start, window_end, estimated_impact, payers, dau, family, segment, excess_failures,
    mitigation
FROM review_windows
JOIN {{affected_users}} USING (window_id)
LEFT JOIN (FROM {{recommended_actions}} WHERE rank = 1) USING (window_id)
