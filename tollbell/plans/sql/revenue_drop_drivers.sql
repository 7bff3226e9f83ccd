WITH totals AS (
    SELECT window_id, region,
        count(*) FILTER (inside) AS a1,
        count(*) FILTER (inside AND paid) AS s1,
        coalesce(sum(amount) FILTER (inside AND paid), 0) AS v1,
        count(*) FILTER (NOT inside) / 7 AS a0,
        count(*) FILTER (NOT inside AND paid) / 7 AS s0,
        coalesce(sum(amount) FILTER (NOT inside AND paid), 0) / 7 AS v0
    FROM {{window_payments}}
    GROUP BY window_id, region
)
SELECT window_id, region,
    v1 - v0 AS revenue_change,
    (a1 - a0) * v0 / a0 AS traffic_effect,
    (s1 - a1 * s0 / a0) * v0 / s0 AS success_effect,
    v1 - s1 * v0 / s0 AS ticket_effect
FROM totals
WHERE s0 > 0
