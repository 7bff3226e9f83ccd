WITH visits AS (SELECT DISTINCT day, user_id FROM {{event_facts}}),
cohorts AS (
    SELECT day, user_id,
        CASE WHEN bool_and(paid) THEN 'clean' WHEN bool_and(failed) THEN 'blocked' ELSE 'mixed' END
            AS cohort
    FROM {{payment_facts}}
    WHERE paid OR failed
    GROUP BY day, user_id
)
SELECT c.day, c.cohort,
    count(DISTINCT c.user_id) AS users,
    count(DISTINCT v.user_id) FILTER (v.day = c.day + 1) AS back_next_day,
    count(DISTINCT v.user_id) AS back_in_week,
    count(DISTINCT later.user_id) FILTER (later.cohort <> 'blocked') AS paid_in_week
FROM cohorts AS c
LEFT JOIN visits AS v ON v.user_id = c.user_id AND v.day BETWEEN c.day + 1 AND c.day + 7
LEFT JOIN cohorts AS later
    ON later.user_id = c.user_id AND later.day BETWEEN c.day + 1 AND c.day + 7
GROUP BY c.day, c.cohort
