WITH members AS (
    SELECT user_id, day AS cohort_day, app_version
    FROM {{event_facts}}
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY event_ts, app_version DESC NULLS LAST
    ) = 1
),
ages AS (
    SELECT *, unnest(range((SELECT max(day) FROM {{event_facts}}) - cohort_day + 1))::INTEGER AS age
    FROM members
),
states AS (
    SELECT a.user_id, cohort_day, a.app_version, age,
        count(p.day) > 0 AS has_paid,
        coalesce(sum(amount), 0) AS spent
    FROM ages AS a
    LEFT JOIN (FROM {{payment_facts}} WHERE paid) AS p
        ON p.user_id = a.user_id AND p.day BETWEEN cohort_day AND cohort_day + age
    GROUP BY ALL
)
SELECT cohort_day, app_version, age AS age_days,
    count(*) AS cohort_users,
    count(e.day) AS active_users,
    active_users / cohort_users AS retention,
    count(*) FILTER (has_paid) AS payers_so_far,
    avg(spent) AS revenue_per_user
FROM states AS s
LEFT JOIN (SELECT DISTINCT user_id, day FROM {{event_facts}}) AS e
    ON e.user_id = s.user_id AND e.day = cohort_day + age
GROUP BY cohort_day, app_version, age
