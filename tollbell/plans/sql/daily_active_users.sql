WITH visits AS (SELECT DISTINCT day, user_id FROM {{event_facts}}),
sales AS (FROM {{payment_facts}} WHERE paid),
debuts AS (SELECT min(day) AS day FROM visits GROUP BY user_id),
counted AS (
    SELECT d.day,
        (SELECT count(*) FROM visits WHERE day = d.day) AS dau,
        (SELECT count(DISTINCT user_id) FROM visits WHERE day BETWEEN d.day - 6 AND d.day) AS wau,
        (SELECT count(*) FROM debuts WHERE day = d.day) AS new_users,
        (SELECT count(DISTINCT user_id) FROM sales WHERE day = d.day) AS paying_users,
        (SELECT coalesce(sum(amount), 0) FROM sales WHERE day = d.day) AS settled
    FROM (SELECT day FROM visits UNION SELECT day FROM {{payment_facts}}) AS d
)
SELECT *, settled / nullif(dau, 0) AS revenue_per_dau FROM counted
