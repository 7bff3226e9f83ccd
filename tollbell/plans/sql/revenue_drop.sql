WITH days AS (
    SELECT window_id, days_back, coalesce(sum(amount) FILTER (paid), 0) AS takings
    FROM {{window_payments}}
    GROUP BY window_id, days_back
)
SELECT window_id,
    coalesce(sum(takings) FILTER (days_back = 0), 0) AS settled,
    (count(*) FILTER (days_back > 0))::INTEGER AS compare_days,
    avg(takings) FILTER (days_back > 0) AS expected,
    100 * (expected - settled) / nullif(expected, 0) AS drop_pct
FROM review_windows
LEFT JOIN days USING (window_id)
GROUP BY window_id
