SELECT window_id, region, platform, app_version,
    count(*) FILTER (inside) AS attempts,
    avg(paid::INTEGER) FILTER (inside) AS rate,
    count(*) FILTER (NOT inside) AS compare_attempts,
    coalesce(avg(paid::INTEGER) FILTER (NOT inside), history_rate) AS compare_rate,
    attempts * (compare_rate - rate) AS excess_failures
FROM {{window_payments}}
JOIN {{window_totals}} USING (window_id)
GROUP BY window_id, region, platform, app_version, history_rate
HAVING attempts > 0
