SELECT window_id, error_code,
    count(*) FILTER (inside) AS cnt,
    window_rows * count(*) FILTER (NOT inside) / history_rows AS expected,
    cnt - expected AS excess_failures
FROM {{window_payments}}
JOIN {{window_totals}} USING (window_id)
WHERE NOT paid AND error_code IS NOT NULL
GROUP BY window_id, error_code, window_rows, history_rows
HAVING cnt > 0
