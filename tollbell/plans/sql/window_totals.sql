-- All payments of each window and of its history, and history's success share.
SELECT window_id,
    count(*) FILTER (inside) AS window_rows,
    nullif(count(*) FILTER (NOT inside), 0) AS history_rows,
    avg(paid::INTEGER) FILTER (NOT inside) AS history_rate
FROM {{window_payments}}
GROUP BY window_id
