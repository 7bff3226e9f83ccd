-- Each bucket's metrics with the statistics of the same time on the seven days before.
SELECT today.bucket_5m, today.metric, today.actual,
    if(today.metric = 'revenue', 1, today.attempts * 50) AS price,
    avg(past.actual) AS mean,
    median(past.actual) AS middle,
    coalesce(stddev_samp(past.actual), 0) AS std,
    count(past.actual) AS n_history
FROM {{metric_values}} AS today
LEFT JOIN {{metric_values}} AS past
    ON past.metric = today.metric
    AND past.slot = today.slot
    AND today.bucket_5m::DATE - past.bucket_5m::DATE BETWEEN 1 AND 7
GROUP BY ALL
