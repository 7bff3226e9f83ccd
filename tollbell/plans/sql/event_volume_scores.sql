WITH facts AS (FROM {{event_facts}}),
hours AS (
    SELECT unnest(range(day::TIMESTAMP, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS h
    FROM (SELECT DISTINCT day FROM facts)
),
grid AS (
    SELECT event_name, unnest((SELECT list(h) FROM hours)) AS h
    FROM (SELECT DISTINCT event_name FROM facts)
),
counts AS (
    SELECT grid.event_name, h, count(event_ts) AS cnt
    FROM grid
    LEFT JOIN facts ON facts.event_name IS NOT DISTINCT FROM grid.event_name
        AND date_trunc('hour', event_ts) = h
    GROUP BY ALL
)
SELECT *,
    avg(cnt) OVER slot AS baseline,
    coalesce(stddev_samp(cnt) OVER slot, 0) AS std,
    (cnt - baseline) / greatest(std, 1e-9) AS z_score,
    z_score < -3 AS is_anomaly
FROM counts
WINDOW slot AS (PARTITION BY event_name, hour(h))
