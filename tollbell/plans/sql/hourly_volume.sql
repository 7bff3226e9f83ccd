SELECT date_trunc('hour', event_ts) AS h, count(*) AS cnt
FROM {{event_facts}}
GROUP BY h
ORDER BY h
