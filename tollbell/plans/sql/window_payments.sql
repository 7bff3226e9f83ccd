-- Each payment once per window, or window moved back by up to seven days, that holds it.
SELECT w.window_id, w.days_back, w.days_back = 0 AS inside, p.*
FROM (SELECT *, unnest(range(8)) AS days_back FROM {{window_bounds}}) AS w
JOIN {{payment_facts}} AS p
    ON p.event_ts >= w.window_start - to_days(w.days_back::INTEGER)
    AND p.event_ts < w.window_end - to_days(w.days_back::INTEGER)
