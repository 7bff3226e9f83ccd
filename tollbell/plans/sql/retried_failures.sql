-- Each failure with the seconds until a success of the same amount made it good, if one did.
SELECT f.*,
    CASE WHEN s.event_ts <= f.event_ts + INTERVAL 30 MINUTE
        THEN (epoch_us(s.event_ts) - epoch_us(f.event_ts)) / 1e6
    END AS waited
FROM (FROM {{payment_facts}} WHERE failed) AS f
ASOF LEFT JOIN (FROM {{payment_facts}} WHERE paid) AS s
    ON s.user_id = f.user_id AND s.amount = f.amount AND f.event_ts < s.event_ts
