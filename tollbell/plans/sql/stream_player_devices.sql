SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS n_events,
    arg_max(device_model, (event_ts, device_model)) AS device_model,
    arg_max(platform, (event_ts, platform)) AS platform,
    arg_max(app_version, (event_ts, app_version)) AS app_version
FROM {{event_facts}}
GROUP BY user_id
