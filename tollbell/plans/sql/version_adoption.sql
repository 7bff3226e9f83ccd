WITH latest AS (
    SELECT DISTINCT ON (day, platform, user_id) day, platform, app_version
    FROM {{event_facts}}
    WHERE platform IS NOT NULL AND app_version IS NOT NULL
    ORDER BY day, platform, user_id, event_ts DESC, app_version DESC
)
SELECT day, platform, app_version,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY day, platform) AS share,
    (day - released_ts::DATE)::INTEGER AS days_since_release
FROM latest
LEFT JOIN {{first_releases}} USING (platform, app_version)
GROUP BY day, platform, app_version, released_ts
