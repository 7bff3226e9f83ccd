SELECT provider, platform, app_version,
    count(*) AS attempts,
    count(*) FILTER (paid) AS success,
    round(10000 * success / attempts) / 10000 AS pay_success_rate
FROM {{outage_payments}}
GROUP BY provider, platform, app_version
