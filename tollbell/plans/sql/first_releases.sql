-- When each version first came out on each platform.
SELECT platform, app_version, make_timestamp(epoch_us(min(released_ts))) AS released_ts
FROM app_releases
WHERE app_releases.released_ts IS NOT NULL
GROUP BY platform, app_version
