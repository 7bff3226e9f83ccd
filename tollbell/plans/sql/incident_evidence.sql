WITH inside AS (FROM {{window_payments}} WHERE days_back = 0),
slices AS (
    SELECT window_id, section, parts, count(*) AS attempts, count(*) FILTER (paid) AS success
    FROM (
        SELECT window_id, paid,
            unnest(['platform_version', 'region_slice', 'provider_slice']) AS section,
            unnest([
                [platform, app_version],
                [region, platform, app_version],
                [provider, platform, app_version]
            ]) AS parts
        FROM inside
    )
    GROUP BY ALL
),
lines AS (
    SELECT window_id, section, success / attempts AS position,
        concat_ws(
            '|', array_to_string([ifnull(part, '(null)') FOR part IN parts], '|'), attempts, success
        ) AS line
    FROM slices
    UNION ALL
    SELECT window_id, 'error_codes', -count(*), ifnull(error_code, 'SUCCESS') || '|' || count(*)
    FROM inside
    GROUP BY window_id, error_code
    UNION ALL
    SELECT window_id, 'anomaly_windows', 0, strftime(anomaly_start, '%Y-%m-%d %H:%M|') || metric
    FROM {{window_bounds}}
    JOIN {{flagged_buckets}} ON anomaly_start >= window_start AND anomaly_start < window_end
),
texts AS (
    SELECT window_id, section,
        array_to_string(list(line ORDER BY position, line)[:20], chr(10)) AS text
    FROM lines
    GROUP BY window_id, section
)
SELECT window_id,
    ifnull(max(text) FILTER (section = 'anomaly_windows'), 'None') AS anomaly_windows,
    ifnull(max(text) FILTER (section = 'platform_version'), 'None') AS platform_version,
    ifnull(max(text) FILTER (section = 'region_slice'), 'None') AS region_slice,
    ifnull(max(text) FILTER (section = 'error_codes'), 'None') AS error_codes,
    ifnull(max(text) FILTER (section = 'provider_slice'), 'None') AS provider_slice
FROM review_windows
LEFT JOIN texts USING (window_id)
GROUP BY window_id
