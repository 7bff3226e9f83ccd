WITH slices AS (
    SELECT window_id, family,
        [if(family = 'region', region, provider), platform, app_version] AS parts,
        count(*) FILTER (inside) * coalesce(avg(paid::INTEGER) FILTER (NOT inside), history_rate)
            - count(*) FILTER (inside AND paid) AS excess_failures
    FROM (SELECT *, unnest(['region', 'provider']) AS family FROM {{window_payments}})
    JOIN {{window_totals}} USING (window_id)
    GROUP BY window_id, family, parts, history_rate
    UNION ALL
    SELECT window_id, 'error_code', [error_code], excess_failures FROM {{error_code_spikes}}
),
cards AS (
    SELECT *, array_to_string([ifnull(part, '(null)') FOR part IN parts], '/') AS segment
    FROM slices
    WHERE round(excess_failures, 6) > 0
    QUALIFY row_number() OVER (
        PARTITION BY window_id, family ORDER BY round(excess_failures, 6) DESC, segment
    ) = 1
)
SELECT window_id,
    row_number() OVER (
        PARTITION BY window_id ORDER BY round(excess_failures, 6) DESC, family
    )::INTEGER AS rank,
    family, segment, excess_failures,
    if(family = 'error_code', 'silver_payments', 'gold_kpi_5m') AS source_table
FROM cards
