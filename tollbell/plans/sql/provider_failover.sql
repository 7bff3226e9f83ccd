WITH spellings AS (
    SELECT window_id, region, platform, provider AS spelling,
        count(*) AS attempts, count(*) FILTER (paid) AS success
    FROM {{window_payments}}
    WHERE inside AND trim(provider, ' ') <> ''
    GROUP BY ALL
),
cells AS (
    SELECT window_id, region, platform,
        first(spelling ORDER BY attempts DESC, spelling DESC) AS provider,
        sum(attempts)::BIGINT AS n,
        sum(success)::BIGINT AS s,
        (2 * s + 1.96 ^ 2) / (2 * (n + 1.96 ^ 2)) AS centre,
        1.96 * sqrt(1.96 ^ 2 + 4 * s * (n - s) / n) / (2 * (n + 1.96 ^ 2)) AS margin
    FROM spellings
    GROUP BY window_id, region, platform, upper(trim(spelling, ' '))
)
SELECT window_id, region, platform, provider, n AS attempts, s / n AS rate,
    first_value(provider) OVER market AS standby,
    first_value(s / n) OVER market AS standby_rate,
    n * standby_rate - s AS saved_payments
FROM cells
WINDOW market AS (
    PARTITION BY window_id, region, platform ORDER BY round(centre - margin, 6) DESC, provider
)
QUALIFY round(first_value(centre - margin) OVER market - (centre + margin), 6) > 0
