WITH early_payments AS (FROM payments WHERE ingest_ts < TIMESTAMPTZ '2025-03-05 00:00:00Z'),
early_events AS (FROM game_events WHERE ingest_ts < TIMESTAMPTZ '2025-03-05 00:00:00Z'),
runs AS (
    SELECT 1 AS run, *
    FROM (
        WITH payments AS (FROM early_payments), game_events AS (FROM early_events)
        FROM {{rolling_incidents}}
    )
    UNION ALL
    SELECT 2, * FROM {{rolling_incidents}}
)
SELECT window_start, window_end,
    ['withdrawn', 'new', 'kept'][(sum(run) OVER incident)::INTEGER] AS status,
    * EXCLUDE (run, window_start, window_end)
FROM runs
WINDOW incident AS (PARTITION BY window_start, window_end)
QUALIFY run = max(run) OVER incident
