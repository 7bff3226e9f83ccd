-- Game events with UTC times and the terms that the other statements use.
SELECT *,
    time_bucket(INTERVAL 5 MINUTE, event_ts) AS bucket_5m,
    event_ts::DATE AS day,
    ingest_ts >= bucket_5m + INTERVAL 15 MINUTE AS late
FROM (
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_ts)) AS event_ts,
        make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
    )
    FROM game_events
)
