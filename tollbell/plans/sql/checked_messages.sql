-- Each raw message once, with the reason for rejecting it and its parsed time.
WITH documents AS (
    SELECT DISTINCT record_id, feed, payload,
        CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM landing_records
),
timed AS (
    SELECT *,
        doc ->> '$.event_ts' AS written,
        CASE WHEN regexp_full_match(
            written,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
        ) THEN make_timestamp(epoch_us(try_cast(
            written || if(regexp_matches(written, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ
        ))) END AS event_ts
    FROM documents
)
SELECT *,
    CASE
        WHEN feed IS NULL OR feed NOT IN ('payments', 'game_events') THEN 'unknown_feed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN written IS NULL OR (doc ->> '$.user_id') IS NULL THEN 'missing_field'
        WHEN event_ts IS NULL THEN 'bad_time'
        WHEN feed = 'payments'
            AND json_type(doc, '$.amount') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            THEN 'bad_amount'
    END AS reason
FROM timed
