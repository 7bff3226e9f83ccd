WITH closed AS (FROM {{closed_payments}})
SELECT * FROM (WITH payments AS (FROM closed) FROM {{kpi_buckets}})
