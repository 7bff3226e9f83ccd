SELECT ifnull(stored, 'SUCCESS') AS error_code, cnt
FROM (SELECT error_code AS stored, count(*) AS cnt FROM {{outage_payments}} GROUP BY stored)
