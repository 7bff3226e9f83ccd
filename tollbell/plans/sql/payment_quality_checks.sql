SELECT day, provider,
    count(*) AS attempts,
    count(*) FILTER (NOT paid AND NOT failed) AS odd_status,
    count(*) FILTER (failed AND error_code IS NULL) AS fail_without_code,
    count(error_code) FILTER (paid) AS success_with_code,
    count(*) FILTER (amount IS NULL OR amount <= 0) AS bad_amount,
    count(*) FILTER (currency IS DISTINCT FROM 'USD') AS other_currency,
    count(*) FILTER (
        (platform <> '' AND app_version <> '' AND region <> '' AND provider <> '') IS NOT TRUE
    ) AS missing_dimension
FROM {{payment_facts}}
GROUP BY day, provider
