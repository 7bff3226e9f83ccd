WITH RECURSIVE passes AS (
    SELECT metric, slot, list(actual) AS kept, count(*) AS n, 0 AS done
    FROM {{metric_values}}
    WHERE actual IS NOT NULL
    GROUP BY metric, slot
    UNION ALL
    SELECT metric, slot, survivors, n, done + 1
    FROM (
        SELECT *, list_filter(
            kept,
            lambda v: (v - list_avg(kept)) / greatest(list_stddev_samp(kept), 1e-9) >= -3 - 1e-9
        ) AS survivors
        FROM passes
    )
    WHERE len(survivors) < len(kept)
)
SELECT metric, hour(slot)::INTEGER AS h, minute(slot)::INTEGER AS m,
    list_avg(kept) AS baseline,
    coalesce(list_stddev_samp(kept), 0) AS std,
    len(kept) AS n_kept,
    n - len(kept) AS n_dropped,
    done AS rounds
FROM passes
QUALIFY done = max(done) OVER (PARTITION BY metric, slot)
