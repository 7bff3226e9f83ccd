SELECT window_start, window_end, estimated_impact AS estimated_loss,
    (SELECT sum(dau_5m)::BIGINT FROM {{dashboard_refresh}} WHERE highlighted) AS affected_dau
FROM {{impact_summary}}
