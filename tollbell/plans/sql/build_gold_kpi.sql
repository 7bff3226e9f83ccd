SELECT * FROM {{kpi_buckets}}
