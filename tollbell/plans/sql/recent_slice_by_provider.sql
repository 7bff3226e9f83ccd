SELECT * FROM {{slice_by_provider}}
