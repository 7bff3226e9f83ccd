SELECT * FROM {{slice_by_region}}
