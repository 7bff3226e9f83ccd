SELECT * FROM {{slice_by_version}}
