SELECT * FROM {{error_code_counts}}
