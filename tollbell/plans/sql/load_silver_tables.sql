SELECT * FROM {{hourly_volume}}
