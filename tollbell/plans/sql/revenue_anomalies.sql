SELECT * FROM {{anomaly_scores}} WHERE metric = 'revenue'
