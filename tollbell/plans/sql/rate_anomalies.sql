SELECT * FROM {{anomaly_scores}} WHERE metric = 'pay_success_rate'
