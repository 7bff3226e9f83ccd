SELECT bucket_5m, actual, mean AS baseline, std, mean - 3 * std AS lower_bound
FROM {{trailing_history}}
WHERE metric = 'pay_success_rate' AND n_history = 7 AND lower_bound - actual > 1e-9
