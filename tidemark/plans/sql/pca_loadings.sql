SELECT market_id, proxy, selected, mean AS feature_mean, std AS feature_std, loading, explained_variance_ratio
FROM $log_models
