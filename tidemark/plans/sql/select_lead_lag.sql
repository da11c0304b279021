SELECT market_id, proxy, corr_current, corr_lag, selected FROM $log_models
