WITH samples AS (SELECT market_id AS series, x FROM $log_features)
SELECT series AS market_id, * FROM $two_stage_fit
