SELECT * EXCLUDE (is_backfill, recency) FROM $score_entries WHERE NOT is_backfill
